"""Session helpers: the checkpoint folder and materialized tables."""

from __future__ import annotations

from rescon.session import checkpoint_root, materialize


def test_materialize_keeps_rows_and_uses_the_checkpoint_folder(spark):
    assert checkpoint_root(spark)
    df = spark.range(50).withColumnRenamed("id", "x")
    out = materialize(df)
    assert sorted(r.x for r in out.collect()) == list(range(50))
