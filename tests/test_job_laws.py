"""Jobs whose results SQL cannot state exactly, checked by their laws on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rescon.plans import inputs, models, raw, scoring
from tests.conftest import tables


def test_approx_chain_count_within_five_percent(spark):
    folder = tables("sf0.01")
    est = raw.approx_chain_count(spark, folder).collect()[0].chains
    rows, _ = inputs.pair_rows(spark, folder)
    exact = rows.where(F.col("chain_id").isNotNull()).select("chain_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_binned_auc_close_to_exact(spark):
    folder = tables("sf0.01")
    exact = scoring.auc_roc(spark, folder).collect()[0].auc
    binned = scoring.auc_roc_binned(spark, folder).collect()[0].auc
    assert abs(exact - binned) <= 0.01


def test_score_test_rows_laws(spark):
    rows = models.score_test_rows(spark, tables("sf0.001")).collect()
    assert rows
    for r in rows:
        assert all(0.0 <= p <= 1.0 for p in r.probability)
        assert sum(r.probability) == pytest.approx(1.0)
        assert r.prediction == (1.0 if r.probability[1] > 0.5 else 0.0)
    by_raw = sorted(rows, key=lambda r: r.raw[1] - r.raw[0])
    probs = [r.probability[1] for r in by_raw]
    assert probs == sorted(probs)


def test_validation_grid_has_one_best(spark):
    grid = models.validation_grid(spark, tables("sf0.001"), "lr_2").collect()
    assert len(grid) == 9
    best = [g for g in grid if g.is_best]
    assert len(best) == 1 and best[0].validation_auc == max(g.validation_auc for g in grid)
    assert all(0.0 <= g.validation_auc <= 1.0 for g in grid)


def test_logistic_preset_clears_its_floor_with_enough_rows(spark):
    row = models.tune_logistic_2(spark, tables("sf0.1")).collect()[0]
    assert row.auc >= 0.75
    assert row.tn + row.fp + row.fn + row.tp == row.test_rows
    negatives = spark.read.parquet(f"{tables('sf0.1')}/narrow_lines.parquet").count()
    assert negatives > 30000


def test_latest_pairs_do_not_depend_on_layout(spark):
    from rescon.operators import pairs
    from rescon.plans.raw import PAIR_TABLE_COLUMNS
    from rescon.sources import pair_lines as pl
    from rescon.sources.tables import read_table

    folder = tables("sf0.01")
    columns = inputs.header(spark, folder)
    lines = read_table(spark, folder, "pair_lines")

    def merged(df):
        rows = pl.good_rows(pl.judge_pair_lines(df, columns)).select(*PAIR_TABLE_COLUMNS)
        return sorted(tuple(r) for r in pairs.upsert_latest(None, rows).collect())

    one = merged(lines)
    assert one == merged(lines.repartition(7, "line"))
    keys = [r[:3] for r in one]
    assert len(keys) == len(set(keys))
