"""Plan shape: no Python in the plans, pushdown into scans, no single-task sort of raw rows."""

from __future__ import annotations

import pytest

from rescon.operators import pairs
from rescon.plans import inputs, narrow, raw, scoring
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [raw.latest_pairs, raw.file_audit, raw.select_features, narrow.undersample,
                                 narrow.split_counts, narrow.assemble_features, scoring.standin_scores])
def test_no_python_in_plans(spark, job):
    text = plan(job(spark, tables("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES)


def test_jobs_scan_only_the_columns_they_need(spark):
    text = plan(raw.select_features(spark, tables("sf0.01")))
    assert "FileScan parquet" in text and "ReadSchema: struct<line:string>" in text


def test_undersample_ranks_only_the_boundary_bucket(spark):
    text = plan(narrow.undersample(spark, tables("sf0.01")))
    # The window over the cut bucket partitions by (class, bucket), never by class alone.
    assert "SinglePartition" not in text


def test_narrow_lines_are_split_once_for_all_fields(spark):
    # One split counts the fields, the other cuts them.
    assert plan(inputs.narrow_complete(spark, tables("sf0.001"))).count("split(") <= 2


def test_pair_lines_are_split_once_for_all_fields(spark):
    rows, _ = inputs.pair_rows(spark, tables("sf0.001"))
    assert plan(pairs.keyed_rows(rows).select(*pairs.PAIR_KEY)).count("split(") <= 2


def test_training_rows_of_one_small_file_are_parsed_by_all_cores(spark, scratch):
    # Made-up lines.
    lines = spark.range(1000).selectExpr("'f' AS file", "id AS line_no", "'1,H,2,0.5,3,4,1' AS line")
    lines.coalesce(1).write.parquet(scratch + "/narrow_lines.parquet")
    rows = inputs.training_rows(spark, scratch)
    assert rows.count() == 1000
    assert sum(n > 0 for n in rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) > 1
