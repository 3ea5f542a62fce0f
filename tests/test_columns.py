"""Positional naming, quoted SQL selection and the headerless CSV reader."""

from __future__ import annotations

import os

import pytest

from rescon.operators import columns
from rescon.sources import csv_io


def test_rename_by_position_checks_counts_and_repeats(spark):
    df = spark.createDataFrame([(1, 2, 3)], "_c0 int, _c1 int, _c2 int")
    assert columns.rename_by_position(df, ["a", "PSSM_r2_-1_L", "class"]).columns == ["a", "PSSM_r2_-1_L", "class"]
    for names in (["a", "b"], ["a", "b", "c", "d"], ["a", "a", "b"]):
        with pytest.raises(ValueError):
            columns.rename_by_position(df, names)


def test_sql_select_quotes_hyphenated_names(spark):
    df = spark.createDataFrame([(1, -2, 0)], "`PSSM_r2_-1_L` int, `PSSM_r1_-2_R` int, class int")
    got = columns.sql_select(df, ["PSSM_r1_-2_R", "class"]).collect()[0]
    assert tuple(got) == (-2, 0)


def test_headerless_csv_read_by_position(spark, scratch):
    path = os.path.join(scratch, "data.csv")
    with open(path, "w") as fh:
        fh.write("c1:A,1,0.5\nc2:B,2,\n")
    df = csv_io.read_headerless_csv(spark, path, ["chain_id", "res_i", "aa"], ["string", "int", "double"])
    assert sorted(tuple(r) for r in df.collect()) == [("c1:A", 1, 0.5), ("c2:B", 2, None)]
