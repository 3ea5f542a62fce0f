"""Narrow CSV scan, the CSV round trip and refusal of an existing path."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from rescon.names import NARROW_COLUMNS
from rescon.sources import csv_io
from rescon.sources import narrow as nar

HEADER = nar.NARROW_HEADER
# Narrow lines in the tests below are made up, some deliberately broken.


def lines(spark, texts):
    return spark.createDataFrame([("p", i + 1, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string")


def test_scan_rules(spark):
    df = lines(spark, [
        HEADER, "3,E,-7,0.013,-2,-6,0", " 1 , H ,2,0.5,3,4,1\r", ",C,-3,0.033,-1,-1,1", "2,X,0,0.013,0,,",
        "", "1,H,2", "x,H,2,0.5,3,4,1", "?,H,2,0.5,3,4,1", HEADER + "\r", "1,?,2,0.5,3,4,2",
    ])
    rows = {r.line_no: r for r in nar.scan_narrow_lines(df).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 11]
    assert rows[3].predss_r1_4 == "H" and rows[3]["class"] == 1 and rows[3].complete
    assert rows[4].predcn_central_2 is None and not rows[4].complete
    assert rows[5].predss_r1_4 == "X" and rows[5]["class"] is None and not rows[5].complete
    assert rows[11].predss_r1_4 == "?" and rows[11]["class"] == 2 and not rows[11].complete
    bad = {r.line_no: r.reason for r in nar.narrow_quarantine(df).collect()}
    assert bad == {7: "width", 8: "type", 9: "type"}


def test_csv_round_trip_and_existing_path(spark, scratch):
    rows = [(1, "H", -3, 0.057, 2, -1, 1), (None, "E", 0, None, -12, 12, None), (4, None, 5, 0.0, 0, 0, 0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(NARROW_COLUMNS, ["int", "string", "int", "double", "int", "int", "int"])))
    path = os.path.join(scratch, "out")
    csv_io.write_csv_folder(df.repartition(2), path, csv_io.narrow_header_names())
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    for p in parts:
        with open(os.path.join(path, p)) as fh:
            first = fh.readline().strip()
        assert first == HEADER
    back = csv_io.read_narrow_csv(spark, path)
    expected = sorted(rows, key=repr)
    assert sorted([tuple(r) for r in back.collect()], key=repr) == expected
    before = sorted(os.listdir(path))
    with pytest.raises(AnalysisException):
        csv_io.write_csv_folder(df, path, csv_io.narrow_header_names())
    assert sorted(os.listdir(path)) == before


def test_csv_folder_keeps_text_as_it_is(spark, scratch):
    """Made-up text with every character that a CSV reader might trim, split or unquote."""
    from rescon.names import NARROW_COLUMNS
    from rescon.sources import csv_io

    texts = ["\rH", "C\r", " E ", "\x01C\x02", 'a"b', "back\\slash\\", '\\"', "a,b", "\t"]
    rows = [(1, t, 2, 0.5, 3, 4, 1) for t in texts]
    df = spark.createDataFrame(rows, csv_io.narrow_schema()).toDF(*NARROW_COLUMNS)
    csv_io.write_csv_folder(df, f"{scratch}/csv", csv_io.narrow_header_names())
    got = csv_io.read_narrow_csv(spark, f"{scratch}/csv")
    assert sorted(r.predss_r1_4 for r in got.collect()) == sorted(texts)
