"""Header parsing: which lines are attributes, names, kinds, and checks."""

from __future__ import annotations

import pytest

from rescon.sources import header as hdr


# Header lines in these tests are made up, with odd spacing and case on purpose.
def lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no bigint, line string")


def test_attribute_rule_anchors_ignores_case_and_strips_quotes(spark):
    df = lines(spark, [
        "@relation x",
        "  @attribute a_-1_b integer [0,4]",
        "@ATTRIBUTE b real [0.0, 1.0]\r",
        "% see @attribute list",
        "\t@attribute\t'quoted' {C,E,H}",
        "@attribute class {0,1}\r",
        "@inputs a_-1_b, b",
        "",
        "@data",
    ])
    got = [(r.position, r.name, r.kind) for r in hdr.attribute_table(df).orderBy("position").collect()]
    assert got == [(1, "a_-1_b", "int"), (2, "b", "double"), (3, "quoted", "string"), (4, "class", "int")]


def test_repeated_name_fails(spark):
    df = lines(spark, ["@attribute a integer", "@attribute b real", "@attribute a string"])
    with pytest.raises(ValueError, match="repeat"):
        hdr.header_attributes(df)


def test_header_check_reports_missing_names(spark):
    df = lines(spark, ["@attribute PredCN_central_2 integer", "@attribute class {0,1}", "@attribute x string"])
    row = hdr.header_check(df).collect()[0]
    assert row.names == 3 and row.distinct_names == 3
    assert row.missing == ["PredSS_r1_4", "PSSM_r1_3_T", "AA_freq_central_M", "PSSM_r2_-1_L", "PSSM_r1_-2_R"]
    assert row.ok is False


def test_width_mismatch_fails(spark, scratch):
    import datetime as dt
    import os

    from rescon.plans import raw

    header = lines(spark, ["@attribute a string", "@attribute b integer", "@attribute class {0,1}"])
    header.write.parquet(os.path.join(scratch, "attribute_lines.parquet"))
    now = dt.datetime(2026, 2, 1)
    data = spark.createDataFrame([("f", 1, now, "x,1,0,9"), ("f", 2, now, "y,2,1,9")],
                                 "file string, line_no bigint, landed timestamp, line string")
    data.write.parquet(os.path.join(scratch, "pair_lines.parquet"))
    with pytest.raises(ValueError, match="fields"):
        raw.header_attributes(spark, scratch)
