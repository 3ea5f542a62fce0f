"""Judging wide lines, deliveries and the pair merge on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rescon.functions.text import integer_field_pattern, line_fits
from rescon.operators import pairs
from rescon.sources import pair_lines as pl
from rescon.sources.header import HeaderColumn

# Columns and lines made up for the test, some deliberately broken.
COLUMNS = [
    HeaderColumn(1, "chain_id", "string"),
    HeaderColumn(2, "res_i", "int"),
    HeaderColumn(3, "AA_x", "double"),
    HeaderColumn(4, "PredSS_y", "string"),
    HeaderColumn(5, "class", "int"),
]
T0 = dt.datetime(2026, 2, 1, 0, 0, 0)


def table(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, landed timestamp, line string")


def test_judging_rules(spark):
    rows = [
        ("f", 1, T0, "c:A,1,0.5,H,1"),
        ("f", 2, T0, "c:A, 2 ,\t.25 ,X,0\r"),
        ("f", 3, T0, "c:A,?,,?,?"),
        ("f", 4, T0, "   \r"),
        ("f", 5, T0, "c:A,1,0.5,H"),
        ("f", 6, T0, "c:A,1.5,0.5,H,1"),
        ("f", 7, T0, "c:A,2147483648,0.5,H,1"),
        ("f", 8, T0, "c:A,-2147483648,1e3,H,1"),
        ("f", 9, T0, "c:A,-2147483648,0.5,H,1"),
        ("f", 10, T0, "@data"),
    ]
    judged = pl.judge_pair_lines(table(spark, rows), COLUMNS).orderBy("line_no").collect()
    status = [(r.line_no, r.status, r.reason, r.fields) for r in judged]
    assert status == [
        (1, "good", None, 5), (2, "good", None, 5), (3, "good", None, 5), (4, "blank", None, 1),
        (5, "bad", "width", 4), (6, "bad", "type", 5), (7, "bad", "type", 5), (8, "bad", "type", 5),
        (9, "good", None, 5), (10, "bad", "width", 1),
    ]
    second = judged[1]
    assert (second.res_i, second.aa_x, second.predss_y, second["class"]) == (2, 0.25, "X", 0)
    third = judged[2]
    assert (third.res_i, third.aa_x, third.predss_y, third["class"]) == (None, None, None, None)
    assert judged[8].res_i == -2147483648


def test_integer_pattern_bounds():
    import re

    pattern = re.compile("^" + integer_field_pattern() + "$")
    assert pattern.match("2147483647") and pattern.match("-2147483648") and pattern.match("+007")
    assert not pattern.match("2147483648") and not pattern.match("-2147483649") and not pattern.match("1.0")


def test_latest_file_delivery_keeps_last_landing_once(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        ("a", 1, T0, "old1"), ("a", 2, T0, "old2"), ("a", 3, T0, "old3"),
        ("a", 1, later, "new1"), ("a", 2, later, "new2"), ("a", 2, later, "new2"),
        ("b", 1, T0, "b1"), ("b", 1, T0, "b1"),
    ]
    got = sorted((r.file, r.line_no, r.line) for r in pl.latest_file_delivery(table(spark, rows)).collect())
    assert got == [("a", 1, "new1"), ("a", 2, "new2"), ("b", 1, "b1")]


def test_latest_file_delivery_shuffles_the_text_once(spark):
    rows = [("a", 1, 1, "x"), ("a", 1, 2, "y"), ("b", 1, 1, "z")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, landed bigint, line string")
    plan = pl.latest_file_delivery(lines)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def pair_rows(spark, rows):
    return spark.createDataFrame(
        rows, "chain_id string, res_i int, res_j int, file string, line_no bigint, landed timestamp, class int"
    )


def test_latest_pair_wins_and_upsert_keeps_later_versions(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    first = pair_rows(spark, [
        ("A", 1, 7, "f1", 1, t1, 0), ("A", 1, 7, "f2", 5, t2, 1), ("A", 1, 7, "f0", 9, t2, 0),
        ("B", 1, 7, "f1", 2, t1, 1), (None, 1, 7, "f1", 3, t1, 1),
    ])
    current = pairs.upsert_latest(None, first)
    got = sorted((r.chain_id, r.file, r.line_no) for r in current.collect())
    # Latest landing wins; equal landings go to the smallest (file, line_no); null keys drop out.
    assert got == [("A", "f0", 9), ("B", "f1", 2)]
    more = pair_rows(spark, [("B", 1, 7, "f9", 1, t3, 0), ("A", 1, 7, "f7", 1, t1, 1)])
    merged = pairs.upsert_latest(current, more)
    got = sorted((r.chain_id, r.file, r.landed) for r in merged.collect())
    assert got == [("A", "f0", t2), ("B", "f9", t3)]
    again = pairs.upsert_latest(merged, more)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_chain_balance_and_split_are_layout_free(spark):
    rows = [(f"c{i % 7}", i, i + 6, "f", i, T0, [0, 1, None, 5][i % 4]) for i in range(200)]
    df = pair_rows(spark, rows)
    bal = {r.chain_id: r for r in pairs.chain_class_balance(df).collect()}
    assert all(r.pairs == r.positives + r.negatives + r.unlabelled for r in bal.values())
    assert sum(r.pairs for r in bal.values()) == 200
    a = sorted(pairs.chain_split(df).collect())
    b = sorted(pairs.chain_split(df.repartition(5)).collect())
    assert a == b and len(a) == 7


def test_chain_split_share(spark):
    chains = spark.range(5000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("chain_id"))
    split = pairs.chain_split(chains)
    share = split.where("split = 'train'").count() / 5000
    assert 0.77 < share < 0.83


def test_approx_chain_count_close(spark):
    chains = spark.range(20000).select((F.col("id") % 3000).cast("string").alias("chain_id"))
    est = pairs.approx_chain_count(chains).collect()[0].chains
    assert abs(est - 3000) <= 0.05 * 3000


def test_label_conflicts(spark):
    rows = pair_rows(spark, [
        ("A", 1, 7, "f1", 1, T0, 0), ("A", 1, 7, "f2", 4, T0, 1), ("A", 1, 7, "f3", 2, T0, 1),
        ("B", 1, 7, "f1", 2, T0, 1), ("B", 1, 7, "f1", 2, T0, 1), ("C", 2, 9, "f1", 3, T0, None),
        ("C", 2, 9, "f4", 3, T0, 0),
    ])
    got = [tuple(r) for r in pairs.label_conflicts(rows).collect()]
    assert got == [("A", 1, 7, 3, 2, 1)]


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", "\u2028", "\r\r"])
def test_a_line_terminator_is_part_of_the_last_field(spark, end):
    """Made-up lines: only a whole field may end the line."""
    row = spark.createDataFrame([("A,1" + end, "A,1")], "bad string, good string")
    fits = row.select(line_fits(F.col("bad"), ["string", "int"]), line_fits(F.col("good"), ["string", "int"]))
    assert tuple(fits.collect()[0]) == (False, True)


def test_good_lines_are_parsed_without_judging_them_again(spark):
    # Made up for the test: signs, blanks, missing values, bounds and texts that look like numbers.
    texts = ["a,+5, .5 ,1D,-2147483648", " x\t,-0,5.,?,2147483647", ",?,,NaN,007\r", "7,,-0.10, ,1"]
    lines = table(spark, [("f", i, T0, text) for i, text in enumerate(texts)])
    judged = pl.good_rows(pl.judge_pair_lines(lines, COLUMNS)).drop("fields", "status", "reason")
    parsed = pl.parse_good_lines(lines, COLUMNS)
    assert parsed.dtypes == judged.dtypes
    assert parsed.orderBy("line_no").collect() == judged.orderBy("line_no").collect()
    assert parsed.count() == len(texts)
