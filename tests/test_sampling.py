"""Balancing and splitting: exact counts, brute-force agreement, layout independence."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rescon.functions.hashing import unit_hash
from rescon.operators import sampling


def rows(spark, negatives, positives, extra=()):
    data = [("f", i, 0) for i in range(negatives)] + [("g", i, 1) for i in range(positives)] + list(extra)
    return spark.createDataFrame(data, "file string, line_no bigint, class int")


def brute_first(df, limits, salt="sample"):
    ranked = df.withColumn("_h", unit_hash(salt, "file", "line_no")).withColumn(
        "_r", F.row_number().over(Window.partitionBy("class").orderBy("_h", "file", "line_no"))
    )
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | ((F.col("class") == c) & (F.col("_r") <= n))
    return sorted(tuple(r) for r in ranked.where(cond).select("file", "line_no", "class").collect())


@pytest.mark.parametrize("bits", [1, 3, 16])
@pytest.mark.parametrize("limit", [0, 1, 17, 250, 400])
def test_first_rows_match_brute_force(spark, bits, limit):
    df = rows(spark, 400, 150)
    got = sampling.first_rows_per_class(df, {0: limit, 1: limit}, bucket_bits=bits)
    assert sorted(tuple(r) for r in got.collect()) == brute_first(df, {0: limit, 1: limit})


@pytest.mark.parametrize("neg,pos", [(7, 3), (3, 7), (5, 5)])
def test_undersample_exact_balance(spark, neg, pos):
    df = rows(spark, neg, pos, extra=[("h", 1, None), ("h", 2, 2)])
    out = sampling.undersample(df)
    counts = dict((r["class"], r["count"]) for r in out.groupBy("class").count().collect())
    m = min(neg, pos)
    assert counts == {0: m, 1: m}
    minority = 0 if neg <= pos else 1
    assert out.where(F.col("class") == minority).count() == m


def test_undersample_one_class_is_empty(spark):
    out = sampling.undersample(rows(spark, 5, 0))
    assert out.count() == 0
    assert sampling.minority_size(rows(spark, 5, 0)).collect()[0].m == 0


def test_choices_do_not_depend_on_layout(spark):
    df = rows(spark, 3000, 1200)
    a = sorted(tuple(r) for r in sampling.undersample(df).collect())
    b = sorted(tuple(r) for r in sampling.undersample(df.repartition(7)).collect())
    assert a == b
    s1 = sorted(tuple(r) for r in sampling.train_test_split(df).collect())
    s2 = sorted(tuple(r) for r in sampling.train_test_split(df.repartition(3)).collect())
    assert s1 == s2


def test_split_is_disjoint_complete_and_near_80(spark):
    df = rows(spark, 12000, 12000)
    split = sampling.train_test_split(df)
    assert split.count() == 24000
    share = split.where("split = 'train'").count() / 24000
    assert 0.78 <= share <= 0.82
    counts = {r.split: r for r in sampling.split_counts(split).collect()}
    assert counts["all"].total == counts["train"].total + counts["test"].total
    assert counts["all"].positives == counts["all"].negatives == 12000


def test_undersample_approx_keeps_minority_and_close_majority(spark):
    df = rows(spark, 30000, 10000)
    out = sampling.undersample_approx(df)
    counts = dict((r["class"], r["count"]) for r in out.groupBy("class").count().collect())
    assert counts[1] == 10000
    assert abs(counts[0] - 10000) <= 500
    again = dict((r["class"], r["count"]) for r in sampling.undersample_approx(df.repartition(4)).groupBy("class").count().collect())
    assert again == counts


def test_copies_are_taken_as_a_whole_multiset(spark):
    # Made-up rows: one key repeated many times (identical copies) among unique rows.
    data = [("hot", 1, 0)] * 500 + [("f", i, 0) for i in range(300)] + [("g", i, 1) for i in range(200)]
    df = spark.createDataFrame(data, "file string, line_no bigint, class int")
    out = sampling.first_rows_per_class(df, {0: 200, 1: 200}, bucket_bits=1)
    counts = dict((r["class"], r["count"]) for r in out.groupBy("class").count().collect())
    assert counts == {0: 200, 1: 200}
    again = sampling.first_rows_per_class(df.repartition(5), {0: 200, 1: 200}, bucket_bits=1)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in again.collect())
    # Brute force with copies ranked next to each other (same hash, same key).
    assert sorted(tuple(r) for r in out.collect()) == brute_first(df, {0: 200, 1: 200})
