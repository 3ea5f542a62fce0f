"""The stored pair table: merges, broken merges and rewritten buckets, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from rescon.operators import pair_table
from rescon.operators.pairs import latest_per_pair

SCHEMA = "chain_id string, res_i int, res_j int, file string, line_no bigint, landed timestamp, class int"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n)


def test_merges_keep_the_latest_version(spark, scratch):
    chance = random.Random(8)
    make = lambda: (chance.choice("abcd"), chance.randrange(12), 30, chance.choice("fg"), chance.randrange(50), day(chance.randrange(1, 9)), chance.choice([0, 1, None]))
    table, seen = os.path.join(scratch, "pairs"), []
    for _ in range(4):
        batch = list({r[:6]: r for r in (make() for _ in range(40))}.values())
        seen += [r for r in batch if r[:6] not in {s[:6] for s in seen}]
        got = pair_table.merge_into(spark, table, spark.createDataFrame([r for r in seen if r[:6] in {b[:6] for b in batch}], SCHEMA), buckets=5)
        want = latest_per_pair(spark.createDataFrame(seen, SCHEMA))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_only_changed_buckets_are_written(spark, scratch):
    rows = [("a", k, 90, "f", k, day(2), 0) for k in range(60)]
    pair_table.merge_into(spark, scratch, spark.createDataFrame(rows, SCHEMA), buckets=7)
    version, buckets, before = pair_table.manifest(spark, scratch)
    assert (version, buckets, set(before)) == (1, 7, set(range(7)))
    again = [*rows, ("a", 5, 90, "f", 5, day(1), 1), (None, 5, 90, "f", 5, day(9), 1)]
    pair_table.merge_into(spark, scratch, spark.createDataFrame(again, SCHEMA))
    assert pair_table.manifest(spark, scratch) == (1, 7, before)
    got = pair_table.merge_into(spark, scratch, spark.createDataFrame([("a", 5, 90, "g", 1, day(3), 1)], SCHEMA))
    version, _, after = pair_table.manifest(spark, scratch)
    assert version == 2 and sum(after[b] != before[b] for b in before) == 1
    assert got.count() == 60 and [r.file for r in got.where("res_i = 5").collect()] == ["g"]


def test_a_broken_merge_leaves_the_old_state(spark, scratch, monkeypatch):
    first = pair_table.merge_into(spark, scratch, spark.createDataFrame([("a", 1, 9, "f", 1, day(2), 0)], SCHEMA))
    newer = spark.createDataFrame([("a", 1, 9, "g", 1, day(3), 1)], SCHEMA)
    with monkeypatch.context() as patch:  # the manifest cannot be written
        patch.setattr(pair_table, "_MANIFEST", pair_table._MANIFEST + ", missing int")
        with pytest.raises(Exception):
            pair_table.merge_into(spark, scratch, newer)
    nothing = spark.createDataFrame([], SCHEMA)
    assert pair_table.merge_into(spark, scratch, nothing).collect() == first.collect()
    assert [r.file for r in pair_table.merge_into(spark, scratch, newer).collect()] == ["g"]


def test_an_empty_table(spark, scratch):
    assert pair_table.merge_into(spark, scratch, spark.createDataFrame([], SCHEMA)).collect() == []
