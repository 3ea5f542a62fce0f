"""Calibration and precision of predicted contacts, and the choice of chains, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rescon.operators import contacts, metrics, pairs

SCHEMA = "chain_id string, res_i int, res_j int, class int, probability double"


@pytest.fixture(scope="module")
def rows():
    chance, found = random.Random(12), {}
    for _ in range(1500):
        i = chance.randrange(60)
        j = i + chance.randrange(3, 40)
        p = None if chance.random() < 0.05 else round(chance.random(), 2)
        found[(chance.choice("aaaaab"), i, j)] = (chance.choice([None, 2]) if chance.random() < 0.2 else int(chance.random() < (p or 0) ** 2), p)
    return [(*k, *v) for k, v in found.items()]


def test_calibration_is_the_closest_rising_function(spark, rows):
    got = contacts.calibrated(spark.createDataFrame(rows, SCHEMA)).collect()
    labels = defaultdict(list)
    for *_, y, p in rows:
        if p is not None and y in (0, 1):
            labels[p].append(y)
    blocks = []  # pool neighbours while their means fall
    for p in sorted(labels):
        blocks.append([[p], sum(labels[p]), len(labels[p])])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    want = {p: total / n for ps, total, n in blocks for p in ps}
    assert len(got) == len(rows)
    for r in got:
        assert r.calibrated is None if r.probability is None else r.calibrated == pytest.approx(want[r.probability]) or r.probability not in want
    unlabelled = spark.createDataFrame([("a", 1, 9, None, 0.5)], SCHEMA)
    assert contacts.calibrated(unlabelled).first().calibrated is None


def test_precision_of_the_most_likely_pairs(spark, rows):
    length, groups = defaultdict(int), defaultdict(list)
    for c, i, j, y, p in rows:
        length[c] = max(length[c], j)
        if p is not None and y in (0, 1) and j - i >= 6:
            groups[c, "long" if j - i >= 24 else "medium" if j - i >= 12 else "short"].append((-p, i, j, y))
    want = set()
    for (c, band), found in groups.items():
        top = sorted(found)[: max(1, math.ceil(length[c] / 5))]
        hits = sum(r[3] for r in top)
        want.add((c, band, len(found), sum(r[3] for r in found), len(top), hits, hits / len(top)))
    assert {tuple(r) for r in contacts.top_precision(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_kept_chains_are_unlinked_and_come_first(spark):
    chance = random.Random(13)
    sizes = {f"c{k}": chance.randrange(1, 8) for k in range(120)}
    links = [(f"c{chance.randrange(130)}", f"c{chance.randrange(130)}") for _ in range(260)]
    order = sorted(sizes, key=lambda c: (-sizes[c], c))
    linked, want = defaultdict(set), {}
    for a, b in links:
        linked[a].add(b)
        linked[b].add(a)
    for c in order:
        want[c] = next((k for k in order[: order.index(c)] if want[k] == k and k in linked[c]), c)
    frames = spark.createDataFrame(list(sizes.items()), "chain_id string, pairs bigint"), spark.createDataFrame(links, "a string, b string")
    got = pairs.nonredundant_chains(*frames).collect()
    assert {r.chain_id: r.representative for r in got} == want
    assert all(r.kept == (r.representative == r.chain_id) and r.pairs == sizes[r.chain_id] for r in got)
    assert all(r.kept for r in pairs.nonredundant_chains(frames[0], frames[1].limit(0)).collect())


def test_areas_by_key_equal_single_areas(spark):
    chance = random.Random(14)
    scored = [(k, round(chance.gauss(k * y, 1), 1), float(y)) for k in range(3) for y in (0, 1) for _ in range(200)] + [(9, 0.5, 1.0), (8, None, 0.0)]
    frame = spark.createDataFrame(scored, "key int, score double, label double")
    got = metrics.roc_areas(frame, "key", buckets=20)
    assert got == {k: pytest.approx(metrics.auc_roc(frame.where(F.col("key") == k)).first()[0]) for k in range(3)}
