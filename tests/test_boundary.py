"""Balancing at the class boundary, against comparing all rows."""

from __future__ import annotations

import numpy as np
import pytest

from rescon.operators import boundary

SCHEMA = "file string, line_no bigint, x double, y double, z double, letter string, class int"


def made_up_rows(n=3000, seed=3):
    """Random rows, a fifth of them of class 1 and those crowded in one corner; some rows are copies."""
    random = np.random.default_rng(seed)
    data = []
    for i in range(n):
        contact = i % 5 == 0
        x, y, z = random.random(3) * ((0.4, 0.5, 1.0) if contact else (1.0, 1.0, 1.0))
        data.append(("f", i, float(x), float(round(y * 20)), float(z) * 7 - 3, "HEC"[i % 3], int(contact)))
    return data + [("g", *row[1:]) for row in data[:300]]


def least_distances(data):
    """Distance of each row of class 0 to the nearest row of class 1 with its letter."""
    at = np.array([row[2:5] for row in data])
    at = (at - at.min(0)) / (at.max(0) - at.min(0))
    letters, classes = np.array([row[5] for row in data]), np.array([row[6] for row in data])
    out = {}
    for i in np.flatnonzero(classes == 0):
        near = at[(classes == 1) & (letters == letters[i])]
        out[data[i][:2]] = np.sqrt(((near - at[i]) ** 2).sum(1)).min() if len(near) else np.inf
    return out


def test_finds_the_rows_nearest_to_the_smaller_class(spark):
    data = made_up_rows()
    rows = boundary.boundary_undersample(spark.createDataFrame(data, SCHEMA), ["x", "y", "z"], ["letter"]).collect()
    least = least_distances(data)
    m = sum(row[6] for row in data)
    assert sorted(r[:2] for r in rows if r["class"] == 1) == sorted(row[:2] for row in data if row[6])
    chosen = {r[:2]: r.distance for r in rows if r["class"] == 0}
    assert len(chosen) == m
    # A distance found belongs to a real row, so it is never below the least.
    assert all(d >= least[key] - 1e-9 for key, d in chosen.items())
    cut = sorted(least.values())[m - 1]
    assert np.mean([least[key] <= cut for key in chosen]) >= 0.9


def test_choice_does_not_depend_on_layout(spark):
    df = spark.createDataFrame(made_up_rows(600), SCHEMA)
    one = boundary.boundary_undersample(df.coalesce(1), ["x", "y", "z"], ["letter"]).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = boundary.boundary_undersample(df.repartition(7), ["x", "y", "z"], ["letter"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(one, key=lambda r: r[:2]) == sorted(other, key=lambda r: r[:2])


@pytest.mark.parametrize("data, want", [
    ([], []),
    ([("f", 1, 1.0, 1.0, 1.0, "H", 0)], []),
    # Letter E has no row of class 1, so its row comes last although it is equal otherwise.
    ([("f", 1, 1.0, 1.0, 1.0, "H", 1), ("f", 2, 1.0, 1.0, 1.0, "E", 0), ("f", 3, 2.0, 1.0, 1.0, "H", 0)], [(1, None), (3, 1.0)]),
    ([("f", 1, 1.0, 1.0, 1.0, None, None), ("f", 2, 1.0, 1.0, 1.0, "E", 0), ("f", 3, 1.0, 1.0, 1.0, "E", 1)], [(2, 0.0), (3, None)]),
])
def test_odd_rows(spark, data, want):
    rows = boundary.boundary_undersample(spark.createDataFrame(data, SCHEMA), ["x", "y", "z"], ["letter"]).collect()
    assert sorted((r.line_no, r.distance) for r in rows) == want


def test_columns_named_like_its_own(spark):
    df = spark.createDataFrame([("f", 1, 1.0, "a", 1.0, 1), ("f", 2, 2.0, "b", 7.0, 0)], "file string, line_no bigint, at double, kind string, distance double, class int")
    rows = boundary.boundary_undersample(df, ["at"]).collect()
    assert sorted(tuple(r) for r in rows) == [("f", 1, 1.0, "a", 1, None), ("f", 2, 2.0, "b", 0, 1.0)]


def test_more_points_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(boundary, "RANGE_ROWS", 500)
    points = spark.range(1000).selectExpr("array('H') AS kind", "array(id / 1000D) AS at", "id % 5 = 0 AS target")
    found = boundary.nearest_targets(points, 1, curves=10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(range" in plan and ", 21)" in plan.split("rangepartitioning(range")[1].splitlines()[0]
    # Multiples of 5 are targets, and no other point is more than 2 steps from one.
    assert max(r.distance for r in found.collect()) == pytest.approx(0.004)
