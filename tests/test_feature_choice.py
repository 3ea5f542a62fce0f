"""Greedy choice of columns against a plain computation, on rows made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from rescon.operators.feature_choice import greedy_features


def entropy(label, *columns) -> float:
    """Bits of the label that the columns leave open."""
    cells, groups = Counter(zip(label, *columns)), Counter(zip(*columns)) if columns else Counter({(): len(label)})
    return -sum(n * math.log2(n / groups[cell[1:]]) for cell, n in cells.items()) / len(label)


def test_columns_follow_their_conditional_gain(spark):
    chance = random.Random(6)
    rows = []
    for _ in range(1500):
        y, a, b = chance.randrange(2), chance.random(), chance.choice(["x", "y", None])
        strong = y + chance.gauss(0, 0.6) if chance.random() < 0.95 else None
        weak = (3 if b == "x" else 0) + 2 * y + chance.randrange(5)
        rows.append((y if chance.random() < 0.99 else None, strong, strong, weak, b, a, 7, None))
    names = ["strong", "copy", "weak", "text", "noise", "same", "empty"]
    frame = spark.createDataFrame(rows, "class int, strong double, copy double, weak int, text string, noise double, same int, empty double")
    got = greedy_features(frame, [(k + 1, n.upper(), n) for k, n in enumerate(names)], rounds=5).collect()

    kept = [r for r in rows if r[0] is not None]
    label, columns = [r[0] for r in kept], {}
    for k, name in enumerate(names):
        values = [r[k + 1] for r in kept]
        filled = sorted(v for v in values if v is not None)
        columns[name] = values if name == "text" else [None if v is None else 10 * filled.index(v) // len(filled) for v in values]
    chosen = []
    for r in got:
        def gain(name):
            alone = entropy(label) - entropy(label, columns[name])
            return round(min([alone, *(entropy(label, columns[s]) - entropy(label, columns[s], columns[name]) for s in chosen)]), 10)
        best = max(names, key=lambda n: (gain(n), -names.index(n)))
        assert (r["round"], r.position, r.name) == (len(chosen) + 1, names.index(best) + 1, best.upper())
        assert r.gain == pytest.approx(gain(best), abs=2e-10)
        chosen.append(best)
    assert chosen[0] == "strong" and "copy" not in chosen and "same" not in chosen and len(chosen) == 4


def test_no_rows_choose_nothing(spark):
    assert greedy_features(spark.createDataFrame([], "class int, a double"), [(1, "a", "a")]).collect() == []
