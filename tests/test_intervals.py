"""Metric intervals against a plain bootstrap."""

from __future__ import annotations

import numpy as np
import pytest

from rescon.operators.intervals import metric_intervals

SCHEMA = "score double, prediction double, label double"


def auc(score: np.ndarray, label: np.ndarray) -> float:
    values, place = np.unique(score, return_inverse=True)
    negative, positive = (np.bincount(place[label == y], minlength=len(values)) for y in (0, 1))
    return float((positive * (np.cumsum(negative) - negative / 2)).sum() / (negative.sum() * positive.sum()))


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    label = (random.random(2500) < 0.45).astype(float)
    score = np.round(label + random.normal(size=2500) * 1.5, 1)
    return score, (score > 0.6).astype(float), label


def test_ends_are_those_of_drawing_rows_with_replacement(spark, rows):
    score, prediction, label = rows
    random, drawn = np.random.default_rng(5), []
    for _ in range(4000):
        k = random.integers(0, len(score), len(score))
        p, y = prediction[k], label[k]
        hits = (p * y).sum()
        drawn.append((100 * (p == y).mean(), 2 * hits / (p.sum() + y.sum()), hits / y.sum(), auc(score[k], y)))
    low, high = np.percentile(drawn, [2.5, 97.5], axis=0)
    frame = spark.createDataFrame(list(zip(*(c.tolist() for c in rows))), SCHEMA)
    got = metric_intervals(frame.repartition(5)).collect()
    assert [r.metric for r in got] == ["accuracy_pct", "f1", "recall", "auc"]
    assert got[3].value == pytest.approx(auc(score, label))
    for r, a, b in zip(got, low, high):
        assert a == pytest.approx(r.low, abs=0.15 * (b - a)) and b == pytest.approx(r.high, abs=0.15 * (b - a))
    assert metric_intervals(frame.coalesce(1)).collect() == got


def test_metrics_without_a_value_have_no_interval(spark):
    one_class = spark.createDataFrame([(0.5, 0.0, 0.0), (None, 0.0, 0.0)], SCHEMA)
    assert [tuple(r)[1:] for r in metric_intervals(one_class).collect()] == [(100.0, 100.0, 100.0)] + [(None, None, None)] * 3
    assert all(r.value is None and r.low is None for r in metric_intervals(one_class.limit(0)).collect())
