"""Metric operators on hand-worked cases, brute force and MLlib."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from rescon.operators import metrics


def scored(spark, pairs, scores=None):
    scores = scores or [float(p) for p, _ in pairs]
    data = [(float(s), float(p), float(y)) for (p, y), s in zip(pairs, scores)]
    return spark.createDataFrame(data, "score double, prediction double, label double")


def test_hand_worked_metrics(spark):
    df = scored(spark, [(0, 0), (1, 0), (1, 0), (0, 1), (1, 1), (1, 1), (1, 1)])
    row = metrics.metrics_summary(df).collect()[0]
    assert (row.tn, row.fp, row.fn, row.tp, row.n) == (1, 2, 1, 3, 7)
    assert row.accuracy_pct == 57.143
    assert row.f1 == pytest.approx(2 / 3)
    assert row.recall == pytest.approx(0.75)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 1, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 3}


def test_nothing_predicted_positive(spark):
    row = metrics.metrics_summary(scored(spark, [(0, 0), (0, 1)])).collect()[0]
    assert row.f1 == 0.0 and row.recall == 0.0


def test_no_positives(spark):
    df = scored(spark, [(0, 0), (0, 0)])
    row = metrics.metrics_summary(df).collect()[0]
    assert row.accuracy_pct == 100.0 and row.f1 is None and row.recall is None and row.auc is None
    assert len(metrics.confusion_matrix(df).collect()) == 4


def test_auc_with_a_tie(spark):
    df = scored(spark, [(0, 0), (0, 0), (1, 1), (1, 1)], scores=[0.1, 0.4, 0.4, 0.8])
    assert metrics.auc_roc(df).collect()[0].auc == pytest.approx(0.875)


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("distinct", [5, 3000])
def test_exact_auc_against_brute_force_and_mllib(spark, distinct):
    rnd = random.Random(distinct)
    rows = []
    for _ in range(2500):
        y = rnd.random() < 0.4
        s = round(rnd.gauss(0.6 if y else 0.4, 0.2) * distinct) / distinct
        rows.append((s, int(y)))
    df = spark.createDataFrame([(s, 0.0, float(y)) for s, y in rows], "score double, prediction double, label double")
    exact = metrics.auc_roc(df, buckets=64).collect()[0].auc
    assert exact == pytest.approx(brute_auc(rows), abs=1e-12)
    assert metrics.auc_roc(df).collect()[0].auc == pytest.approx(exact, abs=1e-12)
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(df)
    assert exact == pytest.approx(mllib, abs=1e-9)
    binned = metrics.auc_roc_binned(df, buckets=1000).collect()[0].auc
    assert abs(binned - exact) <= 0.01


def test_binned_auc_of_skewed_scores(spark):
    """Most rows share one score; the rest have thousands, and positives are rare."""
    rnd = random.Random(5)
    rows = [(0.0, int(rnd.random() < 0.02)) for _ in range(6000)]
    rows += [(rnd.gauss(0.01, 0.01), int(rnd.random() < 0.2)) for _ in range(2500)]
    df = spark.createDataFrame([(s, float(y)) for s, y in rows], "score double, label double")
    assert abs(metrics.auc_roc_binned(df).collect()[0].auc - brute_auc(rows)) <= 0.01


def test_information_gain_of_clear_cases(spark):
    rows = [(k % 2, k % 2, "same", None if k < 4 else "x", [0.0, -0.0][k % 2]) for k in range(8)]
    df = spark.createDataFrame(rows, "class int, tells int, constant string, holes string, zero double")
    got = metrics.information_gain(df, [(k, c, c) for k, c in enumerate(df.columns[1:], 1)]).collect()
    assert {r.name: (r.rows, r.gain) for r in got} == {"tells": (8, 1.0), "constant": (8, 0.0), "holes": (4, 0.0), "zero": (8, 0.0)}
    none = metrics.information_gain(df.where("false"), [(1, "tells", "tells")]).collect()
    assert [(r.rows, r.gain) for r in none] == [(0, None)]


def test_prediction_pairs_round_half_up(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.49, 0.0)], "prediction double, label double")
    got = [tuple(r) for r in metrics.prediction_pairs(df).collect()]
    assert got == [(1.0, 1.0), (0.0, 0.0)]
