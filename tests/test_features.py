"""Category dictionary, vectors, scaling and naive Bayes against MLlib."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector

from rescon.operators import features as feat


def test_dictionary_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in "HHEECCX"], "predss_r1_4 string")
    got = {r.value: (r.idx, r.n) for r in feat.string_index_fit(df).collect()}
    assert got == {"C": (0.0, 2), "E": (1.0, 2), "H": (2.0, 2), "X": (3.0, 1)}


def test_index_apply_fails_on_null_and_unknown(spark):
    labels = ["C", "E", "H"]
    ok = feat.string_index_apply(spark.createDataFrame([("H",), ("C",)], "predss_r1_4 string"), labels)
    assert [r.predss_r1_4_idx for r in ok.collect()] == [2.0, 0.0]
    with pytest.raises(Exception):
        feat.string_index_apply(spark.createDataFrame([("Q",)], "predss_r1_4 string"), labels).collect()
    with pytest.raises(Exception):
        feat.string_index_apply(spark.createDataFrame([(None,)], "predss_r1_4 string"), labels).collect()


def test_minmax_scaling(spark):
    df = spark.createDataFrame([([1.0, 5.0], 0), ([3.0, 5.0], 1)], "features array<double>, class int")
    fitted = feat.minmax_fit(df, "features", size=2)
    ranges = feat.minmax_ranges(fitted)
    assert ranges == [(1.0, 3.0), (5.0, 5.0)]
    other = spark.createDataFrame([([0.0, 1.0], 0), ([2.0, 9.0], 1)], "features array<double>, class int")
    scaled = [r.scaled for r in feat.minmax_apply(other, ranges, "features").orderBy("class").collect()]
    assert scaled == [[0.0, 0.5], [0.5, 0.5]]


def test_naive_bayes_closed_form_matches_mllib(spark):
    data = [([0.1, 0.5, 0.9], 0), ([0.2, 0.0, 0.3], 0), ([0.9, 0.8, 0.1], 1), ([0.7, 0.1, 0.0], 1), ([0.4, 0.4, 0.4], 1)]
    df = spark.createDataFrame(data, "scaled array<double>, class int")
    ours = {(r["class"], r.slot): (r.log_prior, r.log_theta) for r in feat.naive_bayes_fit(df, 0.7, size=3).collect()}
    model = NaiveBayes(modelType="multinomial", smoothing=0.7, featuresCol="v", labelCol="label").fit(
        df.select(array_to_vector("scaled").alias("v"), df["class"].cast("double").alias("label"))
    )
    pi, theta = model.pi.toArray(), model.theta.toArray()
    for c in (0, 1):
        for j in range(3):
            assert ours[(c, j)][0] == pytest.approx(pi[c], abs=1e-12)
            assert ours[(c, j)][1] == pytest.approx(theta[c][j], abs=1e-12)


def test_naive_bayes_zero_smoothing_gives_minus_infinity(spark):
    df = spark.createDataFrame([([0.0, 1.0], 0), ([1.0, 1.0], 1)], "scaled array<double>, class int")
    got = {(r["class"], r.slot): r.log_theta for r in feat.naive_bayes_fit(df, 0.0, size=2).collect()}
    assert got[(0, 0)] == -math.inf


def test_dictionary_join_splits_frequent_and_rare_values(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'often' ELSE CAST(id AS STRING) END AS value", "'old' AS value_idx")
    dictionary = feat.string_index_fit(rows, "value")
    index = {r.value: r.idx for r in dictionary.collect()}
    assert index["often"] == 0 and sorted(index.values()) == list(range(2001))
    assert [v for v in sorted(index, key=index.get)][1:] == sorted(v for v in index if v != "often")
    for frequent in (5, 10_000):
        monkeypatch.setattr(feat, "FREQUENT_VALUES", frequent)
        got = feat.dictionary_join(rows, dictionary, "value").collect()
        assert len(got) == 3000 and all(r.value_idx == index[r.value] for r in got)
        for odd in ("unknown", None):
            with pytest.raises(Exception, match="no index"):
                feat.dictionary_join(spark.createDataFrame([(odd,)], "value string"), dictionary, "value").collect()
