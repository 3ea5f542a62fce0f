"""Confidence intervals of metrics, by a Poisson bootstrap in one pass over the scored rows.

A resample takes every row a Poisson(1) number of times.  Rows of one score,
prediction and label are drawn together, from a Poisson distribution with their
number as mean.  Random numbers are seeded by the score itself, so the result does
not depend on partitions or runs.

Scores are sorted in ranges.  Each range returns, for every resample, its counts
and the ROC area inside it; running sums over the ranges give the whole area.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.operators import metrics

METRICS = ("accuracy_pct", "f1", "recall", "auc")
RESAMPLES = 1000
_CELLS = ("tn", "fp", "fn", "tp", "negative", "positive", "other")


def _cells(scored: DataFrame, score: str, prediction: str, label: str) -> DataFrame:
    """Row counts per score, by prediction and label; the last three cells hold rows without a 0/1 prediction or label."""
    p, y = F.col(prediction), F.col(label)
    known = F.coalesce(p.isin(0, 1), F.lit(False))
    tests = [(p == 0) & (y == 0), (p == 1) & (y == 0), (p == 0) & (y == 1), (p == 1) & (y == 1), ~known & (y == 0), ~known & (y == 1)]
    tests.append(~F.coalesce(y.isin(0, 1), F.lit(False)))
    # Adding zero turns -0.0 into 0.0, which is the same score.
    by_score = scored.groupBy((F.col(score).cast("double") + 0.0).alias("score"))
    return by_score.agg(*(F.count_if(t).alias(c) for c, t in zip(_CELLS, tests)))


def resampled_metrics(scored: DataFrame, score="score", prediction="prediction", label="label", resamples: int = RESAMPLES) -> DataFrame:
    """One row for each resample: ``accuracy_pct``, ``f1``, ``recall`` and ``auc``."""

    def draw(batches):
        total = np.zeros((len(_CELLS), resamples))
        below, above, area, first = np.zeros(resamples), np.zeros(resamples), np.zeros(resamples), None
        for batch in batches:
            table = np.stack([np.asarray(c, float) for c in batch.columns[1:]], axis=1)
            for value, counts in zip(batch.column(0).to_pylist(), table):
                drawn = np.zeros((len(_CELLS), resamples))
                seed = 0 if value is None else int(np.float64(value).view(np.uint64)) + 1
                random = np.random.Generator(np.random.PCG64(seed))
                used = np.flatnonzero(counts)
                drawn[used] = random.poisson(counts[used, None], (len(used), resamples))
                total += drawn
                if value is None:  # no place in the order
                    continue
                first = value if first is None else first
                negative, positive = drawn[[0, 1, 4]].sum(0), drawn[[2, 3, 5]].sum(0)
                area += positive * (below + negative / 2)
                below += negative
                above += positive
        if total.any():
            columns = {"first": pa.array([first] * resamples, pa.float64()), "resample": np.arange(resamples)}
            columns |= dict(zip(_CELLS, total)) | {"below": below, "above": above, "area": area}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(["first double", "resample bigint", *(f"{c} double" for c in (*_CELLS, "below", "above", "area"))])
    ranges = _cells(scored, score, prediction, label).repartitionByRange("score").sortWithinPartitions("score").mapInArrow(draw, schema)
    before = Window.partitionBy("resample").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("area") + F.col("above") * F.coalesce(F.sum("below").over(before), F.lit(0.0))
    sums = ranges.withColumn("pairs", pairs).groupBy("resample").agg(*(F.sum(c).alias(c) for c in (*_CELLS, "below", "above", "pairs")))
    counted = sums.withColumn("n", sum((F.col(c) for c in _CELLS), F.lit(0.0)))
    return counted.select(
        metrics.accuracy_expr().alias("accuracy_pct"), metrics.f1_expr().alias("f1"), metrics.recall_expr().alias("recall"),
        F.try_divide("pairs", F.col("below") * F.col("above")).alias("auc"),
    )


def metric_intervals(scored: DataFrame, score="score", prediction="prediction", label="label", resamples: int = RESAMPLES) -> DataFrame:
    """``(metric, value, low, high)``: each metric with the middle 95% of its resampled values; null without a value."""
    values = metrics.summarize(scored, score, prediction, label)
    ends = [F.percentile(m, F.lit(share)).alias(f"{m}_{share}") for m in METRICS for share in (0.025, 0.975)]
    found = iter(resampled_metrics(scored, score, prediction, label, resamples).agg(*ends).first())
    rows = [(m, values[m], *((low, high) if values[m] is not None else (None, None))) for m, low, high in zip(METRICS, found, found)]
    return scored.sparkSession.createDataFrame(rows, "metric string, value double, low double, high double")
