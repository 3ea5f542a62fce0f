"""Evaluation of scored rows: confusion counts, accuracy, F1, recall, ROC area.

Scored rows carry a class-1 ``score``, a hard ``prediction`` and a ``label``.
Class 1 is the positive class.  Every figure is a DataFrame computed by
aggregates on the executors; only a bounded list of score-bucket boundaries
ever reaches the driver.

Exact ROC area counts, over all (positive, negative) pairs, the share in
which the positive scores higher, ties counting one half.  Grouping rows by
score turns that into a sum over distinct scores::

    AUC = sum_s  p(s) * (negatives scored below s + q(s) / 2)  /  (P * Q)

"Negatives below s" is a running sum in score order.  Rather than in one
global ordered window, it is found in ranges: the distinct scores are cut at
approximate quantiles into at most ``buckets`` ranges, whose totals give each
range's offset (a small table), and a window inside each range gives the rest.
The result is exact whatever the cut points are.

The binned area of a ROC curve with at most ``buckets`` thresholds treats each
range as one tied group.  Its cut points are quantiles of the rows of each
class, so no range holds much of a class besides the rows of one score.

The scored rows are read once: they are reduced to counts per (score,
prediction), persisted, and every figure comes from that table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1000


def confusion_counts(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: n, tn, fp, fn, tp."""
    p, y = F.col(prediction), F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Exactly four rows ``(label, prediction, n)``; empty cells hold 0."""
    counts = confusion_counts(scored, prediction, label)
    return counts.selectExpr(
        "stack(4, 0D, 0D, tn, 0D, 1D, fp, 1D, 0D, fn, 1D, 1D, tp) AS (label, prediction, n)"
    )


def accuracy_expr() -> F.Column:
    """Percent of correct predictions to 3 decimals, half up; null without rows."""
    return F.round(F.try_divide(100.0 * (F.col("tp") + F.col("tn")), F.col("n").cast("double")), 3)


def f1_expr() -> F.Column:
    """F1 of class 1; null when 2tp + fp + fn = 0."""
    return F.try_divide(
        2.0 * F.col("tp"), (2 * F.col("tp") + F.col("fp") + F.col("fn")).cast("double")
    )


def recall_expr() -> F.Column:
    """Recall of class 1; null when there are no positives."""
    return F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))


def accuracy(scored: DataFrame, prediction="prediction", label="label") -> DataFrame:
    return confusion_counts(scored, prediction, label).select(accuracy_expr().alias("accuracy_pct"))


def f1_score(scored: DataFrame, prediction="prediction", label="label") -> DataFrame:
    return confusion_counts(scored, prediction, label).select(f1_expr().alias("f1"))


def recall_score(scored: DataFrame, prediction="prediction", label="label") -> DataFrame:
    return confusion_counts(scored, prediction, label).select(recall_expr().alias("recall"))


def prediction_pairs(scored: DataFrame, prediction="prediction", label="label") -> DataFrame:
    """``(prediction, label)`` rounded half up to whole numbers, as floats."""
    return scored.select(
        F.round(F.col(prediction)).cast("float").alias("prediction"),
        F.round(F.col(label)).cast("float").alias("label"),
    )


SUMMARY_SCHEMA = (
    "n bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy_pct double, f1 double, recall double, "
    "auc double"
)


def score_groups(scored: DataFrame, score: str = "score", prediction: str = "prediction",
                 label: str = "label") -> DataFrame:
    """Scored rows reduced to ``(_s, _pred, _p, _q, _n)``: per score and prediction, positives,
    negatives and all rows.  One partial aggregate; every figure below is derived from it."""
    y = F.col(label)
    return scored.groupBy(F.col(score).cast("double").alias("_s"), F.col(prediction).alias("_pred")).agg(
        F.count_if(y == 1).alias("_p"), F.count_if(y == 0).alias("_q"), F.count(F.lit(1)).alias("_n")
    )


def _group_stats(groups: DataFrame) -> dict:
    """Confusion counts and class totals (one small job)."""
    pred, valid = F.col("_pred"), F.col("_s").isNotNull()
    row = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(pred == 0, F.col("_q"))), F.lit(0)).alias("tn"),
        F.coalesce(F.sum(F.when(pred == 1, F.col("_q"))), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when(pred == 0, F.col("_p"))), F.lit(0)).alias("fn"),
        F.coalesce(F.sum(F.when(pred == 1, F.col("_p"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(valid, F.col("_p"))), F.lit(0)).alias("pos"),
        F.coalesce(F.sum(F.when(valid, F.col("_q"))), F.lit(0)).alias("neg"),
    ).collect()[0]
    return row.asDict()


def _cut_points(scores: DataFrame, ranges: int) -> list[float]:
    """At most ``ranges`` - 1 approximate quantiles of ``_s`` for each ``_y`` (a bounded list)."""
    shares = [i / ranges for i in range(1, ranges)]
    rows = scores.groupBy("_y").agg(F.percentile_approx("_s", shares, 10 * ranges).alias("cuts")).collect()
    return sorted({c for r in rows for c in r["cuts"] or [] if c not in (float("inf"), float("-inf"))})


def _area(rows: DataFrame, groups: DataFrame, stats: dict, exact: bool, buckets: int) -> float | None:
    """ROC area from score groups: exact, or with each of at most ``buckets`` ranges as one tie."""
    pos, neg = int(stats["pos"]), int(stats["neg"])
    if pos == 0 or neg == 0:
        return None
    by_score = groups.where(F.col("_s").isNotNull()).groupBy("_s").agg(
        F.sum("_p").alias("_p"), F.sum("_q").alias("_q")
    )
    if exact:
        cuts = _cut_points(by_score.select("_s", F.lit(0).alias("_y")), buckets)
    else:
        cuts = _cut_points(rows.where(F.col("_y").isin(0, 1)), buckets // 2)
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep").transform(by_score)
    else:
        bucketed = by_score.withColumn("_b", F.lit(0.0))
    totals = bucketed.groupBy("_b").agg(F.sum("_p").alias("_pb"), F.sum("_q").alias("_qb"))
    # Bucket offsets: negatives in all lower buckets.  At most `buckets` + 1
    # rows, so one ordered window over them is cheap.
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", "_pb", "_qb", F.coalesce(F.sum("_qb").over(below), F.lit(0)).alias("_qoff"))
    if exact:
        within = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        inner = bucketed.select("_b", "_p", "_q", F.coalesce(F.sum("_q").over(within), F.lit(0)).alias("_qin"))
        pieces = inner.join(offsets.select("_b", "_qoff"), "_b").select(
            (F.col("_p") * (F.col("_qoff") + F.col("_qin") + F.col("_q") / 2.0)).alias("_area")
        )
    else:
        pieces = offsets.select((F.col("_pb") * (F.col("_qoff") + F.col("_qb") / 2.0)).alias("_area"))
    area = pieces.agg(F.sum("_area")).collect()[0][0]
    return float(area) / (float(pos) * float(neg))


def roc_areas(scored: DataFrame, key: str, score: str = "score", label: str = "label", buckets: int = DEFAULT_BUCKETS) -> dict:
    """The exact ROC area for each value of ``key``, all in one pass; a key that lacks a class has none."""
    usable = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    counts = usable.groupBy(F.col(key).alias("_k"), F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_q")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        splits = [float("-inf"), *_cut_points(counts.select("_s", F.lit(0).alias("_y")), buckets), float("inf")]
        bucketed = counts.withColumn("_b", F.lit(0.0))
        if len(splits) > 2:
            bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep").transform(counts)
        before = lambda *columns: Window.partitionBy(*columns[:-1]).orderBy(columns[-1]).rowsBetween(Window.unboundedPreceding, -1)
        totals = bucketed.groupBy("_k", "_b").agg(F.sum("_q").alias("_qb"))
        offsets = totals.select("_k", "_b", F.coalesce(F.sum("_qb").over(before("_k", "_b")), F.lit(0)).alias("_qoff"))
        inner = bucketed.withColumn("_qin", F.coalesce(F.sum("_q").over(before("_k", "_b", "_s")), F.lit(0)))
        area = F.sum(F.col("_p") * (F.col("_qoff") + F.col("_qin") + F.col("_q") / 2.0))
        pairs = F.sum("_p").cast("double") * F.sum("_q")
        rows = inner.join(offsets, ["_k", "_b"]).groupBy("_k").agg(F.try_divide(area, pairs).alias("auc")).collect()
    finally:
        counts.unpersist()
    return {r["_k"]: r["auc"] for r in rows if r["auc"] is not None}


def _summary(scored: DataFrame, score: str, prediction: str, label: str, exact: bool, buckets: int) -> dict:
    groups = score_groups(scored, score, prediction, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = _group_stats(groups)
        rows = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"))
        auc = _area(rows, groups, stats, exact, buckets)
    finally:
        groups.unpersist()
    n, tn, fp, fn, tp = (int(stats[k]) for k in ("n", "tn", "fp", "fn", "tp"))
    return {
        "n": n, "tn": tn, "fp": fp, "fn": fn, "tp": tp,
        "accuracy_pct": _round_half_up(100.0 * (tp + tn) / n, 3) if n else None,
        "f1": (2.0 * tp / (2 * tp + fp + fn)) if (2 * tp + fp + fn) else None,
        "recall": (tp / (tp + fn)) if (tp + fn) else None,
        "auc": auc,
    }


def _round_half_up(value: float, digits: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def summarize(scored: DataFrame, score: str = "score", prediction: str = "prediction", label: str = "label",
              exact: bool = True, buckets: int = DEFAULT_BUCKETS) -> dict:
    """Driver-side figures of scored rows (computed by Spark jobs, returned as numbers)."""
    return _summary(scored, score, prediction, label, exact, buckets)


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(values[n] for n in names)], schema)


def auc_roc(scored: DataFrame, score: str = "score", label: str = "label",
            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC area of ``score`` against ``label``; null if a class is absent."""
    with_pred = scored if "prediction" in scored.columns else scored.withColumn("prediction", F.lit(0.0))
    figures = _summary(with_pred, score, "prediction", label, True, buckets)
    return _one_row(scored.sparkSession, figures, "auc double")


def auc_roc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """ROC area from a curve of at most ``buckets`` score thresholds (quantile cut points)."""
    with_pred = scored if "prediction" in scored.columns else scored.withColumn("prediction", F.lit(0.0))
    figures = _summary(with_pred, score, "prediction", label, False, buckets)
    return _one_row(scored.sparkSession, figures, "auc double")


def metrics_summary(scored: DataFrame, score: str = "score", prediction: str = "prediction",
                    label: str = "label") -> DataFrame:
    """One row: n, tn, fp, fn, tp, accuracy_pct, f1, recall, auc."""
    return _one_row(scored.sparkSession, _summary(scored, score, prediction, label, True, DEFAULT_BUCKETS),
                    SUMMARY_SCHEMA)


def class_bits(n: F.Column, k: F.Column) -> F.Column:
    """Bits needed to tell the classes of ``n`` rows of which ``k`` are positive."""
    part = lambda x: F.when(x > 0, -x * F.log2(x / n)).otherwise(0.0)
    return part(k) + part(n - k)


def information_gain(rows: DataFrame, columns: list[tuple[int, str, str]], label: str = "class") -> DataFrame:
    """``(position, name, rows, gain)``: the bits that each column's value tells about a 0/1 label.

    ``columns`` lists position, name and DataFrame column.  Only rows in which
    the column is filled count; without any, ``gain`` is null.  Every row gives
    one value per column, counted before the shuffle.
    """
    types = dict(rows.dtypes)
    # Adding zero turns -0.0 into 0.0, which is the same number.
    text = lambda c: F.col(c) if types[c] == "string" else (F.col(c) + F.lit(0)).cast("string")
    values = F.explode(F.array(*(F.struct(F.lit(p).alias("position"), text(c).alias("value")) for p, _, c in columns)))
    counts = (
        rows.select(F.col(label).alias("_y"), values.alias("v"))
        .where(F.col("v.value").isNotNull())
        .groupBy("v.position", "v.value")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_y") == 1).alias("k"))
    )

    found = counts.groupBy("position").agg(
        F.sum("n").alias("rows"), F.sum("k").alias("k"), F.sum(class_bits(F.col("n"), F.col("k"))).alias("left")
    )
    gain = F.try_divide(class_bits(F.col("rows"), F.col("k")) - F.col("left"), F.col("rows"))
    names = rows.sparkSession.createDataFrame([(p, n) for p, n, _ in columns], "position int, name string")
    return names.join(found, "position", "left").select(
        "position", "name", F.coalesce("rows", F.lit(0)).alias("rows"), F.when(gain < 1e-12, 0.0).otherwise(gain).alias("gain")
    )
