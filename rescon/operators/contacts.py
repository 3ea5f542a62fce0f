"""Predicted contacts judged and refitted against the labelled pairs.

Scored pairs have ``chain_id``, ``res_i``, ``res_j``, ``class`` and ``probability``.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.operators.pairs import PAIR_KEY

#: A chain can have a large share of all pairs; its candidates are first thinned out in so many parts.
PARTS = 64


def calibrated(scored: DataFrame) -> DataFrame:
    """Add ``calibrated``: the never falling function of probability that is closest to the labels.

    It is null where ``probability`` is, and everywhere if no pair is labelled.
    Between the probabilities of labelled pairs it is interpolated.
    """
    labelled = scored.where(F.col("probability").isNotNull() & F.col("class").isin(0, 1))
    # Pairs of equal probability enter as one point with their number as weight.
    points = labelled.groupBy("probability").agg(F.avg("class").alias("share"), F.count(F.lit(1)).cast("double").alias("pairs"))
    columns = [*PAIR_KEY, "class", "probability"]
    if points.isEmpty():
        return scored.select(*columns, F.lit(None).cast("double").alias("calibrated"))
    fitted = IsotonicRegression(featuresCol="known", labelCol="share", weightCol="pairs", predictionCol="fit").fit(
        points.withColumnRenamed("probability", "known")
    )
    refitted = fitted.transform(scored.withColumn("known", F.coalesce("probability", F.lit(0.0))))
    value = F.when(F.col("probability").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("fit"))))
    return refitted.select(*columns, value.alias("calibrated"))


def top_precision(scored: DataFrame) -> DataFrame:
    """Per chain and band of sequence distance: the share of contacts among its most likely pairs.

    A fifth of the chain's length, given by its largest residue number, is
    picked (rounded up, at least one pair); ties go to the smaller residues.
    """
    apart = F.col("res_j") - F.col("res_i")
    band = F.when(apart >= 24, "long").when(apart >= 12, "medium").when(apart >= 6, "short")
    lengths = scored.groupBy("chain_id").agg(F.max("res_j").alias("length"))
    judged = scored.where(F.col("probability").isNotNull() & F.col("class").isin(0, 1)).withColumn("band", band).where("band is not null")
    group = ["chain_id", "band"]
    sizes = judged.groupBy(*group).agg(F.count(F.lit(1)).alias("pairs"), F.sum("class").alias("contacts"))
    wanted = sizes.join(lengths, "chain_id").withColumn("top", F.greatest(F.lit(1), F.ceil(F.col("length") / 5)))
    order = [F.col("probability").desc(), F.col("res_i"), F.col("res_j")]
    best = judged.join(wanted.select(*group, "top"), group).withColumn("part", F.pmod(F.xxhash64(*PAIR_KEY), F.lit(PARTS)))
    for keys in ([*group, "part"], group):
        best = best.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where("place <= top")
    picked = best.groupBy(*group).agg(F.count(F.lit(1)).alias("picked"), F.sum("class").cast("bigint").alias("hits"))
    return sizes.join(picked, group).select(
        *group, "pairs", F.col("contacts").cast("bigint").alias("contacts"), "picked", "hits", (F.col("hits") / F.col("picked")).alias("precision")
    )
