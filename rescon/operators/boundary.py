"""Balancing at the class boundary: of the larger class, keep the rows nearest to the smaller.

Distances are Euclidean over numeric columns scaled to [0, 1], between rows that
agree in all nominal columns.  Neighbours are found without comparing pairs:

* Equal rows are one point, so copies cost nothing.
* Points are sorted along Z-order curves, which keep near points close to each
  other.  On each curve a point is compared with the rows of the smaller class
  just before and after it.  Every curve has another random shift, so neighbours
  that one curve parts meet on others.
* The sort is by ranges.  Each range learns the nearest rows of the smaller class
  outside it from one row a range, so results do not depend on the ranges.

A distance found is that of a real row and may exceed the least one.
"""

from __future__ import annotations

from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rescon.functions.hashing import unit_hash
from rescon.operators.ranking import ranked
from rescon.operators.sampling import SAMPLE_SALT, class_sizes
from rescon.session import materialize

CURVES = 12
KEY_BITS = 60
# Points with more than this share of all rows are joined without a shuffle; there are at most 1,000.
FREQUENT_SHARE = 0.001
# About so many places on the curves are compared by one task.
RANGE_ROWS = 100_000

_ORDER = ("curve", "kind", "place", "at")


def curve_place(cells: list[Column], bits: int) -> Column:
    """The place of a grid cell on a Z-order curve: the bits of its coordinates in turns."""
    one = F.lit(1).cast("bigint")
    turns = [F.shiftleft(F.shiftright(c, b).bitwiseAND(one), b * len(cells) + i) for b in range(bits) for i, c in enumerate(cells)]
    return reduce(Column.bitwiseOR, turns)


def scaled_columns(df: DataFrame, columns) -> Column:
    """The columns scaled to [0, 1] by their ranges in ``df``, as one array; constant columns are 0."""
    ends = df.agg(*(f(F.col(c).cast("double")).alias(f"{n}{i}") for i, c in enumerate(columns) for n, f in (("lo", F.min), ("hi", F.max)))).first()
    ranges = [(ends[f"lo{i}"], ends[f"hi{i}"]) for i in range(len(columns))]
    return F.array(*((F.col(c) - lo) / (hi - lo) if lo != hi else F.lit(0.0) for c, (lo, hi) in zip(columns, ranges)))


def nearest_targets(points: DataFrame, size: int, curves: int = CURVES) -> DataFrame:
    """``(kind, at, distance)``: how far each point is from the nearest ``target`` of its kind that the curves find.

    ``points`` has different ``(kind, at)`` with ``size`` coordinates in [0, 1]
    each.  The distance is null where a kind has no target.
    """
    bits = KEY_BITS // size
    random = Random(1)
    shifts = F.array(*(F.array(*(F.lit(random.random()) for _ in range(size))) for _ in range(curves)))
    spread = points.select("kind", "at", "target", F.posexplode(shifts).alias("curve", "shift"))
    cells = [((F.get("at", F.lit(i)) + F.get("shift", F.lit(i))) * (1 << (bits - 1))).cast("bigint") for i in range(size)]
    placed = spread.select("curve", "kind", curve_place(cells, bits).alias("place"), "at", "target")
    # There are more ranges for more points, so that none outgrows a task.
    ranges = max(points.count() * curves // RANGE_ROWS + 1, int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = placed.repartitionByRange(ranges, *_ORDER)
    # Stored, so that both uses below see the same ranges.
    placed = materialize(placed.select("*", F.spark_partition_id().alias("range")))

    target = F.when(F.col("target"), F.struct(*_ORDER))
    ends = placed.groupBy("range").agg(F.min(target).alias("first"), F.max(target).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    outside = ends.select("range", F.max("last").over(earlier).alias("earlier"), F.min("first").over(later).alias("later"))

    up = Window.partitionBy("range").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("range").orderBy(*map(F.desc, _ORDER)).rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.repartitionByRange(ranges, "range").withColumn("before", F.max(target).over(up)).withColumn("after", F.min(target).over(down))
    sides = inside.join(F.broadcast(outside), "range").select(
        "curve", "kind", "at", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))

    def distance(side: str) -> Column:
        squares = F.zip_with("at", F.col(side)["at"], lambda a, b: (a - b) * (a - b))
        fits = (F.col(side)["curve"] == F.col("curve")) & (F.col(side)["kind"] == F.col("kind"))
        return F.when(fits, F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)))

    return sides.groupBy("kind", "at").agg(F.min(F.least(distance("before"), distance("after"))).alias("distance"))


def boundary_undersample(df: DataFrame, numeric, nominal=(), label: str = "class", keys=("file", "line_no"),
                         curves: int = CURVES) -> DataFrame:
    """All rows of the smaller class and as many of the larger, those nearest to the smaller; adds ``distance``.

    Equal distances are ordered by the stable row hash; rows that have no
    neighbour of their kind come last.  ``distance`` is null for them and for the
    smaller class (class 1 if both are as large).  Features must not be null;
    rows of other classes are dropped, and so is an older ``distance``.  At most
    ``KEY_BITS`` numeric columns.
    """
    if not 0 < len(numeric) <= KEY_BITS:
        raise ValueError(f"between 1 and {KEY_BITS} numeric columns are needed")
    negatives, positives = class_sizes(df, label)
    small = 1 if positives <= negatives else 0
    columns = [c for c in df.columns if c != "distance"]
    kind = F.array(*(F.col(c).cast("string") for c in nominal)).cast("array<string>")
    larger = F.col(label) == 1 - small
    point = ["__kind", "__at"]
    rows = df.where(F.col(label).isin(0, 1)).select(*columns, kind.alias("__kind"), scaled_columns(df, numeric).alias("__at"))
    points = rows.groupBy(F.col("__kind").alias("kind"), F.col("__at").alias("at"))
    points = materialize(points.agg(F.max(~larger).alias("target"), F.count_if(larger).alias("n")))
    found = nearest_targets(points, len(numeric), curves).join(points.where("n > 0").select("kind", "at", "n"), ["kind", "at"])
    found = materialize(found.select(F.col("kind").alias("__kind"), F.col("at").alias("__at"), "distance", F.col("n").alias("__n")))

    crowded = F.col("__n") > FREQUENT_SHARE * (negatives + positives)
    frequent, rare = F.broadcast(found.where(crowded).drop("__n")), found.where(~crowded).drop("__n")
    others = rows.where(larger)
    judged = others.join(frequent, point).unionByName(others.join(frequent, point, "left_anti").join(rare, point))
    order = (F.col("distance").asc_nulls_last(), unit_hash(SAMPLE_SALT, *keys), *map(F.col, keys))
    nearest = ranked(judged.select(*columns, "distance"), *order, name="__rank").where(F.col("__rank") <= min(negatives, positives))
    smaller = df.where(F.col(label) == small).select(*columns, F.lit(None).cast("double").alias("distance"))
    return smaller.unionByName(nearest.drop("__rank"))
