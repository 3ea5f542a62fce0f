"""Places of rows in a total order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rescon.session import materialize


def ranked(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """The rows with their place from 1 in ``order``, as column ``name``.

    Rows are sorted in ranges; the sizes of the ranges before it give each range
    its offset.  Rows that the order leaves tied get places next to each other;
    add a key to the order to fix which comes first.
    """
    columns = [c for c in df.columns if c != name]
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = df.select(*(F.col(f"`{c}`") for c in columns)).repartitionByRange(*order).sortWithinPartitions(*order)
    # Stored, so that both uses below see the same ranges.
    placed = materialize(placed.select("*", F.spark_partition_id().alias("__range"), in_range.alias("__at")))
    sizes = placed.groupBy("__range").agg((F.max("__at") + 1).alias("size"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    offsets = sizes.select("__range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("__offset"))
    place = (F.col("__offset") + F.col("__at") + 1).cast("bigint").alias(name)
    return placed.join(F.broadcast(offsets), "__range").select(*(F.col(f"`{c}`") for c in columns), place)
