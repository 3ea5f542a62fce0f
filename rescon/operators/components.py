"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root), from links (a, b).

    Every round, each node passes the least node it knows to its larger and then
    to its smaller neighbours; long chains shrink by a factor each time.  Nodes
    without a link to another node are left out.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        new = materialize(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = new
