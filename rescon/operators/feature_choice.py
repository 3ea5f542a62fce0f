"""Choosing a few columns that together tell most about a 0/1 label.

Each round takes the column whose gain is largest, the gain being the least that
the column tells about the label on its own and given any column chosen before.
A column that repeats a chosen one gains nothing, however informative it is.

Numbers are grouped by the share of rows with smaller values, text by value, and
nulls are a group of their own.  The rows are reduced once to their groups; each
round then counts them jointly with the column chosen last, in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.operators.metrics import class_bits
from rescon.session import materialize

GROUPS = 10


def group_bounds(rows: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """The least value of each group of numbers but the first: groups hold about equal shares of the rows."""
    if not columns:
        return {}
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns)))
    counts = rows.select(values.alias("v")).where("v.value is not null").groupBy("v.name", "v.value").count()
    column = Window.partitionBy("name")
    below = F.coalesce(F.sum("count").over(column.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    group = F.floor(GROUPS * below / F.sum("count").over(column))
    least = counts.select("name", "value", group.alias("group")).groupBy("name", "group").agg(F.min("value").alias("value"))
    bounds: dict[str, list[float]] = {c: [] for c in columns}
    for row in least.where("group > 0").orderBy("name", "group").collect():  # at most nine a column
        bounds[row["name"]].append(row["value"])
    return bounds


def grouped(rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """``(groups, label)``: every column's group number, in the order of ``columns``."""
    types = dict(rows.dtypes)
    bounds = group_bounds(rows, [c for c in columns if types[c] != "string"])

    def number(c: str) -> F.Column:
        if types[c] == "string":
            return F.when(F.col(c).isNull(), F.lit(-1)).otherwise(F.xxhash64(c))
        place = sum(((F.col(c) >= F.lit(b)).cast("bigint") for b in bounds[c]), F.lit(0).cast("bigint"))
        return F.coalesce(place, F.lit(-1))

    return rows.select(F.array(*(number(c) for c in columns)).alias("groups"), F.col(label).alias("label"))


def greedy_features(rows: DataFrame, columns: list[tuple[int, str, str]], label: str = "class", rounds: int = 6) -> DataFrame:
    """``(round, position, name, gain)``: the columns chosen, in order; fewer than ``rounds`` once nothing is gained.

    ``columns`` lists position, name and DataFrame column.  Gains are in bits,
    rounded to ten decimals; ties go to the smaller position.
    """
    columns = sorted(columns)
    table = materialize(grouped(rows.where(F.col(label).isin(0, 1)), [c for _, _, c in columns], label))
    total = table.count()
    gains = [float("inf")] * len(columns)
    chosen: list[tuple[int, int, str, float]] = []
    given = F.lit(0).cast("bigint")
    while total and len(chosen) < rounds:
        pairs = table.select("label", given.alias("given"), F.posexplode("groups").alias("at", "group"))
        joint = pairs.groupBy("at", "given", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
        bits = lambda: F.sum(class_bits(F.col("n"), F.col("k")))
        within = joint.groupBy("at", "given").agg(bits().alias("left"), F.sum("n").alias("n"), F.sum("k").alias("k"))
        told = within.groupBy("at").agg(((bits() - F.sum("left")) / total).alias("told"))
        for row in told.collect():  # one row a column
            gains[row["at"]] = min(gains[row["at"]], round(row["told"], 10))
        best = max(range(len(columns)), key=lambda k: (gains[k], -k), default=None)
        if best is None or gains[best] <= 0:
            break
        chosen.append((len(chosen) + 1, columns[best][0], columns[best][1], gains[best]))
        given = F.get("groups", F.lit(best))
    return rows.sparkSession.createDataFrame(chosen, "round int, position int, name string, gain double")
