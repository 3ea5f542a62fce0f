"""How far each delivery's values stray from those of all other deliveries.

Every delivery is reduced to counts of its distinct values.  Numbers are compared
by the largest gap between the cumulative shares, text by half the sum of the
differences between shares.  Both follow from the delivery's own values and the
counts over all deliveries, so no delivery is compared with another's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.functions import text as T
from rescon.session import materialize


def feature_drift(lines: DataFrame, deliveries: DataFrame, columns: list[tuple[int, str, str, bool]]) -> DataFrame:
    """Per delivery and column: ``rows``, ``filled``, ``rest_filled`` and ``gap``, between 0 and 1.

    ``columns`` lists position, name, declared kind and whether the values
    are compared as numbers.  ``lines`` are the good lines, each once; ``deliveries`` lists
    all (file, landed).  ``gap`` is null if the delivery or the rest has no value.
    """
    key = ["file", "landed"]
    # The fields follow the line itself, at position 0, so one pass counts lines and values.
    # One expression for all fields stays small enough to be compiled, unlike one a column.
    parts = F.concat(F.array(F.lit("line")), T.split_fields(T.strip_cr(F.col("line"))))
    fields = lines.select(*key, F.posexplode(parts).alias("position", "field"))
    fields = fields.select(*key, "position", T.missing_to_null(F.btrim("field", F.lit(T.BLANKS))).alias("field"))
    fields = fields.where(F.col("field").isNotNull() & F.col("position").isin(0, *(p for p, *_ in columns)))
    is_number = F.col("position").isin([p for p, _, _, is_number in columns if is_number])
    text = F.col("field")
    for kind in ("int", "double"):
        spelled = [p for p, _, k, number in columns if k == kind and not number]
        text = F.when(F.col("position").isin(spelled), T.typed(F.col("field"), kind).cast("string")).otherwise(text) if spelled else text
    value = F.struct(F.when(is_number, F.col("field").try_cast("double") + 0.0).alias("number"), F.when(~is_number, text).alias("text"))
    counts = materialize(fields.groupBy(*key, "position", value.alias("value")).agg(F.count(F.lit(1)).alias("n")))
    column, up_to = Window.partitionBy("position"), lambda w: w.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each distinct value of a column.
    everywhere = counts.groupBy("position", "value").agg(F.sum("n").alias("all_n")).select(
        "*", F.sum("all_n").over(column).alias("all_filled"), F.sum("all_n").over(up_to(column)).alias("all_up_to")
    )
    own = Window.partitionBy(*key, "position")
    each = counts.select("*", F.sum("n").over(own).alias("filled"), F.sum("n").over(up_to(own)).alias("n_up_to"))
    each = each.join(everywhere, ["position", "value"]).withColumn("rest_filled", F.col("all_filled") - F.col("filled"))
    share = lambda n, all_n: F.try_divide(n, F.col("filled")) - F.try_divide(all_n - n, F.col("rest_filled"))
    n, all_n, n_up_to, all_up_to = (F.col(c) for c in ("n", "all_n", "n_up_to", "all_up_to"))
    # Between two values of the delivery the gap is largest just before the second.
    step = F.greatest(F.abs(share(n_up_to, all_up_to)), F.abs(share(n_up_to - n, all_up_to - all_n)))
    shared = F.sum(F.abs(share(n, all_n)) - F.try_divide(all_n - n, F.col("rest_filled")))
    gaps = each.groupBy(*key, "position").agg(
        F.first("filled").alias("filled"), F.max(step).alias("numbers"), ((shared + 1) / 2).alias("texts")
    )
    asked = lines.sparkSession.createDataFrame([(p, name, is_number) for p, name, _, is_number in columns], "position int, name string, is_number boolean")
    sizes = counts.where("position = 0").select(*key, F.col("n").alias("rows"))
    totals = everywhere.groupBy("position").agg(F.first("all_filled").alias("all_filled"))
    listed = F.explode(F.array(*(F.lit(p) for p, *_ in columns))).alias("position")
    full = deliveries.select(*key).distinct().join(sizes, key, "left").select(*key, F.coalesce("rows", F.lit(0)).alias("rows"), listed)
    joined = full.join(F.broadcast(asked), "position").join(F.broadcast(totals), "position", "left").join(gaps, [*key, "position"], "left")
    filled_n = F.coalesce("filled", F.lit(0))
    rest = F.coalesce("all_filled", F.lit(0)) - filled_n
    gap = F.when((filled_n > 0) & (rest > 0), F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.when(F.col("is_number"), F.col("numbers")).otherwise(F.col("texts")))))
    return joined.select(*key, "position", "name", "rows", filled_n.alias("filled"), rest.alias("rest_filled"), gap.alias("gap"))
