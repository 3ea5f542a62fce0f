"""Feature preparation: category dictionary, indexing, vectors, min-max scaling.

* The category dictionary numbers the values of a string column by descending
  frequency from 0, equal counts ordered by value (code-point order), as
  MLlib's ``StringIndexer`` does with ``frequencyDesc``.  Values are counted,
  then ranked in sorted ranges, so no task sees them all.
* Rows get their index by a join with the dictionary.  Its first entries are the
  frequent values and are joined without moving the rows; only rows with rare
  values are shuffled, and none of those values can crowd a task.
* Models that treat a column as nominal need its labels on the driver; only
  there the number of values is limited.
* Feature vectors pack the six features in a fixed order, unscaled.
* Min-max scaling maps each slot to [0, 1] with ranges fitted on one table and
  clips values below 0 on others (multinomial naive Bayes needs non-negative
  inputs).
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.names import FEATURES, CATEGORICAL_COLUMN, FEATURE_COLUMNS
from rescon.operators.ranking import ranked

# A nominal column of a model has at most this many distinct values.
MAX_CATEGORIES = 100_000
# So many of the most frequent values are joined without a shuffle.
FREQUENT_VALUES = 10_000


def string_index_fit(df: DataFrame, column: str = CATEGORICAL_COLUMN) -> DataFrame:
    """``(value, idx, n)``: index by descending count, ties by value; nulls are not indexed."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    places = ranked(counts, F.col("n").desc(), F.col("value").asc(), name="place")
    return places.select("value", (F.col("place") - 1).cast("double").alias("idx"), "n")


def dictionary_join(df: DataFrame, dictionary: DataFrame, column: str = CATEGORICAL_COLUMN,
                    output: str | None = None) -> DataFrame:
    """Append the ``dictionary`` index of ``column``; a null or unknown value is an error."""
    output = output or f"{column}_idx"
    columns = [F.col(f"`{c}`") for c in df.columns if c != output]
    entries = dictionary.select(F.col("value").alias("__value"), F.col("idx").alias("__idx"))
    frequent = F.broadcast(entries.where(F.col("__idx") < FREQUENT_VALUES))
    same = F.col(f"`{column}`") == F.col("__value")
    unknown = F.raise_error(F.concat(F.lit(f"no index for this value of {column}: "), F.coalesce(F.col(f"`{column}`"), F.lit("null"))))
    index = F.coalesce(F.col("__idx"), unknown.cast("double")).alias(output)
    if dictionary.where(F.col("idx") >= FREQUENT_VALUES).isEmpty():
        return df.join(frequent, same, "left").select(*columns, index)
    known = df.join(frequent, same, "inner").select(*columns, F.col("__idx").alias(output))
    others = df.join(frequent, same, "left_anti").join(entries.where(F.col("__idx") >= FREQUENT_VALUES), same, "left")
    return known.union(others.select(*columns, index))


def dictionary_labels(dictionary: DataFrame) -> list[str]:
    """Values in index order (driver side; bounded by ``MAX_CATEGORIES``)."""
    rows = dictionary.orderBy("idx").limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} distinct values: not a category column")
    return [r["value"] for r in rows]


def string_index_apply(df: DataFrame, labels: list[str], column: str = CATEGORICAL_COLUMN,
                       output: str | None = None) -> DataFrame:
    """Append the index of ``column`` as a double; a null or unknown value is an error."""
    model = StringIndexerModel.from_labels(
        labels, inputCol=column, outputCol=output or f"{column}_idx", handleInvalid="error"
    )
    return model.transform(df)


def replace_category_index(indexed: DataFrame, column: str = CATEGORICAL_COLUMN,
                           index_column: str | None = None) -> DataFrame:
    """Drop the text column and give its name to the index (which ends up last)."""
    index_column = index_column or f"{column}_idx"
    return indexed.drop(column).withColumnRenamed(index_column, column)


def assemble(df: DataFrame, columns=FEATURE_COLUMNS, output: str = "features") -> DataFrame:
    """Pack the feature columns into one vector, in the given order, unscaled."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def as_array(vector_column: str) -> F.Column:
    """An ML vector column as ``array<double>``."""
    return vector_to_array(F.col(vector_column), "float64")


def labelled_points(assembled: DataFrame, features: str = "features", label: str = "class") -> DataFrame:
    """The training shape: the feature vector and the class renamed to ``label``."""
    return assembled.select(F.col(features).alias("features"), F.col(label).alias("label"))


def minmax_fit(df: DataFrame, features: str = "features", size: int = len(FEATURES)) -> DataFrame:
    """``(slot, feature, lo, hi)`` per vector slot, over all rows (one aggregate)."""
    arr = as_array(features) if dict(df.dtypes)[features] != "array<double>" else F.col(features)
    stats = df.select(arr.alias("_x")).agg(
        *[F.min(F.col("_x")[k]).alias(f"lo{k}") for k in range(size)],
        *[F.max(F.col("_x")[k]).alias(f"hi{k}") for k in range(size)],
    )
    pieces = ", ".join(f"{k}, '{FEATURES[k] if k < len(FEATURES) else k}', lo{k}, hi{k}" for k in range(size))
    return stats.selectExpr(f"stack({size}, {pieces}) AS (slot, feature, lo, hi)").select(
        F.col("slot").cast("int"), "feature", F.col("lo").cast("double"), F.col("hi").cast("double")
    )


def minmax_ranges(fitted: DataFrame) -> list[tuple[float, float]]:
    """Driver-side ``(lo, hi)`` per slot (one row per feature)."""
    return [(r["lo"], r["hi"]) for r in fitted.orderBy("slot").collect()]


def minmax_scaled(arr: F.Column, ranges: list[tuple[float, float]]) -> F.Column:
    """Scale each slot to [0, 1] by its range (0.5 when the range is empty); clip below 0."""
    slots = []
    for k, (lo, hi) in enumerate(ranges):
        x = arr[k]
        if lo is None or hi is None or hi == lo:
            v = F.lit(0.5)
        else:
            v = (x - F.lit(lo)) / F.lit(hi - lo)
        slots.append(F.greatest(v, F.lit(0.0)))
    return F.array(*slots)


def minmax_apply(df: DataFrame, ranges: list[tuple[float, float]], features: str = "features",
                 output: str = "scaled", as_vector: bool = False) -> DataFrame:
    arr = as_array(features) if dict(df.dtypes)[features] != "array<double>" else F.col(features)
    scaled = minmax_scaled(arr, ranges)
    return df.withColumn(output, array_to_vector(scaled) if as_vector else scaled)


def naive_bayes_fit(scaled: DataFrame, smoothing: float = 1.0, features: str = "scaled",
                    label: str = "class", size: int = len(FEATURES)) -> DataFrame:
    """Closed-form multinomial naive Bayes: ``(class, slot, log_prior, log_theta)``.

    log_prior = ln((n(c) + s) / (N + 2s)); log_theta = ln((S(c, j) + s) / (sum_j S(c, j) + d s)).
    """
    arr = F.col(features) if dict(scaled.dtypes)[features] == "array<double>" else as_array(features)
    per_class = (
        scaled.where(F.col(label).isin(0, 1))
        .select(F.col(label).alias("class"), arr.alias("_x"))
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(F.col("_x")[j]).alias(f"_s{j}") for j in range(size)])
    )
    s = float(smoothing)
    # Both classes appear in the output even when one has no rows.
    classes = scaled.sparkSession.createDataFrame([(0,), (1,)], "class int")
    full = classes.join(per_class, "class", "left").select(
        "class",
        F.coalesce("_n", F.lit(0)).alias("_n"),
        *[F.coalesce(f"_s{j}", F.lit(0.0)).alias(f"_s{j}") for j in range(size)],
    )
    total_n = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    with_tot = full.withColumn("_total", total_n).withColumn(
        "_S", sum((F.col(f"_s{j}") for j in range(size)), F.lit(0.0))
    )
    pieces = ", ".join(f"{j}, _s{j}" for j in range(size))
    long = with_tot.selectExpr("class", "_n", "_total", "_S", f"stack({size}, {pieces}) AS (slot, _sj)")

    def safe_ln(num, den):
        ratio = num / den
        return F.when(ratio == 0, F.lit(float("-inf"))).otherwise(F.ln(ratio))

    return long.select(
        F.col("class").cast("int"),
        F.col("slot").cast("int"),
        safe_ln(F.col("_n") + F.lit(s), F.col("_total") + F.lit(2 * s)).alias("log_prior"),
        safe_ln(F.col("_sj") + F.lit(s), F.col("_S") + F.lit(size * s)).alias("log_theta"),
    )
