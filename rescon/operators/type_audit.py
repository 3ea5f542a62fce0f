"""Declared column types against the values that the wide data holds.

Types form a chain: every integer is a real number, and every value is text.
The narrowest type of a set of values is the widest among their own, so it can
be merged from partial results like a maximum.  Values are counted where they are
read; only misfits leave their task, each different one once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rescon.functions import text as T

KINDS = ("integer", "real", "text")
_BOUND = "[ \t]*(" + T.DECIMAL_PATTERN.strip("^$") + ")[ \t]*"
_DECLARED = rf"(?i)^(integer|real|numeric)[ \t]*(?:\[{_BOUND},{_BOUND}\])?$"


def value_kind(value: Column) -> Column:
    """0 for an integer within 32 bits, 1 for any other plain decimal number, 2 for text."""
    return F.when(T.fits_integer(value), 0).when(T.fits_decimal(value), 1).otherwise(2)


def declared_types(attributes: DataFrame) -> DataFrame:
    """What each declaration allows: ``widest`` kind, range ``lo`` to ``hi``, or a set of ``members``."""
    part = lambda k: F.nullif(F.regexp_extract("declared", _DECLARED, k), F.lit(""))
    named = F.lower(part(1))
    inner = F.regexp_extract("declared", r"^\{(.*)\}$", 1)
    members = F.when(F.col("declared").rlike(r"^\{.*\}$"), F.transform(F.split(inner, ","), lambda m: F.btrim(m, F.lit(" \t"))))
    widest = F.when(named == "integer", 0).when(named.isNotNull(), 1).otherwise(2)
    return attributes.select(
        "position", "name", "declared", widest.alias("widest"),
        part(2).cast("double").alias("lo"), part(5).cast("double").alias("hi"), members.alias("members"),
    )


def column_type_audit(lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per header column: its declaration, filled fields, their narrowest type, and the fields that do not fit.

    Counts the lines that have as many fields as the header, repeats included.
    ``example`` is the first misfit in code-point order.
    """
    types = declared_types(attributes)
    text = T.strip_cr(F.col("line"))
    whole = lines.select(text.alias("t")).where(~T.is_blank(F.col("t")) & (T.field_count(F.col("t")) == attributes.count()))
    fields = whole.select(F.posexplode(T.split_fields(F.col("t"))).alias("at", "field"))
    values = fields.select((F.col("at") + 1).alias("position"), T.missing_to_null(F.btrim("field", F.lit(" \t"))).alias("value"))
    # One row for each header column.
    judged = values.where("value is not null").withColumn("kind", value_kind(F.col("value"))).join(F.broadcast(types), "position")
    number = F.col("value").try_cast("double")
    outside = F.coalesce((number < F.col("lo")) | (number > F.col("hi")), F.lit(False))
    misfit = (F.col("kind") > F.col("widest")) | outside | F.coalesce(~F.array_contains("members", F.col("value")), F.lit(False))
    # Grouped by misfit first: counts need no sort, while the least text of all values would.
    counts = judged.groupBy("position", F.when(misfit, F.col("value")).alias("misfit")).agg(F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind"))
    found = counts.groupBy("position").agg(
        F.sum("n").alias("filled"), F.max("kind").alias("kind"),
        F.sum(F.when(F.col("misfit").isNotNull(), F.col("n"))).alias("misfits"), F.min("misfit").alias("example"),
    )
    kinds = F.array(*map(F.lit, KINDS))
    return types.join(found, "position", "left").select(
        "position", "name", "declared", F.coalesce("filled", F.lit(0)).alias("filled"),
        F.get(kinds, F.col("kind")).alias("narrowest"), F.coalesce("misfits", F.lit(0)).alias("misfits"), "example",
    )
