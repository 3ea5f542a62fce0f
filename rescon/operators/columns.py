"""Column operators: positional naming, SQL selection of quoted names, column replacement.

A headerless CSV read gives columns ``_c0 .. _cN``; the header file names them
by position.  Names such as ``PSSM_r2_-1_L`` contain ``-`` and need backtick
quoting in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Give column *i* the *i*-th name, in one projection.

    Fails when the counts differ or a name repeats, rather than silently
    dropping or leaving columns unnamed.
    """
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    if len(set(names)) != len(names):
        raise ValueError("names repeat")
    return df.toDF(*names)


def quote(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_select(df: DataFrame, columns: list[str], view: str = "named_rows") -> DataFrame:
    """Select columns through SQL on a temporary view, names quoted."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT {', '.join(quote(c) for c in columns)} FROM {quote(view)}")


def replace_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Drop ``old`` and give its name to ``new`` (which keeps its position, at the end if appended last)."""
    return df.drop(old).withColumnRenamed(new, old)


def labelled(df: DataFrame, features: str = "features", label: str = "class") -> DataFrame:
    """Keep the feature vector and the class, renamed ``label``."""
    return df.select(F.col(features), F.col(label).alias("label"))
