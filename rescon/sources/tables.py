"""Locating input tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ATTRIBUTE_LINES = "attribute_lines"
PAIR_LINES = "pair_lines"
NARROW_LINES = "narrow_lines"
SIMILARITY_LINES = "similarity_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))
