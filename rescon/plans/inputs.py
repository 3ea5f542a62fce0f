"""Shared inputs of the jobs: the header, judged pair lines and narrow rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rescon.sources import header as hdr
from rescon.sources import narrow as nar
from rescon.sources import pair_lines as pl
from rescon.sources.tables import ATTRIBUTE_LINES, NARROW_LINES, PAIR_LINES, read_table


def header(spark: SparkSession, tables_dir: str) -> list[hdr.HeaderColumn]:
    """Header columns from the attribute lines (validated: no repeated names)."""
    return hdr.header_columns(hdr.attribute_table(read_table(spark, tables_dir, ATTRIBUTE_LINES)))


def pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAIR_LINES)


def judged_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[hdr.HeaderColumn]]:
    columns = header(spark, tables_dir)
    return pl.judge_pair_lines(pair_lines(spark, tables_dir), columns), columns


def pair_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[hdr.HeaderColumn]]:
    """Parsed rows of the wide data (one per good line, repeats kept)."""
    judged, columns = judged_pairs(spark, tables_dir)
    return pl.good_rows(judged), columns


def narrow_scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nar.scan_narrow_lines(read_table(spark, tables_dir, NARROW_LINES))


def narrow_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nar.complete_rows(narrow_scanned(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete narrow rows for modelling, parsed by all cores.

    The lines compress so well that a large table may be a single read task.
    """
    lines = read_table(spark, tables_dir, NARROW_LINES)
    spread = lines.repartition(spark.sparkContext.defaultParallelism, "file", "line_no")
    return nar.complete_rows(nar.scan_narrow_lines(spread))
