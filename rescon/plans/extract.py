"""Job A: name the wide headerless pair data by its header, keep six features and class.

Reads the header lines and the landed pair lines, derives column names and
types from the header, judges every line, writes the good rows' six features
and class as a CSV folder (a header row of the original names in every part
file) and writes the bad lines, with their reason, to a quarantine table.

Checks: the header must not repeat a name, must hold the six features and the
class, and its name count must match the width of the data (most non-blank
lines); a mismatch fails the job before anything is written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.names import CLASS, FEATURES, column_name
from rescon.session import scratch_path
from rescon.sources import csv_io
from rescon.sources import header as hdr
from rescon.sources import pair_lines as pl
from rescon.plans import inputs
from rescon.sources.tables import ATTRIBUTE_LINES, read_table


def output_columns(columns: list[hdr.HeaderColumn], features=FEATURES) -> list[hdr.HeaderColumn]:
    """The header columns of the chosen features and the class, in that order."""
    by_name = {c.name: c for c in columns}
    wanted = list(features) + [CLASS]
    missing = [n for n in wanted if n not in by_name]
    if missing:
        raise ValueError(f"header lacks columns: {missing}")
    return [by_name[n] for n in wanted]


def check_width(lines: int, matching: int, width: int) -> None:
    """Fail when most non-blank lines do not have as many fields as the header has names."""
    if lines > 0 and 2 * matching < lines:
        raise ValueError(
            f"data width differs from the header: only {matching} of {lines} lines have {width} fields"
        )


def extract_features_frames(
    spark: SparkSession,
    attribute_lines: DataFrame,
    pair_lines: DataFrame,
    output_path: str,
    quarantine_path: str | None = None,
    features=FEATURES,
) -> DataFrame:
    """Run Job A over line tables; returns the written narrow folder read back.

    The raw lines are read and judged once.  The judged projection (good rows'
    seven values, bad lines as stored) is persisted to memory and disk; the
    width check, the CSV write and the quarantine write all read it, so
    nothing is written unless the header fits the data.
    """
    columns = hdr.header_columns(hdr.attribute_table(attribute_lines))
    chosen = output_columns(columns, features)
    kept = judged_features(pair_lines, columns, chosen).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_features(kept, chosen, len(columns), output_path, quarantine_path)
    finally:
        kept.unpersist()


def judged_features(pair_lines: DataFrame, columns: list[hdr.HeaderColumn], chosen: list[hdr.HeaderColumn]) -> DataFrame:
    """Judged lines with what the outputs need: the chosen values of good lines, the text of bad ones."""
    bad = F.col("status") == "bad"
    return pl.judge_pair_lines(pair_lines, columns).select(
        "status", "fields", "file", "line_no", "landed", F.when(bad, F.col("line")).alias("line"), "reason",
        *[F.when(~bad, F.col(c.column)).alias(c.column) for c in chosen],
    )


def write_features(kept: DataFrame, chosen: list[hdr.HeaderColumn], width: int, output_path: str,
                   quarantine_path: str | None = None) -> DataFrame:
    """Write judged lines as the narrow CSV folder and the quarantine; return the folder read back.

    ``kept`` is read several times and should be stored.
    """
    non_blank = F.col("status") != "blank"
    counts = kept.agg(
        F.count_if(non_blank).alias("lines"), F.count_if(non_blank & (F.col("fields") == width)).alias("matching")
    ).collect()[0]
    check_width(int(counts["lines"]), int(counts["matching"]), width)
    good = kept.where(F.col("status") == "good").select(*[c.column for c in chosen])
    csv_io.write_csv_folder(good, output_path, {c.column: c.name for c in chosen})
    if quarantine_path is not None:
        pl.quarantine(kept).write.mode("errorifexists").parquet(quarantine_path)
    rows = kept.sparkSession.read.options(header=True, **csv_io.LOSSLESS).schema(
        ", ".join(f"`{c.name}` {c.kind}" for c in chosen)
    ).csv(output_path)
    return rows.toDF(*[column_name(c.name) for c in chosen])


def extract_features_files(
    spark: SparkSession, header_path: str, data_path: str, output_path: str,
    quarantine_path: str | None = None, features=FEATURES,
) -> DataFrame:
    """Job A over actual files: a text header and headerless data files, read line by line.

    A line ends at ``\\n`` only.  Text files do not number their lines, so the
    quarantine names the file and its time of change but no line number.
    """
    header = spark.read.text(header_path, wholetext=True)
    attribute_lines = header.select(F.posexplode(F.split("value", "\n")).alias("line_no", "line"))
    lines = spark.read.text(data_path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed"), F.col("value").alias("line"),
    )
    return extract_features_frames(spark, attribute_lines, lines, output_path, quarantine_path, features)


def extract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job A over a folder of landed tables, writing to fresh paths in the shared checkpoint folder."""
    out = scratch_path(spark, "narrow")
    return extract_features_frames(
        spark,
        read_table(spark, tables_dir, ATTRIBUTE_LINES),
        inputs.pair_lines(spark, tables_dir),
        out,
        out + "-quarantine",
    )
