"""Job A run continuously: new pair-line files are parsed and appended to the narrow output.

The landing folder receives Parquet files of pair lines (``file, line_no,
landed, line``) as deliveries arrive; the file source takes them oldest
first.  Two streaming queries share the parsing: good rows go to the narrow
CSV folder (a header row in every part file), bad lines to the quarantine.
Both sinks are file sinks: together with the checkpoint, their commit log
makes every row land exactly once across stops and restarts, and readers of
the folders see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rescon.names import FEATURES
from rescon.plans.extract import output_columns
from rescon.sources import header as hdr
from rescon.sources import pair_lines as pl
from rescon.sources.csv_io import LOSSLESS

PAIR_LINE_SCHEMA = "file string, line_no bigint, landed timestamp, line string"


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed pair lines from a folder of Parquet files, oldest files first."""
    reader = spark.readStream.schema(PAIR_LINE_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_extract_stream(
    spark: SparkSession,
    attribute_lines: DataFrame,
    landing_dir: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    features=FEATURES,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the narrow-output and quarantine queries; returns both handles."""
    columns = hdr.header_columns(hdr.attribute_table(attribute_lines))
    chosen = output_columns(columns, features)
    judged = pl.judge_pair_lines(landed_lines(spark, landing_dir, max_files_per_trigger), columns)
    good = judged.where(F.col("status") == "good").select(*[F.col(c.column).alias(c.name) for c in chosen])
    narrow = _trigger(
        good.writeStream.format("csv")
        .options(header=True, **LOSSLESS)
        .option("checkpointLocation", f"{checkpoint_dir}/narrow")
        .outputMode("append"),
        available_now,
        interval,
    ).start(output_dir)
    bad = _trigger(
        pl.quarantine(judged)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append"),
        available_now,
        interval,
    ).start(quarantine_dir)
    return narrow, bad


def run_extract_stream(spark: SparkSession, attribute_lines: DataFrame, landing_dir: str, output_dir: str,
                       quarantine_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything landed so far and stop (resumes from the checkpoint next time)."""
    queries = start_extract_stream(
        spark, attribute_lines, landing_dir, output_dir, quarantine_dir, checkpoint_dir,
        max_files_per_trigger=max_files_per_trigger, available_now=True,
    )
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
