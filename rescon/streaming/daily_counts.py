"""Running counts of good pair lines per landing day and class, as files land.

The stream of landed lines is judged as in the batch jobs; good lines are
counted per (UTC day of ``landed``, class).  A watermark on ``landed`` lets
files arrive up to ``late_days`` late (they still count) while bounding the
state to recent days.

The query runs in update mode: each micro-batch emits the days it changed.
``foreachBatch`` writes them under ``batch=<id>`` with overwrite, so a batch
replayed after a restart rewrites the same folder instead of adding to it;
the current count of a (day, class) is the one in its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rescon.functions.times import utc_day
from rescon.sources import header as hdr
from rescon.sources import pair_lines as pl
from rescon.streaming.extract_stream import landed_lines


def daily_counts(judged: DataFrame, late_days: int = 7) -> DataFrame:
    """Good lines per UTC landing day and class (a streaming or batch aggregate)."""
    good = judged.where(F.col("status") == "good")
    return (
        good.withWatermark("landed", f"{late_days} days")
        .groupBy(F.window("landed", "1 day").alias("w"), F.col("class"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(utc_day(F.col("w.start")).alias("day"), "class", "n")
    )


def start_daily_counts(
    spark: SparkSession,
    attribute_lines: DataFrame,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    late_days: int = 7,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    columns = hdr.header_columns(hdr.attribute_table(attribute_lines))
    judged = pl.judge_pair_lines(landed_lines(spark, landing_dir, max_files_per_trigger), columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    writer = (
        daily_counts(judged, late_days)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_daily_counts(spark: SparkSession, attribute_lines: DataFrame, landing_dir: str, output_dir: str,
                     checkpoint_dir: str, late_days: int = 7, max_files_per_trigger: int | None = None) -> None:
    """Process everything landed so far and stop (resumes from the checkpoint next time)."""
    q = start_daily_counts(spark, attribute_lines, landing_dir, output_dir, checkpoint_dir, late_days,
                           max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current counts: per (day, class) the row of the latest batch that updated it."""
    updates = spark.read.parquet(output_dir)
    latest = Window.partitionBy("day", "class").orderBy(F.col("batch").desc())
    return (
        updates.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .select("day", F.col("class").cast("int"), F.col("n").cast("bigint"))
    )
