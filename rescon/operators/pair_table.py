"""The stored table of current residue pairs, kept in hash buckets.

Layout under the table's folder::

    data/run=<merge>/bucket=<number>/    rows, written once and never changed
    manifest/merge=<merge>/              which run holds the current rows of each bucket

A merge writes new files for the buckets it changes and then one small manifest
file with the next version number.  That file appears in one step, and the
highest version is the table, so readers see all of a merge or nothing of it; a
merge that breaks off leaves files that no manifest names.  Older versions stay
for readers that still use them.  One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.operators.pairs import PAIR_KEY, keyed_rows, latest_per_pair
from rescon.session import materialize

DEFAULT_BUCKETS = 64
_MANIFEST = "version bigint, buckets int, bucket int, run string"


def manifest(spark: SparkSession, folder: str) -> tuple[int, int | None, dict[int, str]]:
    """The current version (0: none yet), its number of buckets, and the run that holds each bucket."""
    try:
        rows = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
        version = rows.agg(F.max("version")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        version = None
    if version is None:
        return 0, None, {}
    current = rows.where(F.col("version") == version).collect()  # one row a bucket
    return version, current[0]["buckets"], {r["bucket"]: r["run"] for r in current}


def _read(spark: SparkSession, folder: str, runs: dict[int, str], schema) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    paths = [f"{folder}/data/run={run}/bucket={bucket}" for bucket, run in sorted(runs.items())]
    return spark.read.schema(schema).parquet(*paths)


def merge_into(spark: SparkSession, folder: str, updates: DataFrame, key=PAIR_KEY, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge new rows into the table stored in ``folder`` and return its new state.

    A later ``landed`` replaces the stored row.  Only buckets with a row that is
    new or newer are written; without any, the table stays as it is.
    ``buckets`` counts for a new table only.
    """
    version, known, runs = manifest(spark, folder)
    buckets = known or buckets
    number = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    new = materialize(latest_per_pair(keyed_rows(updates, key), key).withColumn("bucket", number))
    touched = {r["bucket"] for r in new.select("bucket").distinct().collect()}
    stored = _read(spark, folder, {b: r for b, r in runs.items() if b in touched}, updates.schema)
    n, s = new.alias("n"), stored.select(*key, "landed", "file", "line_no").alias("s")
    current = " and ".join(f"n.{k} = s.{k}" for k in key)
    # The stored row stays if it landed later, or at the same time from an earlier place (or is the same row).
    stays = "(s.landed > n.landed or (s.landed = n.landed and struct(s.file, s.line_no) <= struct(n.file, n.line_no)))"
    fresh = materialize(n.join(s, F.expr(f"{current} and {stays}"), "left_anti"))
    changed = sorted(r["bucket"] for r in fresh.select("bucket").distinct().collect())
    if changed:
        run = uuid.uuid4().hex
        old = _read(spark, folder, {b: r for b, r in runs.items() if b in changed}, updates.schema)
        kept = old.join(fresh.select(*key), list(key), "left_anti").select(updates.columns).withColumn("bucket", number)
        rows = kept.unionByName(fresh)
        # Ranges follow the buckets and split large ones, so files are few and of even size.
        rows.repartitionByRange("bucket", *key).write.partitionBy("bucket").parquet(f"{folder}/data/run={run}")
        runs = runs | dict.fromkeys(changed, run)
        entries = [(version + 1, buckets, bucket, name) for bucket, name in runs.items()]
        spark.createDataFrame(entries, _MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest/merge={run}")
    return _read(spark, folder, runs, updates.schema)
