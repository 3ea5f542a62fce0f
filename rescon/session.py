"""Session helpers: where to cut lineage and where jobs may write scratch output."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    ``spark.checkpoint.dir`` is read from the session; ``SparkContext`` may also
    carry a directory set with ``setCheckpointDir``.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints into the configured shared folder."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/rescon-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before repeated use.

    With a shared checkpoint folder the rows are written there (reliable
    checkpoint, survives lost executors); otherwise they are persisted to
    memory and disk and recomputed from lineage if a block is lost.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is not None:
        ensure_checkpoint_dir(spark)
        # Persist first: writing the checkpoint then reads the cached blocks
        # instead of computing the rows a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return cached.checkpoint(eager=True)
        finally:
            cached.unpersist()
    return df.persist(StorageLevel.MEMORY_AND_DISK)

