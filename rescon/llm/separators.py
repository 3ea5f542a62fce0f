"""Token counts of documents in flat token files without an index.

Such a file is nothing but token ids; an end-of-document id closes each
document.  Files are read in blocks, which need not begin with a document.
Every block is searched for separators at once, and a prefix scan over the
blocks' few figures tells each where the document begins that it continues.

Tokens after a file's last separator count as one more document.  Empty files
have none.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rescon.session import materialize


def _open(uri: str) -> pa.NativeFile:
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(unquote(parts.path))
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def document_ends(ids: np.ndarray, separator: int, last_block: bool) -> np.ndarray:
    """Where documents end in a block; the file's last one may lack its separator."""
    ends = np.flatnonzero(ids == separator)
    if last_block and len(ids) and ids[-1] != separator:
        ends = np.append(ends, len(ids))
    return ends


def token_counts(spark: SparkSession, path: str, separator: int, id_bytes: int = 2, block_ids: int = 1 << 24) -> DataFrame:
    """``file``, ``document`` (from 0), ``start`` and ``n_tokens`` (without the separator) for a folder of token files.

    Ids are little-endian unsigned numbers of ``id_bytes`` bytes.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), (F.col("length") / id_bytes).cast("bigint").alias("size"))
    blocks = files.select("file", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(block_ids).cast("bigint"))).alias("start"))

    def search(batches):
        for batch in batches:
            for file, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(file) as source:
                    data = source.read_at(min(block_ids, size - start) * id_bytes, start * id_bytes)
                ends = start + document_ends(np.frombuffer(data, f"<u{id_bytes}"), separator, start + block_ids >= size)
                yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "ends": pa.array([ends], pa.list_(pa.int64()))})

    n_blocks = max(1, blocks.count())
    found = blocks.repartition(min(n_blocks, 100_000)).mapInArrow(search, "file string, start bigint, ends array<bigint>")
    found = materialize(found)
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    figures = found.select("file", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = figures.select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("done"),
        F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("previous"),
    )
    begins = F.concat(F.array("previous"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    spans = F.posexplode(F.arrays_zip("ends", begins.alias("begins"))).alias("k", "span")
    listed = found.where(F.size("ends") > 0).join(carried, ["file", "start"]).select("file", "done", spans)
    return listed.select(
        "file", (F.col("done") + F.col("k")).alias("document"), (F.col("span.begins") + 1).alias("start"),
        (F.col("span.ends") - F.col("span.begins") - 1).alias("n_tokens"),
    )
