"""Helpers of the text operators: words of UTF-8 texts and columns computed over Arrow batches."""

from __future__ import annotations

import ctypes
import string
from collections import defaultdict
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes that separate words; ``bytes.split()`` without arguments splits on exactly these.
SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def utf8(column: str = "text") -> Column:
    """The text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def crc_bucket(column: str, n: int) -> Column:
    """crc32 of the value written as text, modulo ``n`` (null counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % n


def with_text_columns(
    df: DataFrame, fields: str, compute: Callable[[list[bytes]], list], text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Add columns that ``compute`` derives from the texts of a batch.

    ``fields`` is a DDL list of the new columns; ``compute`` gets the batch's
    texts as UTF-8 bytes and returns one list or array per column.  Input
    columns with the name of a new column are replaced.
    """
    added = StructType.fromDDL(fields)
    carried = df.drop(*added.names, *([] if keep_text else [text]))
    kept = carried.columns
    source = df.select(*(F.col(f"`{c}`") for c in kept), utf8(text).alias("__utf8"))
    schema = StructType(carried.schema.fields + added.fields)
    kinds = [f.type for f in to_arrow_schema(added)]

    def run(batches):
        for batch in batches:
            values = compute(batch.column(len(kept)).to_pylist())
            arrays = [pa.array(v, type=t) for v, t in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=kept + added.names)

    return source.mapInArrow(run, schema)


def release_memory() -> None:
    """Give memory that a task has freed back to the system, as idle Python workers stay alive beside other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def word_ids(words: list[bytes]) -> np.ndarray:
    """Each word's number, counted from 0 in order of first use."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, n), -1)
    return np.cumsum(steps[:-1]) > 0
