"""Drawing documents that resemble a target corpus, by importance resampling on hashed n-grams.

Every run of one or two words is a feature, hashed to a bucket by CRC-32.  A
bucket's gain compares how often the target and the corpus use it; a document's
weight is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement, with probability
in proportion to their importance.

CRCs are computed in matrices: the distinct features of a batch are grouped by
length in bytes, one two-dimensional array a length, and all checksums of an
array advance together, one byte column at a time.

Gains, weights and noise are whole thousandths, so results do not depend on the
order in which numbers are added.  Null texts have no words; documents without
features have weight 0.
"""

from __future__ import annotations

import math
import string
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.llm.texts import utf8, with_text_columns, word_ids
from rescon.operators.ranking import ranked

_WORD = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
#: Lower-cases A-Z and turns every byte that separates words into a space.
_WORDS_ONLY = bytes(b + 32 * (65 <= b <= 90) if b in _WORD else 32 for b in range(256))
#: Features of more bytes are hashed one by one.
_WIDEST = 256
_BATCH_BYTES = 1 << 20


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def crc32_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of ``data``."""
    found = np.zeros(len(starts), np.uint32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        if length > _WIDEST:
            found[rows] = [zlib.crc32(data[s : s + length]) for s in starts[rows]]
            continue
        columns = data[starts[rows] + np.arange(length)[:, None]]
        state = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            state = _TABLE[(state ^ column) & 0xFF] ^ (state >> 8)
        found[rows] = ~state
    return found


def hashed_features(texts: list[bytes], buckets: int, longest: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; then for every feature its text and its bucket."""
    split = [t.translate(_WORDS_ONLY).split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    words = list(chain.from_iterable(split))
    data = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    text_of, ids = np.repeat(np.arange(len(texts)), n_words), word_ids(words)
    runs, owners, found = ids, [], []
    for n in range(1, longest + 1):
        whole = np.flatnonzero(text_of[: max(0, len(words) - n + 1)] == text_of[n - 1 :])
        if n > 1:
            runs = runs[: len(words) - n + 1] * np.int64(len(words)) + ids[n - 1 :]
        _, first, runs_at = np.unique(runs[whole], return_index=True, return_inverse=True)
        begins = ends[whole[first]] - lengths[whole[first]]
        checksums = crc32_slices(data, begins, ends[whole[first] + n - 1] - begins)
        owners.append(text_of[whole])
        found.append((checksums % buckets).astype(np.int64)[runs_at])
        if n < longest:
            runs = np.zeros(len(words), np.int64)
            runs[whole] = runs_at
    return n_words, np.concatenate(owners), np.concatenate(found)


def _pieces(texts: list[bytes]):
    """The texts in lists of about a megabyte; a longer text is a list of its own."""
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text) > _BATCH_BYTES:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in _pieces(batch.column(0).to_pylist()):
                total += np.bincount(hashed_features(piece, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    sums = texts.select(utf8()).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # at most one row a bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to corpus frequency, in thousandths, with one count added everywhere."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((int(t) + 1) * s_all / ((int(s) + 1) * t_all) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """The documents without their texts but with ``n_words``, ``n_features`` and ``weight``.

    New columns replace those of the same name.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(texts: list[bytes]) -> list[np.ndarray]:
        columns = []
        for piece in _pieces(texts):
            n_words, text, bucket = hashed_features(piece, buckets)
            n = np.bincount(text, minlength=len(piece))
            total = np.bincount(text, gains[bucket], len(piece)).astype(np.int64)
            columns.append((n_words, n, total // np.maximum(n, 1)))
        return [np.concatenate(c) for c in zip(*columns)] if columns else [[], [], []]

    return with_text_columns(docs, "n_words bigint, n_features bigint, weight bigint", weigh, keep_text=False)


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = 10_000
) -> DataFrame:
    """Every document with ``score`` and, if drawn, its ``rank`` from 1; texts are left out.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down.  Ties go to the smaller ``doc_id``.  The noise
    depends on ``seed`` and ``doc_id`` only, so rows that share an id share it.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = importance_weights(docs, target, buckets).withColumn("score", (F.col("weight") + noise).cast("bigint"))
    eligible = F.col("n_words") >= min_words
    placed = ranked(scored, eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features"))
    drawn = percent * placed.where(eligible).count() // 100
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
