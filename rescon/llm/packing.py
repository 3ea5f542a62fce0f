"""Packing token pieces into fixed-length training sequences.

Bounded-space online best fit: a piece goes to the open sequence in which it
leaves the least space, found with one shift of a bitset whose bit ``f`` says
that some open sequence has ``f`` free places.  The number of open sequences is
fixed; when a piece fits none of them and no more may be opened, the fullest is
closed.  A piece is placed as it passes, so memory does not grow with the input
and every partition is packed on its own.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.llm.texts import with_text_columns
from rescon.llm.tokens import added_tokens, token_encoder


class BestFit:
    """Places lengths into bins of ``size``, at most ``open_bins`` of which are open at a time."""

    def __init__(self, size: int, open_bins: int):
        self.size, self.open_bins = size, open_bins
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = self.n_open = self.n_bins = 0

    def _take(self, space: int) -> int:
        """Take a bin with exactly this much space off the open ones."""
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for a piece of ``length``."""
        if fitting := self.spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(space)
        else:
            if self.n_open == self.open_bins:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, chosen = self.size, self.n_bins
            self.n_bins += 1
        if rest := space - length:
            self.by_space[rest].append(chosen)
            self.spaces |= 1 << rest
            self.n_open += 1
        return chosen, self.size - space


def cut(ids: bytes, size: int, width: int = 4) -> list[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32)`` of a document's ids (``width`` bytes each).

    Only documents of more than ``size`` ids are cut; all pieces but the first have ``size`` ids.
    """
    n = len(ids) // width
    first = (n - 1) % size + 1
    bounds = [0, *range(first, n + 1, size)]
    return [(k, a, b - a, zlib.crc32(ids[width * a : width * b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]


PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, text: str = "text") -> DataFrame:
    """The pieces of every document's token ids, each document ended by ``end_id``.

    Adds ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) to the other columns; the text is
    left out.  A null or empty text has one piece, its end.
    """
    encode = token_encoder(docs.sparkSession, tokenizer, added_tokens(tokenizer))
    end = end_id.to_bytes(4, "little")
    fields = ["piece", "start", "length", "ids_crc32"]

    def pieces(texts: list[bytes]) -> list:
        return [[[dict(zip(fields, p)) for p in cut(encode(t) + end, size)] for t in texts]]

    cut_up = with_text_columns(docs.drop(*fields), f"__pieces {PIECES}", pieces, text, keep_text=False)
    return cut_up.select("*", F.inline("__pieces")).drop("__pieces")


def pack(pieces: DataFrame, size: int = 2048, open_bins: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by their ``length`` (1 to ``size``).

    The fewer partitions the pieces come in, the fewer sequences end part
    empty: at most ``open_bins`` in each partition.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema

    def run(batches):
        bins = BestFit(size, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            ids = pa.array([first + k for k, _ in placed], pa.int64())
            offsets = pa.array([at for _, at in placed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, offsets], names=schema.names)

    return pieces.mapInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Cut documents into pieces and pack them.

    Pieces are a few numbers each.  They are dealt anew by id, which lets
    adaptive execution gather them in few partitions, and sorted, so that a
    repeated task places them alike.
    """
    pieces = token_pieces(docs, tokenizer, size)
    return pack(pieces.repartition("doc_id", "piece").sortWithinPartitions("ids_crc32", "doc_id", "piece"), size)
