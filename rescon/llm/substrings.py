"""Removing passages that an earlier document already holds.

A window is a run of 13 words of one document.  Words in a window whose words
also begin somewhere in a document with a smaller id are removed.

1. Every task counts windows in a count-min sketch; the merged sketch may
   overestimate how often a window occurs, never underestimate it.
2. Only windows that the sketch takes for repeated are grouped exactly, by a
   96-bit digest of their words.  A block of documents sends each such window
   once, however often it repeats there, so a passage that a third of all
   documents share arrives once a block.
   Windows travel in arrays, one for each range of digests; a task
   compares one range of all blocks.
3. Each block gets one bit for each window that it sent, whether an earlier document
   elsewhere holds it, and removes those.

Blocks hold about ``BLOCK_BYTES`` of text, however large the corpus is.  The
sketch has a fixed size.  When a corpus fills it, more windows are grouped
exactly and the result stays the same.

A null text has no words.  Rows without an id count as the last documents;
rows that share an id remove nothing from each other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rescon.llm.texts import covered, release_memory, utf8

#: Text that one task handles at a time; a longer document is a block of its own.
BLOCK_BYTES = 12 << 20

_CHUNK = 1 << 20
_LAST_ID = np.iinfo(np.int64).max
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about 1 MB; a longer text is a list of its own."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > _CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield chunk


def window_digests(texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For lists of texts in turn: words of each text; digests of all windows and the word each begins with.

    Words are numbered through each list.  A digest has two 64-bit numbers, each
    a sum of its words' cryptographic digests, weighed by their place.
    """
    for chunk in _chunks(texts):
        split = [t.split() for t in chunk]
        n_words = np.fromiter(map(len, split), np.int64, len(split))
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, int(n_words.sum()))
        known = np.frombuffer(b"".join([blake2b(w, digest_size=16).digest() for w in numbers]), np.uint64).reshape(-1, 2)
        text_of = np.repeat(np.arange(len(chunk)), n_words)
        first = np.flatnonzero(text_of[: max(0, len(ids) - width + 1)] == text_of[width - 1 :])
        digests = np.zeros((2, len(first)), np.uint64)
        for lane, values in zip(digests, known.T):
            words = values[ids]
            sums = np.zeros(max(0, len(ids) - width + 1), np.uint64)
            for k in range(width):
                sums *= _FACTOR
                sums += words[k : k + len(sums)]
            lane[:] = sums[first]
        yield n_words, digests, first


class Sketch:
    """A count-min sketch with counters up to two, in bitmaps: met, and met again.

    Each of ``rows`` rows has ``2 ** bits`` counters, found by other bits of the hash.
    """

    SEGMENT = 1 << 20

    def __init__(self, bits: int, rows: int = 2):
        self.bits = bits
        self.met = np.zeros((rows, 1 << bits - 3), np.uint8)
        self.again = np.zeros_like(self.met)

    def cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        mixed = hashes * np.uint64((0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)[row])
        return mixed >> np.uint64(64 - self.bits)

    def add(self, hashes: np.ndarray) -> None:
        if not len(hashes):
            return
        for row in range(len(self.met)):
            cells = np.sort(self.cells(hashes, row))
            bits = np.left_shift(1, cells & np.uint64(7), dtype=np.uint64).astype(np.uint8)
            place = (cells >> np.uint64(3)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            twice = np.where(np.r_[False, cells[1:] == cells[:-1]], bits, np.uint8(0))
            at, new = place[first], np.bitwise_or.reduceat(bits, first)
            self.again[row, at] |= np.bitwise_or.reduceat(twice, first) | (self.met[row, at] & new)
            self.met[row, at] |= new

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may have been added more than once."""
        found = np.ones(len(hashes), bool)
        for row in range(len(self.again)):
            cells = self.cells(hashes, row)
            bits = self.again[row, (cells >> np.uint64(3)).astype(np.int64)]
            found &= (bits >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, so that bytes that hardly vary compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    """The numbers that ``_planes`` wrote."""
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack(bitmap: np.ndarray) -> bytes:
    return pa.compress(bitmap.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True), np.uint8)


def repeated_windows(docs: DataFrame, width: int = 13, bits: int = 28) -> Sketch:
    """The merged sketch of all windows: one sketch a task, merged segment by segment."""
    size = min(Sketch.SEGMENT, 1 << bits - 3)
    schema = "segment int, met binary, again binary"

    def rows_of(segments):
        for k, (met, again) in segments:
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "met": [_pack(met)], "again": [_pack(again)]})

    def count(batches):
        sketch = Sketch(bits)
        for batch in batches:
            for _, digests, _ in window_digests(batch.column(0).to_pylist(), width):
                sketch.add(digests[0])
        parts = zip(sketch.met.reshape(-1, size), sketch.again.reshape(-1, size))
        yield from rows_of((k, x) for k, x in enumerate(parts) if x[0].any())
        del sketch, parts
        release_memory()

    def merge(batches):
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, met, again in zip(*(c.to_pylist() for c in batch.columns)):
                met, again = _unpack(met, size), _unpack(again, size)
                old = merged.get(k, (np.uint8(0), np.uint8(0)))
                merged[k] = (old[0] | met, old[1] | again | (old[0] & met))
        yield from rows_of(merged.items())

    segments = docs.select(utf8()).mapInArrow(count, schema).repartition("segment").mapInArrow(merge, schema)
    sketch = Sketch(bits)
    again = sketch.again.reshape(-1, size)
    for row in segments.select("segment", "again").toLocalIterator():  # at most 2 ** bits / 4 bytes in all
        again[row.segment] = _unpack(bytes(row.again), size)
    return sketch


def remove_repeats(docs: DataFrame, width: int = 13, sketch_bits: int = 28) -> DataFrame:
    """Every document without the words that repeat an earlier document's window.

    ``text`` becomes the kept words, joined by one space; ``n_words`` and
    ``n_removed`` are added (they replace columns of that name).  The other
    columns stay as they are.
    """
    spark = docs.sparkSession
    again = spark.sparkContext.broadcast(repeated_windows(docs, width, sketch_bits).again)
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    row = F.struct(*(F.col(f"`{c}`") for c in others)).alias("row")
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block")
    blocks = docs.select(block, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)).alias("id"), row, utf8().alias("text"))
    blocks = blocks.repartition(n_blocks, "block")

    def windows(table: pa.Table):
        """The block's texts and word counts; its repeated windows: number of the digest, text, word in that text."""
        sketch = Sketch(3)
        sketch.bits, sketch.again = int(math.log2(again.value.shape[1])) + 3, again.value
        texts, counts, found, done = table.column("text").to_pylist(), [], [], 0
        for n_words, digests, first in window_digests(texts, width):
            likely = sketch.repeated(digests[0])
            first = first[likely]
            begins = np.cumsum(n_words) - n_words
            text = np.searchsorted(begins + n_words, first, side="right")
            found.append((*digests[:, likely], text + done, first - begins[text]))
            counts.append(n_words)
            done += len(n_words)
        one, two, text, word = map(np.concatenate, zip(*found))
        order = np.lexsort((text, two, one))  # the text with the smallest id comes first
        new = np.ones(len(order), bool)
        new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        at = order[new]
        return texts, np.concatenate(counts), which, text, word, at, one[at], two[at]

    def bounds_of(one: np.ndarray) -> np.ndarray:
        """Where each of ``n_blocks`` equal ranges of digests begins in sorted digests, and the end."""
        ranges = (one >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
        return np.searchsorted(ranges, np.arange(n_blocks + 1, dtype=np.uint64))

    def offer(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        _, _, _, text, _, at, one, two = windows(table)
        ids, two, bounds = table.column("id").to_numpy()[text[at]], (two >> np.uint64(32)).astype(np.uint32), bounds_of(one)
        held = np.flatnonzero(bounds[1:] > bounds[:-1])
        parts = [slice(bounds[k], bounds[k + 1]) for k in held]
        columns = {name: pa.array([_planes(x[p]) for p in parts], pa.binary()) for name, x in (("one", one), ("two", two), ("id", ids))}
        return pa.table({"part": held, "block": np.full(len(held), table["block"][0].as_py())} | columns)

    def compare(table: pa.Table) -> pa.Table:
        """For the windows of each row, bits that say whether a document with a smaller id holds them too."""
        kinds = {"one": np.uint64, "two": np.uint32, "id": np.int64}
        one, two, ids = (np.concatenate([_numbers(x, kind) for x in table[c].to_pylist()]) for c, kind in kinds.items())
        order = np.lexsort((ids, two, one))
        one, two, ids = one[order], two[order], ids[order]
        new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
        late = np.empty(len(order), bool)
        late[order] = ids > ids[new][np.cumsum(new) - 1]
        ends = np.cumsum(pc.binary_length(table["two"]).to_numpy() // 4)
        bits = [np.packbits(x).tobytes() for x in np.split(late, ends[:-1])]
        return pa.table({"block": table["block"], "part": table["part"], "late": pa.array(bits, pa.binary())})

    def finish(table: pa.Table, compared: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        texts, n_words, which, text, word, at, one, _ = windows(table)
        ids, bounds, late = table.column("id").to_numpy(), bounds_of(one), np.zeros(len(at), bool)
        for part, bits in zip(compared["part"].to_pylist(), compared["late"].to_pylist()):
            begin, end = bounds[part], bounds[part + 1]
            late[begin:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - begin)
        repeats = late[which] | (ids[text] > ids[text[at]][which])
        text, word = text[repeats], word[repeats]
        kept, removed = [], np.zeros(len(texts), np.int64)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        for k, content in enumerate(texts):
            words = content.split()
            if bounds[k] < bounds[k + 1]:
                gone = covered(word[bounds[k] : bounds[k + 1]], width, len(words))
                removed[k] = gone.sum()
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            kept.append(b" ".join(words))
        result = pa.table({"row": table["row"], "text": pc.cast(pa.array(kept, pa.binary()), pa.string()), "n_words": n_words, "n_removed": removed})
        del texts, kept, which, text, word, at
        release_memory()
        return result

    offers = blocks.groupBy("block").applyInArrow(offer, "part bigint, block bigint, one binary, two binary, id binary")
    compared = offers.groupBy("part").applyInArrow(compare, "block bigint, part bigint, late binary")
    schema = StructType().add("row", blocks.schema["row"].dataType).add("text", "string").add("n_words", "long").add("n_removed", "long")
    result = blocks.groupBy("block").cogroup(compared.groupBy("block")).applyInArrow(finish, schema)
    return result.select("row.*", "text", "n_words", "n_removed")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out, in their own columns.

    Documents that lose nothing keep their text as it was; those that lose all
    their words go.  ``n_chars`` follows the text where there is such a column.
    """
    whole = docs.select("doc_id", F.struct("*").alias("doc"), "text")
    cut = remove_repeats(whole).where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("doc.text"))}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("doc.n_chars"))
        new["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return cut.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
