"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Fingerprints that differ in few bits are found by the generalised pigeonhole
principle.  The 64 bits are split into parts, with correlated bits together,
and every part has a threshold of its own; if the thresholds add up to the
largest distance less the number of parts plus one, two near fingerprints are
within the threshold of at least one part.  Dynamic programming picks the
thresholds that promise the fewest candidates.  A fingerprint is looked up by
its bits in each part (less one or two of them where the threshold allows so
many to differ), and candidates are verified on all bits.

Documents with equal fingerprints count once in that search.  A bucket with too
many fingerprints for one task is split by the same principle over the bits that
its members may still differ in, so its size never matters and no link is lost.
Buckets return their connected groups, not their pairs.

A null text counts as empty; texts without words have fingerprint zero, which
is linked like any other.
"""

from __future__ import annotations

from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.llm.texts import LOWER, with_text_columns
from rescon.operators.components import connected
from rescon.session import materialize

_ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes, words: int = 3) -> int:
    """The 64-bit SimHash of a text's lower-case word shingles, as a signed number."""
    found = text.translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(found) - words + 1)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[min(words, len(found)) - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    # Sums of up to 255 rows fit in a byte, which is the fast way to add them.
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sums > len(hashes)).tobytes(), "big", signed=True)


def correlated_parts(bits: np.ndarray, positions: list[int], n_parts: int) -> list[list[int]]:
    """Split bit positions into parts of about equal size, each of bits that go together.

    ``bits`` has a row for each sampled fingerprint and a column for each of the 64 bits.
    """
    with np.errstate(invalid="ignore", divide="ignore"):
        alike = np.nan_to_num(np.abs(np.corrcoef(bits, rowvar=False))) if len(bits) > 1 else np.zeros((64, 64))
    left, parts = list(positions), []
    for k in range(n_parts, 0, -1):
        part = [left.pop(0)]
        while len(part) < round((len(left) + len(part)) / k):
            part.append(left.pop(int(np.argmax(alike[np.ix_(left, part)].sum(1)))))
        parts.append(part)
    return parts


def thresholds(parts: list[list[int]], bits: np.ndarray, distance: int, n: int) -> list[int]:
    """Thresholds (-1: part not used) with the least expected work for ``n`` fingerprints.

    The work is the look-ups plus the candidate pairs expected from the
    distances between sampled fingerprints in each part.
    """
    half = len(bits) // 2
    work = []
    for part in parts:
        apart = (bits[:half, part] != bits[half : 2 * half, part]).sum(1)
        likely = [((apart <= t).sum() + 2.0**-20) / max(half, 1) for t in range(distance + 1)]
        work.append([0.0] + [comb(len(part), t) * n * (1 + n * likely[t] / 2) for t in range(distance + 1)])
    best = {0: (0.0, [])}  # by the sum of thresholds so far, each counted from -1
    for costs in work:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(costs):
                if total + t not in step or cost + more < step[total + t][0]:
                    step[total + t] = (cost + more, [*chosen, t - 1])
        best = step
    return best[distance + 1][1]


def look_up_masks(sample: np.ndarray, free: int, distance: int, n: int, n_parts: int = 3) -> list[int]:
    """Bit masks such that fingerprints differing in at most ``distance`` of the ``free`` bits agree on one of them."""
    positions = [b for b in range(64) if free >> b & 1]
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    parts = correlated_parts(bits, positions, min(n_parts, len(positions)))
    masks = []
    for part, threshold in zip(parts, thresholds(parts, bits, distance, n)):
        if threshold >= 0:
            whole = sum(1 << b for b in part)
            masks += [whole - sum(1 << b for b in out) for out in combinations(part, min(threshold, len(part)))]
    return masks


def group_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links between a and b reach."""
    label = np.arange(n)
    while True:
        least, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _linked(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each fingerprint to the first of its group, within runs of equal keys."""
    a, b, step = [], [], 1
    prints = prints.view(np.uint64)
    near = np.flatnonzero((keys[1:] == keys[:-1]).all(1))
    while len(near):
        good = np.bitwise_count(prints[near] ^ prints[near + step]) <= distance
        a.append(near[good])
        b.append(near[good] + step)
        step += 1
        near = near[near + step < len(keys)]
        near = near[(keys[near] == keys[near + step]).all(1)]
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    label = group_labels(len(keys), np.concatenate(a), np.concatenate(b))
    moved = np.flatnonzero(label != np.arange(len(keys)))
    return moved, label[moved]


def near_links(prints: DataFrame, distance: int = 2, bucket: int = 1000, sample: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one column, ``fingerprint``.  Any two near fingerprints are
    connected through links, each of which joins members of one group.  Parts
    and thresholds come from at most ``sample`` fingerprints; they decide the
    work, never the result.
    """

    def verify(batches):
        held = None
        for batch in chain(batches, [None]):
            table = np.stack([c.to_numpy() for c in batch.columns], axis=1) if batch is not None else np.zeros((0, 3), np.int64)
            table = table if held is None else np.concatenate([held, table])
            if not len(table):
                continue
            cut = len(table)  # the last bucket may go on in the next batch
            if batch is not None:
                cut = int(np.flatnonzero((table[:, :2] == table[-1, :2]).all(1))[0])
            held, table = table[cut:], table[:cut]
            a, b = _linked(table[:, :2], np.ascontiguousarray(table[:, 2]), distance)
            yield pa.RecordBatch.from_pydict({"a": table[a, 2], "b": table[b, 2]})

    rows = prints.distinct().select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    links = None
    groups = [(0, rows.count())]
    while groups:
        seen = rows.orderBy(F.xxhash64("fingerprint")).limit(sample).select("fingerprint").toPandas()
        seen = seen["fingerprint"].to_numpy(np.int64).view(np.uint64)
        further = {mask: look_up_masks(seen, _ALL_BITS ^ mask, distance, n) for mask, n in groups}
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        options = F.create_map(*(
            F.lit(x) for mask, more in further.items() for x in (signed(mask), [signed(mask | m) for m in more])
        ))
        keyed = rows.select("fingerprint", F.explode(options[F.col("mask")]).alias("mask")).distinct()
        keyed = materialize(keyed.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("key"), "fingerprint"))
        large = materialize(keyed.groupBy("mask", "key").count().where(F.col("count") > bucket))
        small = keyed.join(large, ["mask", "key"], "left_anti").select("mask", "key", "fingerprint")
        found = small.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(verify, "a bigint, b bigint")
        links = found if links is None else links.union(found)
        rows = keyed.join(large, ["mask", "key"], "left_semi").select("fingerprint", "mask")
        groups = [(r["mask"] & _ALL_BITS, r["n"]) for r in large.groupBy("mask").agg(F.max("count").alias("n")).collect()]
    return links


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among all documents reached over links."""
    prints = materialize(
        with_text_columns(docs.select("doc_id", "text"), "fingerprint bigint", lambda t: [[fingerprint(x, words) for x in t]], keep_text=False)
    )
    same = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected(near_links(same.select("fingerprint"), distance))
    # Only fingerprints with a near one have a root; the others stand for themselves.
    rooted = same.join(roots, same.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id.

    Rows without an id stay.  Rows that share an id are one document: all go if
    one of them has such a duplicate, else all stay.
    """
    later = near_duplicates(docs, words, distance).where("doc_id > component_id").select("doc_id")
    return docs.join(later.distinct(), "doc_id", "left_anti").select(docs.columns)
