"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a threshold.

Every vector has a home among cells, the vertices of a randomly rotated cross
polytope, and visits the cells where a near vector may be at home.  It travels
there as a binary code: the signs of its coordinates after a random rotation
into more dimensions, and the product of code and vector as correction factor.
Code and factor give an unbiased estimate of the inner product with each vector
at home there, with known spread.  Only vectors whose estimate comes within the
confidence bound of the threshold are fetched and compared in double precision.

* The number of visits is chosen so that ``RECALL`` of the pairs right at the
  threshold meet; closer pairs meet more surely.
* Large groups of near copies have a centre.  All vectors within half the
  threshold's angle of it are linked with each other, so they are only counted.
  Others are compared with them if they are near enough to the centre, which
  loses no link.
* Links are counted where they are found and never listed.  Each comparison
  returns a count for every vector and the group it belongs to.

Vectors that are null, empty or zero, hold null or non-finite components or have
no id link with nothing, and vectors of different lengths are never linked.  Rows
that share an id are one vertex: their links add up, and none leads to itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.llm.contamination import stored
from rescon.llm.simhash import group_labels
from rescon.operators.components import connected

#: Share of the pairs right at the threshold that meet in a cell.
RECALL = 0.998
#: Bits of a code for each component of a vector.
CODE_BITS = 2
#: Width of the confidence bound in standard deviations of the estimate.
CONFIDENCE = 5.0
#: Vectors that one comparison holds in memory.
CHUNK = 8192

_SLICE = 256
_KEYS = ("cell", "row", "col", "visitor")


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a list column by length: their row numbers, and one unit vector a row."""
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    flat = np.where(np.isnan(flat), np.inf, flat)
    lengths = np.asarray(column.value_lengths().fill_null(0))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = flat[starts[rows, None] + np.arange(length)]
        largest = np.abs(vectors).max(1)
        good = (largest > 0) & np.isfinite(largest)
        vectors = vectors[good] / largest[good, None]
        yield rows[good], vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=64)
def rotation(size: int, length: int, seed: int) -> np.ndarray:
    """A random rotation of vectors of ``length`` components into ``size`` dimensions (rows are dimensions)."""
    q, r = np.linalg.qr(np.random.default_rng((seed, length)).normal(size=(size, length)))
    return q * np.sign(np.diag(r))


def best_cells(units: np.ndarray, parts: int, n: int, seed: int = 1) -> np.ndarray:
    """For each vector the ``n`` cells it is nearest to, its home first.

    A cell is a vertex of a cross polytope in each of ``parts`` groups of rotated coordinates.
    """
    length = units.shape[1]
    turned = units @ rotation(length, length, seed).T
    cells, scores = np.zeros((len(units), 1), np.int64), np.zeros((len(units), 1))
    for group in np.array_split(np.arange(length), min(parts, length)):
        vertex = np.concatenate([turned[:, group], -turned[:, group]], axis=1)
        near = np.argsort(-vertex, axis=1, kind="stable")[:, :n]
        both = scores[:, :, None] + np.take_along_axis(vertex, near, 1)[:, None, :]
        names = cells[:, :, None] * vertex.shape[1] + near[:, None, :]
        width = both.shape[1] * both.shape[2]
        both, names = both.reshape(-1, width), names.reshape(-1, width)
        best = np.argsort(-both, axis=1, kind="stable")[:, :n]
        scores, cells = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return cells * 65536 + length


@lru_cache(maxsize=64)
def visits(length: int, parts: int, cosine: float, pairs: int = 4000) -> int:
    """How many cells to visit, found with random pairs of vectors right at the threshold."""
    random = np.random.default_rng(length)
    a, b = random.normal(size=(2, pairs, length))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    n = 8
    while True:
        near_a, near_b = best_cells(a, parts, n), best_cells(b, parts, n)
        met = (near_a == near_b[:, :1]) | (near_b == near_a[:, :1])
        share = np.maximum.accumulate(met, axis=1).mean(0)
        if share[-1] >= RECALL or near_a.shape[1] < n:
            return int(np.argmax(share >= RECALL)) + 1 if share[-1] >= RECALL else n
        n *= 2


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary codes (packed bits, one row a vector) and their correction factors."""
    size = 8 * math.ceil(CODE_BITS * units.shape[1] / 8)
    turned = units @ rotation(size, units.shape[1], 2).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(size)


def estimates(codes: np.ndarray, factors: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the inner products of coded vectors (rows) with ``units`` (columns)."""
    size = 8 * codes.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    turned = (units @ rotation(size, units.shape[1], 2).T).astype(np.float32)
    return signs @ turned.T / (np.float32(math.sqrt(size)) * factors[:, None].astype(np.float32))


def least_estimates(factors: np.ndarray, size: int, cosine: float) -> np.ndarray:
    """The least estimate that a pair at or above the threshold gives, within the confidence bound."""
    spread = np.sqrt(np.maximum(0, 1 - factors**2)) / factors / math.sqrt(max(1, size - 1))
    return cosine - CONFIDENCE * math.sqrt(1 - cosine**2) * spread - 1e-5


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """The residents of each group with every batch of its visitors, from rows in order."""
    key, held = None, []
    for batch in batches:
        columns = [np.asarray(c) for c in batch.columns[:4]]
        changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        bounds = [0, *(np.flatnonzero(changed) + 1), len(batch)]
        for a, b in zip(bounds, bounds[1:]):
            if a == b:
                continue
            part, at = batch.slice(a, b - a), tuple(c[a] for c in columns[:3])
            if at != key:
                key, held = at, []
            if not columns[3][a]:
                held.append(part)
            elif held:
                held = [pa.concat_batches(held)]
                yield held[0], part


def _dealt(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal crowded cells to a grid of groups: residents by row of the grid, visitors by column."""
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("id"), parts).cast("int")
    every = F.sequence(F.lit(0), parts.cast("int") - 1)
    grid = rows.join(sizes, "cell", "left").withColumns({"mine": mine, "other": F.explode(every)})
    place = {"row": F.when(F.col("visitor"), F.col("other")).otherwise(F.col("mine")),
             "col": F.when(F.col("visitor"), F.col("mine")).otherwise(F.col("other"))}
    return grid.withColumns(place).select(*_KEYS, *(c for c in rows.columns if c not in _KEYS))


def _together(rows: DataFrame) -> DataFrame:
    """Bring the rows of each group together, residents first."""
    return rows.repartition(*_KEYS[:3]).sortWithinPartitions(*_KEYS)


def dense_centres(vectors: DataFrame, counts: DataFrame, crowd: int, parts: int) -> dict[int, np.ndarray]:
    """The mean direction of every group of more than ``crowd`` vectors that share two cells, by length and number."""
    hot = {(r.cell, r.second) for r in counts.where(F.col("count") > crowd).select("cell", "second").collect()}
    if not hot:
        return {}

    def add(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for _, units in unit_vectors(batch.column(0)):
                keys = np.stack([best_cells(units, parts, 1)[:, 0], best_cells(units, parts, 1, 3)[:, 0]], axis=1)
                names, which = np.unique(keys, axis=0, return_inverse=True)
                for k, name in enumerate(map(tuple, names.tolist())):
                    if name in hot:
                        sums[name] = sums.get(name, 0) + units[which.ravel() == k].sum(0)
        for (cell, second), total in sums.items():
            yield pa.RecordBatch.from_pydict({"cell": [cell], "second": [second], "total": [total]})

    partial = vectors.select("vector").mapInArrow(add, "cell bigint, second bigint, total array<double>")
    place = partial.select("cell", "second", F.posexplode("total").alias("at", "value")).groupBy("cell", "second", "at").agg(F.sum("value").alias("value"))
    rows = place.groupBy("cell", "second").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("total")).orderBy("cell", "second").collect()
    found: dict[int, list[np.ndarray]] = {}
    for row in rows:
        total = np.array([v.value for v in row.total])
        found.setdefault(len(total), []).append(total / max(np.linalg.norm(total), 1e-300))
    return {length: np.stack(centres) for length, centres in found.items()}


def link_counts(vectors: DataFrame, cosine: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Counts of links and groups: ``(id, n)``, to be added up by id, and ``(a, b)``, which connect what is linked.

    ``vectors`` has ``id`` and ``vector``, an array of numbers.
    """
    if not 0 < cosine < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors = vectors.where("id is not null")
    rows, length = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    parts = 1
    while parts < length and (2 * length / parts) ** parts < rows / 4096:
        parts += 1
    half = math.acos(cosine) / 2

    def name_cells(batches):
        for batch in batches:
            for _, units in unit_vectors(batch.column(0)):
                cell, second = best_cells(units, parts, 1)[:, 0], best_cells(units, parts, 1, 3)[:, 0]
                yield pa.RecordBatch.from_pydict({"cell": cell, "second": second})

    cells = vectors.select("vector").mapInArrow(name_cells, "cell bigint, second bigint")
    counts = stored(cells.groupBy("cell", "second").count(), "cells")
    crowd = max(256, rows // 1000)  # so there are fewer than a thousand centres
    centres = dense_centres(vectors, counts, crowd, parts)
    large = counts.where(F.col("count") <= crowd).groupBy("cell").agg(F.ceil(F.sum("count") / CHUNK).alias("parts"))
    large = stored(large.where("parts > 1"), "crowded-cells")

    def centre_of(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the centre whose group each vector is in (-1: none), and which groups it must be compared with."""
        mine = centres.get(units.shape[1])
        if mine is None:
            return np.full(len(units), -1), np.zeros((len(units), 0), bool)
        near = units @ mine.T
        best = near.argmax(1)
        group = np.where(near.max(1) >= math.cos(half) + 1e-9, best, -1)
        reach = near >= math.cos(min(math.pi, 3 * half)) - 1e-9
        return group, reach & ((group[:, None] < 0) | (np.arange(len(mine)) < group[:, None]))

    def place(batches):
        """Each vector at home, its visits, and its part in groups with a centre (cells below zero)."""
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for at, units in unit_vectors(batch.column(1)):
                length = units.shape[1]
                group, reach = centre_of(units)
                name = lambda g: -(g * 65536 + length)
                loose = np.flatnonzero(group < 0)
                near = best_cells(units[loose], parts, visits(length, parts, cosine))
                codes, factors = encode(units[loose])
                who, where = np.repeat(loose, near.shape[1]), near.ravel()
                inside = np.flatnonzero(group >= 0)
                guest, host = np.nonzero(reach)
                codes = pa.array([c.tobytes() for c in codes], pa.binary())
                again = np.repeat(np.arange(len(loose)), near.shape[1])
                whole = batch.column(1).take(pa.array(at[loose]))
                for rows, cell, visitor, more in (
                    (loose, near[:, 0], False, {"vector": whole}),
                    (who, where, True, {"code": codes.take(pa.array(again)), "factor": pa.array(factors[again], pa.float32())}),
                    (inside, name(group[inside]), False, {}),
                    (guest, name(host), True, {}),
                ):
                    columns = {"cell": pa.array(cell, pa.int64()), "visitor": pa.array(np.full(len(rows), visitor)), "id": pa.array(ids[at[rows]])}
                    empty = {"vector": whole.type, "code": pa.binary(), "factor": pa.float32()}
                    columns |= {c: more.get(c, pa.nulls(len(rows), t)) for c, t in empty.items()}
                    yield pa.RecordBatch.from_pydict(columns)

    kind = vectors.schema["vector"].dataType.simpleString()
    places = vectors.select(F.col("id").cast("bigint"), "vector").mapInArrow(
        place, f"cell bigint, visitor boolean, id bigint, vector {kind}, code binary, factor float"
    )

    def promising(batches):
        """Who must be fetched: residents and visitors with an estimate within the bound."""
        for home, guests in _groups(batches):
            _, units = next(unit_vectors(home.column(5)))
            ids, others = np.asarray(home.column(4)), np.asarray(guests.column(4))
            codes = np.frombuffer(b"".join(guests.column(6).to_pylist()), np.uint8).reshape(len(guests), -1)
            factors = np.asarray(guests.column(7)).astype(float)
            least = least_estimates(factors, 8 * codes.shape[1], cosine)
            host, guest = np.zeros(len(ids), bool), np.zeros(len(others), bool)
            for a in range(0, len(others), 4 * _SLICE):
                s = slice(a, a + 4 * _SLICE)
                near = (estimates(codes[s], factors[s], units) >= least[s, None]) & (others[s, None] != ids)
                host |= near.any(0)
                guest[s] = near.any(1)
            for rows, near in ((home, host), (guests, guest)):
                yield rows.select([*_KEYS, "id"]).filter(pa.array(near))

    loose = _together(_dealt(places.where("cell >= 0"), large))
    fetched = loose.mapInArrow(promising, "cell bigint, row int, col int, visitor boolean, id bigint").distinct()
    fetched = stored(fetched, "near-vectors")
    if centres:
        grouped = stored(places.where("cell < 0").select("cell", "visitor", "id"), "dense-groups")
        members = grouped.where("not visitor").groupBy("cell").agg(F.count("*").alias("size"), F.min("id").alias("least"))
        guests = grouped.where("visitor")
        wanted = grouped.join(F.broadcast(guests.select("cell").distinct()), "cell", "left_semi")
        share = members.select("cell", F.ceil(F.col("size") / CHUNK).alias("parts")).where("parts > 1")
        fetched = fetched.union(_dealt(wanted, share))
    pairs = fetched.join(vectors.select(F.col("id").cast("bigint"), "vector"), "id").select(*_KEYS, "id", "vector")

    def compare(batches):
        """Exact cosines of visitors with residents: the links of each, and what they connect."""
        for home, guests in _groups(batches):
            ids = np.asarray(home.column(4))
            _, units = next(unit_vectors(home.column(5)))
            length, dense = units.shape[1], home.column(0)[0].as_py() < 0
            n = visits(length, parts, cosine)
            known = None if dense else best_cells(units, parts, n)
            others = np.asarray(guests.column(4))
            _, visiting = next(unit_vectors(guests.column(5)))
            label, count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for a in range(0, len(others), _SLICE):
                theirs = visiting[a : a + _SLICE]
                linked = (theirs @ units.T >= cosine) & (others[a : a + _SLICE, None] != ids)
                if dense:  # the visitor is met nowhere else
                    count += linked.sum(0)
                else:  # a resident that visits the visitor's home counts the link there
                    homes, which = np.unique(best_cells(theirs, parts, 1)[:, 0], return_inverse=True)
                    for k, cell in enumerate(homes):
                        count += np.where((known == cell).any(1), 0, linked[which == k].sum(0))
                some = np.flatnonzero(linked.any(1))
                if not len(some):
                    continue
                least = np.where(linked[some], label, len(ids)).min(1)
                row, col = np.nonzero(linked[some] & (label != least[:, None]))
                if len(row):
                    label = group_labels(len(ids), label[col], least[row])[label]
                yield pa.RecordBatch.from_pydict({"id": others[a : a + _SLICE][some], "n": linked[some].sum(1), "group": ids[least]})
            some = np.flatnonzero((count > 0) | (label != np.arange(len(ids))))
            yield pa.RecordBatch.from_pydict({"id": ids[some], "n": count[some], "group": ids[label[some]]})

    found = _together(pairs).mapInArrow(compare, "id bigint, n bigint, group bigint")
    if centres:
        inside = grouped.where("not visitor").join(F.broadcast(members), "cell")
        found = found.union(inside.select("id", F.col("size") - 1, "least"))
    found = stored(found.groupBy("id", "group").agg(F.sum("n").alias("n")), "vector-links")
    return found.groupBy("id").agg(F.sum("n").alias("n")), found.select(F.col("id").alias("a"), F.col("group").alias("b"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The rows without their vectors but with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the vectors linked directly; ``component_id`` is the
    smallest id reached over links, the own one included; one vector of each
    component is kept.  New columns replace those of the same name.
    """
    counts, links = link_counts(vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{vector}`").alias("vector")), cosine)
    found = counts.join(connected(links), counts.id == F.col("node"), "left").select(F.col("id").alias("__id"), "n", "root")
    own = F.col(f"`{id}`")
    rows = vectors.select(*(F.col(f"`{c}`") for c in vectors.columns if c not in (vector, "n_links", "component_id", "kept")))
    component = F.coalesce("root", own.cast("bigint"))
    joined = rows.join(found, own == F.col("__id"), "left")
    added = {"n_links": F.coalesce("n", F.lit(0)).cast("bigint"), "component_id": component, "kept": own == component}
    return joined.withColumns(added).drop("__id", "n", "root")
