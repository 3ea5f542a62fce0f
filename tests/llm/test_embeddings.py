"""Near-duplicate vectors against all pairwise cosines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rescon.llm import embeddings
from rescon.llm.simhash import group_labels

SCHEMA = "vec_id bigint, embedding array<double>, n_links string, label int"


def brute_force(vectors: dict[int, list[float]], cosine: float = 0.9) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    units = np.array([vectors[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= cosine
    groups = group_labels(len(ids), *np.nonzero(linked))
    return {i: (int(linked[k].sum()) - 1, ids[groups[k]]) for k, i in enumerate(ids)}


def near(random: np.random.Generator, vector: np.ndarray, cosine: float) -> np.ndarray:
    """A vector at exactly this cosine from a unit vector."""
    other = random.normal(size=len(vector))
    other -= (other @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: strangers, chains of neighbours, copies at other lengths and a crowd around one direction."""
    random = np.random.default_rng(5)
    made = [v / np.linalg.norm(v) for v in random.normal(size=(300, 24))]
    for k in range(60):
        made.append(near(random, made[-1], 0.93))
    made += [near(random, made[k], c) for k in range(40) for c in (0.899, 0.905, 0.97)]
    made += [3 * made[0], 0.001 * made[0], made[0]]
    made += [near(random, made[7], 1 - 0.02 * random.random()) for _ in range(600)]
    made += [near(random, made[7], 0.92) for _ in range(30)]
    return {1000 - k: v.tolist() for k, v in enumerate(made)}


def test_links_are_those_of_all_pairs(spark, vectors):
    rows = [(i, v, "old", 1) for i, v in vectors.items()]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_force(vectors)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) and r.label == 1 for i, r in got.items())


def test_crowded_cells_are_split_without_loss(spark, vectors, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK", 50)
    rows = [(i, v, "old", 1) for i, v in vectors.items()]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(vectors)


def test_unusable_vectors_have_no_links(spark):
    odd = [None, [], [0.0] * 3, [1.0, None, 0.0], [1.0, math.nan, 0.0], [math.inf, 0.0, 0.0], [1.0, 0.0], [1.0]]
    rows = [(k, v, None, None) for k, v in enumerate(odd)] + [(None, [1.0, 0.0, 0.0], None, None)]
    rows += [(20, [1e300, 0.0, 0.0], None, None), (21, [1e-300, 0.0, 0.0], None, None), (21, [0.0, 1.0, 0.0], None, None)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.vec_id for r in got if r.n_links} == {20, 21}
    assert {r.component_id for r in got if r.vec_id in (20, 21)} == {20}
    assert all(r.component_id == r.vec_id for r in got if r.vec_id is not None and r.vec_id < 20)


def test_empty_tables(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_estimates_are_unbiased_and_within_their_bound():
    random = np.random.default_rng(9)
    a = random.normal(size=(500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = np.array([near(random, v, 0.9) for v in a])
    codes, factors = embeddings.encode(a)
    errors = np.diag(embeddings.estimates(codes, factors, b)) - 0.9
    assert abs(errors.mean()) < 0.01
    assert (0.9 + errors >= embeddings.least_estimates(factors, 8 * codes.shape[1], 0.9)).all()


def test_pairs_at_the_threshold_meet_as_often_as_promised():
    random = np.random.default_rng(11)
    a = random.normal(size=(3000, 48))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = np.array([near(random, v, 0.9) for v in a])
    for parts in (1, 2):
        n = embeddings.visits(48, parts, 0.9)
        cells_a, cells_b = embeddings.best_cells(a, parts, n), embeddings.best_cells(b, parts, n)
        met = (cells_a == cells_b[:, :1]).any(1) | (cells_b == cells_a[:, :1]).any(1)
        assert met.mean() > embeddings.RECALL - 0.005
