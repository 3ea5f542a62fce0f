"""Importance resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from rescon.llm import resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 1000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_checksums_of_slices():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    starts = np.array([0, 5, 5, 100, 4000, 17])
    lengths = np.array([3, 3, 0, 400, 1000, 256])
    want = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert resampling.crc32_slices(data, starts, lengths).tolist() == want


def test_weights_scores_and_ranks(spark, docs):
    target = spark.createDataFrame([("Word50 word51, word52!",), (None,), ("word50 word51",)], "text string")
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    found = {i: features(t) for i, t in texts}
    ours, theirs = Counter(), Counter()
    for _, f in found.values():
        ours.update(f)
    for row in target.collect():
        theirs.update(features(row.text)[1])
    s, t = ours.total() + 1000, theirs.total() + 1000
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in range(1000)]
    want = {}
    for i, (n, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        uniform = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want[i] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    order = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for place, i in enumerate(order[: 50 * len(order) // 100]):
        want[i][4] = place + 1
    drawn = resampling.importance_draw(docs, target, percent=50, buckets=1000)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r.rank] for r in drawn.collect()} == want
    assert "text" not in drawn.columns and drawn.columns.count("n_words") == 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert resampling.importance_draw(none, docs).collect() == []
    assert {r.weight for r in resampling.importance_draw(docs.where("text is null"), none).collect()} == {0}
