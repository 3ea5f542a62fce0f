"""A supervised text classifier on subword embeddings, trained with numpy.

A document is the average of learned vectors: one for each word, itself the
average over the word and its character n-grams, and one for each pair of
neighbouring words.  All of them lie in one hashed table.  A softmax over two
outputs gives the score.  Pairs are hashed by difference, so any word that
follows itself falls in the same place.

The model learns from a bounded sample of labelled documents.  As the output is
linear in the average, scoring needs one number for each row of the table.

A null or empty text scores what the output's bias gives.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.llm.texts import utf8, with_text_columns

_SPREAD = np.uint32(0x9E3779B1)
#: Table rows are numbered by this many bits of a hash.
BITS = 18


def _row(codes: np.ndarray) -> np.ndarray:
    """Table rows of 32-bit codes: the upper bits of a product."""
    return codes * _SPREAD >> np.uint32(32 - BITS)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Table rows and their weights, which add up to one for words and one for pairs; rows may recur.

    A word counts by itself and by its character 3- and 4-grams, blanks around it
    included: twice as many rows as it has bytes, all of equal weight.
    """
    words = text.split()
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.float32)
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b" " + b" ".join(words) + b"   ", np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16)
    threes, fours = _row(grams), _row(grams | data[3:] << np.uint32(24))
    # No 3-gram of a word begins at its last byte, which leaves that place to the word itself.
    last = np.cumsum(lengths + 1) - 1
    threes[last] = _row(hashes)
    weights = np.repeat((0.5 / len(words) / lengths).astype(np.float32), lengths + 1)
    inner = weights.copy()
    inner[last] = inner[last - 1] = 0
    pairs = _row(hashes[1:] - hashes[:-1])
    even = np.full(len(pairs), 1 / max(1, len(pairs)), np.float32)
    return np.concatenate([threes, fours, pairs]), np.concatenate([weights, inner, even])


@dataclass(frozen=True)
class TextModel:
    """What each table row adds to the log odds of label 1, and the odds of a text without words."""

    gain: np.ndarray
    bias: float


def train(texts: list[bytes], labels: list[int], size: int = 16, epochs: int = 10, rate: float = 0.5) -> TextModel:
    """Stochastic gradient descent over the documents, with a rate that falls to zero."""
    random = np.random.default_rng(7)
    table = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    known = []
    for text in texts:
        rows, weights = features(text)
        rows, which = np.unique(rows[weights > 0], return_inverse=True)
        known.append((rows.astype(np.int64), np.bincount(which, weights[weights > 0]).astype(np.float32)))
    longest = max((len(rows) for rows, _ in known), default=0)
    vectors_of, change_of = np.empty((2, longest, size), np.float32)
    whole_rows = table.view(f"V{4 * size}")[:, 0]
    steps, step = epochs * len(known), 0
    for _ in range(epochs):
        for k in random.permutation(len(known)):
            rows, weights = known[k]
            now = np.float32(rate * (1 - step / steps))
            vectors, change = vectors_of[: len(rows)], change_of[: len(rows)]
            np.take(table, rows, 0, out=vectors, mode="clip")
            hidden = weights @ vectors
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = output @ error * (now * np.float32(len(rows) ** 0.5))
            output -= now * np.outer(hidden, error)
            bias -= now * error
            np.multiply(weights[:, None], back, out=change)
            vectors -= change
            whole_rows[rows] = vectors.view(whole_rows.dtype)[:, 0]
            step += 1
    return TextModel(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def text_score(text: bytes, model: TextModel) -> float:
    """The probability of label 1."""
    rows, weights = features(text)
    log_odds = model.bias + float(model.gain[rows] @ weights)
    return float(1 / (1 + np.exp(-np.clip(log_odds, -50, 50))))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 6000) -> TextModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and the 0/1 ``label``; rows without a label are passed over.
    The bound also holds where ids repeat.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("__label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "__label").limit(max_rows)
    rows = docs.select("doc_id", utf8().alias("text")).join(F.broadcast(chosen), "doc_id")
    table = rows.orderBy(F.xxhash64("doc_id"), "__label", "text").limit(max_rows).select("text", "__label").toArrow()
    return train(table["text"].to_pylist(), table["__label"].to_pylist())


def score(docs: DataFrame, model: TextModel, keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability of label 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, "score double", lambda texts: [[text_score(t, sent.value) for t in texts]], keep_text=keep_text)
