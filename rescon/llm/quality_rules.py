"""Document quality by weak supervision: rules vote or abstain, a label model weighs the votes.

Every rule looks at a few figures of a document and votes good (1), bad (-1) or
abstains (0).  How far each rule can be trusted is not set by hand: expectation
maximisation over the vote patterns of the whole corpus estimates each rule's
vote probabilities among good and among bad documents, and the posterior
probability of good decides.  A short text or one that mostly repeats itself is
refused whatever the votes say.

The corpus enters the estimate as counts per vote pattern, at most
three to the power of the number of rules, so the model is small at any input size.

Null texts count as empty.  Documents without words get all figures 0 and are
refused.  Repeated rows each get their own, equal result.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rescon.llm.texts import SPACES, covered, with_text_columns, word_ids

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_NO_LETTERS = bytes(c for c in range(0x80) if not chr(c).isalpha())
_DOUBLED = re.compile(rb"[#*$%&|<>!?=~^_+-]{2}(?=\s|$)| [#*$%&|<>=~^_+] ")

SIGNALS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_upper bigint, n_lower bigint, n_exclaims bigint, n_distinct bigint, n_letters bigint, n_doubled bigint"
)


def _repeated_words(ids: np.ndarray) -> int:
    """Words inside 3-word windows that the text holds at least twice."""
    if len(ids) < 4:
        return 0
    n = int(ids.max()) + 1
    pairs = ids[:-1] * n + ids[1:]
    _, pairs = np.unique(pairs[:-1], return_inverse=True)
    _, codes, counts = np.unique(pairs * n + ids[2:], return_inverse=True, return_counts=True)
    return int(covered(np.flatnonzero(counts[codes] > 1), 3, len(ids)).sum())


def _figures(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    ids = word_ids(words)
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (
        len(words), len(text.translate(None, SPACES + _CONTINUATION)), without(SYMBOLS), len(lines) - len(set(lines)),
        _repeated_words(ids), len(lines), without(_UPPER), without(_LOWER), text.count(b"!"),
        int(ids.max()) + 1 if words else 0, len(text.translate(None, _NO_LETTERS + _CONTINUATION)),
        len(_DOUBLED.findall(text)),
    )


def quality_signals(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the figures that the rules look at (``SIGNALS``) to every document."""
    return with_text_columns(docs, SIGNALS, lambda texts: list(zip(*map(_figures, texts))) or [[]] * 12, text, keep_text)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def _share(a: str, b: str) -> Column:
    return F.try_divide(F.col(a), F.col(b))


def _ranged(value: Column, good_to: float, bad_from: float) -> Column:
    return _vote(value, value <= good_to, value >= bad_from)


def rules() -> dict[str, Column]:
    """Each rule's vote.  Between its two bounds, and where a share is undefined, a rule abstains."""
    length = _share("word_chars", "n_words")
    letters = _share("n_letters", "word_chars")
    upper = F.try_divide(F.col("n_upper"), F.col("n_upper") + F.col("n_lower"))
    return {
        "symbols": _ranged(_share("n_symbols", "n_words"), 0.02, 0.2),
        "letters": _vote(letters, letters >= 0.9, letters < 0.8),
        "marks": _ranged(_share("n_doubled", "n_words"), 0.02, 0.2),
        "capitals": _ranged(upper, 0.2, 0.5),
        "exclaims": _ranged(_share("n_exclaims", "n_words"), 0.05, 0.3),
        "repeats": _ranged(_share("n_repeat_words", "n_words"), 0.2, 0.5),
        "lines": _ranged(_share("n_dup_lines", "n_lines"), 0.1, 0.5),
        "word_length": _vote(length, length.between(3, 10), (length < 2.5) | (length > 14)),
        "variety": _vote(length, F.col("n_distinct") >= 30, (F.col("n_words") >= 50) & (F.col("n_distinct") < 15)),
    }


@dataclass(frozen=True)
class LabelModel:
    """``log_odds`` of good before any vote, and what each rule's vote (-1, 0, 1) adds to it."""

    log_odds: float
    weights: dict[str, tuple[float, float, float]]


def estimate(patterns: np.ndarray, counts: np.ndarray, names: list[str], rounds: int = 100) -> LabelModel:
    """Expectation maximisation over vote patterns and how many documents show each.

    Begins by doubting each document with a bad vote.  Vote probabilities are
    smoothed with one vote of each kind, so an unseen vote never decides alone.
    """
    counts = counts.astype(float)
    is_vote = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    posterior = np.where((patterns == -1).any(1), 0.1, 0.9)
    for _ in range(rounds):
        log_votes, prior = [], []
        for weight in (posterior * counts, (1 - posterior) * counts):
            votes = np.einsum("p,prv->rv", weight, is_vote) + 1
            log_votes.append(np.log(votes / votes.sum(1, keepdims=True)))
            prior.append(weight.sum() + 1)
        gain, odds = log_votes[0] - log_votes[1], math.log(prior[0] / prior[1])
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(odds + np.einsum("rv,prv->p", gain, is_vote), -50, 50)))
        if np.abs(posterior - before).max(initial=0) < 1e-9:
            break
    return LabelModel(odds, {n: tuple(map(float, g)) for n, g in zip(names, gain, strict=True)})


def fit_label_model(signals: DataFrame) -> LabelModel:
    """Estimate how far each rule can be trusted from the votes on all documents."""
    votes = rules()
    rows = signals.select(*(v.alias(k) for k, v in votes.items())).groupBy(*votes).count().collect()
    patterns = np.array([r[:-1] for r in rows], int).reshape(len(rows), len(votes))
    return estimate(patterns, np.array([r[-1] for r in rows], int), list(votes))


def judge(signals: DataFrame, model: LabelModel, min_words: int = 50, min_quality: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior probability of good), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words and texts with more
    than half of their words in repeated 3-word windows.
    """
    log_odds = F.lit(model.log_odds)
    for name, vote in rules().items():
        bad, none, good = model.weights[name]
        log_odds = log_odds + F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        signals.withColumn("quality", 1 / (1 + F.exp(-log_odds)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they were."""
    model = fit_label_model(quality_signals(docs.select("text"), keep_text=False))
    # The figures travel in one struct, so a document column may have any figure's name.
    figures = quality_signals(docs.select(F.struct("*").alias("__doc"), "text"), keep_text=False)
    return judge(figures, model).where("kept").select("__doc.*")
