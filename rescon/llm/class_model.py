"""Scoring texts with a class-based n-gram language model.

Frequent words, more of them the larger the corpus, are put into classes by
exchange clustering: each word in turn moves to the class that raises the
likelihood of the corpus' class bigrams most.  The most frequent ones begin among
themselves; then all take part, with their neighbours' classes counted anew in
each round.  Every other word joins the class that the words just before its
occurrences call for.  The probability of a word is that of its class after the
class of the word just before it, times its share of its class.

Counts cover the whole training part of the corpus.  A text is scored where it
lies: a block of texts asks once for each of its different words, so a common
word costs one row a block, not one an occurrence.

Tokens are lower-case (A-Z) words and an end after each text, which also stands
before the first word.  A null text counts as empty and has its end only.
Words that the training part lacks share one probability, that of words met once,
by their spelling: each byte follows the two before it as in those words.

Blocks of texts hold about as many bytes at every size of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rescon.llm.contamination import stored
from rescon.llm.texts import LOWER, utf8

#: Text that one task scores at a time; a longer text is a block of its own.
BLOCK_BYTES = 12 << 20
#: The end of a text; no word is empty.
END = b""


def _tokens(text: bytes) -> list[bytes]:
    return [*text.translate(LOWER).split(), END]


def word_counts(texts: DataFrame, held: int = 500_000) -> DataFrame:
    """How often each token occurs: (word, n).  A task passes its counts on when it holds ``held`` words."""

    def count(batches):
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(_tokens(text))
                if len(counts) > held:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _code_counts(codes: list[np.ndarray]) -> pa.RecordBatch:
    code, n = np.unique(np.concatenate(codes) if codes else np.zeros(0, np.int64), return_counts=True)
    return pa.RecordBatch.from_pydict({"pair": code.astype(np.int64), "n": n})


def word_bigrams(texts: DataFrame, number: dict[bytes, int], held: int = 4_000_000) -> DataFrame:
    """How often each word directly follows each other one: (pair, n).

    ``number`` counts words from 0; all others share the next number.  A pair is
    the first word's number times the count of numbers, plus the second's.
    """
    size = len(number) + 1
    kind = np.int32 if size * size < 1 << 31 else np.int64  # half the memory while the pairs fit

    def count(batches):
        codes, waiting = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                ids = np.array([number[END], *(number.get(w, size - 1) for w in _tokens(text))], kind)
                codes.append(ids[:-1] * size + ids[1:])
                waiting += len(ids)
                if waiting > held:
                    yield _code_counts(codes)
                    codes, waiting = [], 0
        yield _code_counts(codes)

    return texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def neighbour_classes(bigrams: DataFrame, classes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each word stands before and after each class (a row for each word)."""
    size = len(classes)

    def count(batches):
        tables = [pa.Table.from_batches([b]) for b in batches]
        if tables:
            table = pa.concat_tables(tables)
            (first, second), n = np.divmod(table["pair"].to_numpy(), size), table["n"].to_numpy()
            cells = np.concatenate([first * n_classes + classes[second], (size + second) * n_classes + classes[first]])
            sums = np.bincount(cells, np.concatenate([n, n]), 2 * size * n_classes).astype(np.int64)
            met = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"cell": met, "n": sums[met]})

    table = bigrams.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(2 * size * n_classes)
    sums[table["cell"].to_numpy()] = table["n"].to_numpy()
    before, after = sums.reshape(2, size, n_classes)
    return before, after


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _exchange(words: range, neighbours: Callable, classes: np.ndarray, pairs: np.ndarray, n_open: int) -> int:
    """Move each word to the best of the first ``n_open`` classes; returns how many moved.

    ``neighbours`` gives a word's counts before each class, after each class and before itself.
    """
    after, before = pairs.sum(1), pairs.sum(0)
    moved = 0
    for w in words:
        to, of, own = neighbours(w)
        old = classes[w]
        to[old] -= own
        of[old] -= own

        def shift(k: int, sign: int) -> None:
            pairs[k] += sign * to
            pairs[:, k] += sign * of
            pairs[k, k] += sign * own
            after[k] += sign * (to.sum() + own)
            before[k] += sign * (of.sum() + own)
            after[:] += sign * of
            before[:] += sign * to

        shift(old, -1)
        logs = _xlogx(pairs)
        gain = (_xlogx(pairs + to) - logs).sum(1) + (_xlogx(pairs + of[:, None]) - logs).sum(0)
        own_cell = np.diag(pairs)
        gain += _xlogx(own_cell + to + of + own) + _xlogx(own_cell) - _xlogx(own_cell + to) - _xlogx(own_cell + of)
        out, into = to.sum() + own, of.sum() + own
        gain -= _xlogx(after + out) - _xlogx(after) + _xlogx(before + into) - _xlogx(before)
        new = int(np.argmax(gain[:n_open]))
        shift(new, 1)
        classes[w] = new
        moved += new != old
    return moved


def exchange_classes(bigrams: np.ndarray, n_classes: int, rounds: int = 20) -> np.ndarray:
    """The class of each word by exchange clustering of their bigram counts.

    Begins with the words dealt to the classes in turn.
    """
    n = len(bigrams)
    classes = np.arange(n) % n_classes
    member = np.eye(n_classes)[classes]
    pairs = member.T @ bigrams @ member

    def neighbours(w: int):
        return np.bincount(classes, bigrams[w], n_classes), np.bincount(classes, bigrams[:, w], n_classes), bigrams[w, w]

    for _ in range(rounds):
        if not _exchange(range(n), neighbours, classes, pairs, n_classes):
            break
    return classes


def corpus_classes(bigrams: DataFrame, size: int, n_first: int, n_classes: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The classes of ``size`` words, the last of which stands for all others and has a class of its own.

    The ``n_first`` first words are clustered among themselves, then all in
    rounds, as long as the likelihood rises.  Also returns how often each class
    follows each other one (rows: the first).
    """
    first, second = F.expr(f"pair div {size}"), F.col("pair") % size
    among = bigrams.where((first < n_first) & (second < n_first)).toArrow()
    counts = np.zeros((n_first, n_first))
    counts[np.divmod(among["pair"].to_numpy(), size)] = among["n"].to_numpy()
    classes = np.full(size, n_classes)
    classes[:n_first] = exchange_classes(counts, n_classes)
    doubled = bigrams.where(first == second).toArrow()
    own = np.zeros(size)
    own[doubled["pair"].to_numpy() // size] = doubled["n"].to_numpy()

    best = None
    for k in range(rounds + 1):
        before, after = neighbour_classes(bigrams, classes, n_classes + 1)
        pairs = np.zeros((n_classes + 1, n_classes + 1))
        np.add.at(pairs, classes, before)
        value = _xlogx(pairs).sum() - _xlogx(pairs.sum(0)).sum() - _xlogx(pairs.sum(1)).sum()
        if k > 1 and value <= best[0]:
            break
        best = value, classes.copy(), pairs.copy()
        if k == rounds or not _exchange(range(size - 1), lambda w: (before[w], after[w], own[w]), classes, pairs, n_classes):
            break
    return best[1], best[2]


def rare_word_counts(texts: DataFrame, class_of: dict[bytes, int], n_classes: int, held: int = 300_000) -> DataFrame:
    """How often each word outside ``class_of`` directly follows each class: (word, context, n).

    The context ``n_classes`` stands for the words outside ``class_of``.
    """
    as_byte = [bytes([k]) for k in range(n_classes + 1)]

    def count(batches):
        counts: Counter[bytes] = Counter()  # a word and, as one more byte, its context

        def counted():
            words = pc.binary_slice(pa.array(counts, pa.binary()), 0, -1)
            contexts = np.fromiter((met[-1] for met in counts), np.int64, len(counts))
            columns = [words, pa.array(contexts), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "context", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                tokens = _tokens(text)
                classes = [class_of[END], *(class_of.get(w, n_classes) for w in tokens)]
                counts.update(w + as_byte[before] for w, before, own in zip(tokens, classes, classes[1:]) if own == n_classes)
                if len(counts) > held:
                    yield counted()
                    counts.clear()
        yield counted()

    return texts.mapInArrow(count, "word binary, context bigint, n bigint").groupBy("word", "context").agg(F.sum("n").alias("n"))


def classed_words(counts: DataFrame, follows: np.ndarray) -> DataFrame:
    """Each word's count and the class that is likeliest after the contexts it was met in: (word, n, class)."""
    likely = np.log((follows + 0.5) / (follows + 0.5).sum(1, keepdims=True))

    def classify(batches):
        for batch in batches:
            lists = batch.column(1)
            flat, bounds = lists.flatten(), lists.offsets.to_numpy()
            n = flat.field("n").to_numpy()
            starts = bounds[:-1] - bounds[0]
            best = np.add.reduceat(likely[flat.field("context").to_numpy()] * n[:, None], starts, axis=0).argmax(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.add.reduceat(n, starts)), pa.array(best)], ["word", "n", "class"])

    listed = counts.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("met"))
    return listed.mapInArrow(classify, "word binary, n bigint, class bigint")


def class_moves(paths: DataFrame, n_classes: int) -> np.ndarray:
    """How often each class follows each other one in ``path`` (the classes of a text's tokens, a byte each)."""
    size = n_classes + 1

    def count(batches):
        sums = np.zeros(size * size, np.int64)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                at = np.frombuffer(path, np.uint8).astype(np.int64)
                sums += np.bincount(at[:-1] * size + at[1:], minlength=size * size)
        met = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": met, "n": sums[met]})

    sums = np.zeros(size * size)
    for r in paths.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        sums[r["cell"]] = r["n"]
    return sums.reshape(size, size)


def _steps(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every step from byte to byte in the words' spelling, and the word it is in.

    Number 256 stands at both ends.  A step also holds the last five bits of the byte before both.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    spelled = np.full(lengths.sum() + len(words) + 1, 256)
    spelled[np.arange(lengths.sum()) + np.repeat(np.arange(len(words)), lengths) + 1] = np.frombuffer(b"".join(words), np.uint8)
    earlier = np.where(spelled[:-1] == 256, 256, np.roll(spelled, 1)[:-1]) % 32
    return (earlier * 257 + spelled[:-1]) * 257 + spelled[1:], np.repeat(np.arange(len(words)), lengths + 1)


def spelling(words: DataFrame) -> np.ndarray:
    """The log10 probability of each step from byte to byte, from a column of different words."""
    size = 32 * 257 * 257

    def count(batches):
        for batch in batches:
            step, n = np.unique(_steps(batch.column(0).to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"step": step, "n": n})

    met = words.mapInArrow(count, "step bigint, n bigint").groupBy("step").agg(F.sum("n").alias("n")).toArrow()  # at most ``size`` rows
    sums = np.zeros(size)
    sums[met["step"].to_numpy()] = met["n"].to_numpy()
    table = sums.reshape(32, 257, 257)
    pairs = table.sum(0) + 0.1
    pairs /= pairs.sum(1, keepdims=True)
    return np.log10((table + 2 * pairs) / (table.sum(2, keepdims=True) + 2)).ravel()


def score_texts(docs: DataFrame, train: str = "train", n_frequent: int = 1000, n_classes: int | None = None) -> DataFrame:
    """Score all texts with a model of those whose ``train`` column is true.

    Clusters as many words as the square root of the number of training tokens,
    ``n_frequent`` at least, into as many classes as the square root of that
    number (255 at most) unless told otherwise.

    Returns the other columns, less those that a new one replaces, with ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (log10 probability by single
    words) and ``score`` (by the class model).
    """
    texts = docs.where(train).select(utf8().alias("text"))
    counts = stored(word_counts(texts), "word-counts")
    sums = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once")).first()
    total, different = sums["n"] or 0, sums["words"]
    unseen = (sums["once"] + 1) / (total + 2)
    is_end = F.col("word") == F.lit(bytearray())
    top = counts.where(~is_end).orderBy(F.desc("n"), "word").limit(max(n_frequent, math.isqrt(total))).collect()
    top = [(END, sum(r["n"] for r in counts.where(is_end).collect())), *((bytes(r["word"]), r["n"]) for r in top)]
    number = {w: k for k, (w, _) in enumerate(top)}
    n_classes = n_classes or min(255, math.isqrt(len(top)))
    spelled = spelling(counts.where("n = 1").select("word"))
    bigrams = stored(word_bigrams(texts, number), "bigrams")
    classes, follows = corpus_classes(bigrams, len(top) + 1, min(len(top), n_frequent + 1), n_classes)
    class_of = dict(zip(number, classes.tolist()))

    rare = classed_words(rare_word_counts(texts, class_of, n_classes), follows[:, :n_classes])
    frequent = docs.sparkSession.createDataFrame([(bytearray(w), n, class_of[w]) for w, n in top], rare.schema)
    words = stored(frequent.where("n > 0").union(rare), "classed-words")
    class_size = np.ones(n_classes + 1)
    for r in words.groupBy("class").agg(F.sum("n").alias("n")).collect():
        class_size[r["class"]] = r["n"]
    base_total = np.log10(total + 0.1 * (different + 1))

    added = StructType().add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add("base_score", "double")
    others = [c for c in docs.columns if c not in ("text", train, "score", *added.names)]
    n_blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("text", *(F.col(f"`{c}`") for c in others[:1])), F.lit(n_blocks)).alias("block")
    row = F.struct(*(F.col(f"`{c}`") for c in others)).alias("row")
    blocks = docs.select(block, row, F.col(train).alias("train"), utf8().alias("text")).repartition(n_blocks, "block")

    def ask(table: pa.Table) -> pa.Table:
        words = set()
        for text in table["text"].to_pylist():
            words.update(_tokens(text))
        return pa.table({"block": np.full(len(words), table["block"][0].as_py()), "word": pa.array(list(words), pa.binary())})

    def look_up(table: pa.Table, known: pa.Table) -> pa.Table:
        number = {w: k for k, w in enumerate(known["word"].to_pylist())}
        n = np.append(known["n"].to_numpy(), 0)  # the last place is for unknown words
        own = np.append(known["class"].to_numpy(), n_classes)
        base = np.log10(n + 0.1) - base_total
        share = np.where(n > 0, np.log10(np.maximum(n, 1) / class_size[own]) + np.log10(1 - unseen), np.log10(unseen))
        new: dict[bytes, int] = {}  # unknown words, numbered as they are met
        rows, unknown = [], []
        for text in table["text"].to_pylist():
            tokens = _tokens(text)
            at = np.array([number.get(w, -1) for w in tokens])
            unknown.append([new.setdefault(tokens[k], len(new)) for k in np.flatnonzero(at < 0)])
            path = np.append(class_of[END], own[at]).astype(np.uint8).tobytes()
            rows.append((len(at), int((at >= 0).sum()), total, float(base[at].sum()), float(share[at].sum()), path))
        step, word = _steps(list(new))
        costs = np.bincount(word, spelled[step], len(new)).tolist()
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "shares", "path"]
        columns = {k: list(v) for k, v in zip(names, zip(*rows))}
        columns["shares"] = [value + sum(costs[k] for k in met) for value, met in zip(columns["shares"], unknown)]
        return pa.table({"row": table["row"], "train": table["train"], **columns})

    asked = blocks.groupBy("block").applyInArrow(ask, "block bigint, word binary").join(words, "word")
    schema = StructType([blocks.schema["row"], blocks.schema["train"], *added.fields]).add("shares", "double").add("path", "binary")
    found = stored(blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(look_up, schema), "class-paths")

    follows = class_moves(found.where("train").select("path"), n_classes)[:, :n_classes]
    follows[n_classes] = follows.sum(0)  # after an unknown word
    smooth = np.where(follows.sum(0) > 0, follows + 0.5, 0)
    moves = np.zeros((n_classes + 1, n_classes + 1))  # an unknown word has no class to move to
    moves[:, :n_classes] = np.log10(np.maximum(smooth / np.maximum(smooth.sum(1, keepdims=True), 0.5), 1e-300))

    def score(batches):
        for batch in batches:
            paths = (np.frombuffer(p, np.uint8) for p in batch.column("path").to_pylist())
            along = np.array([moves[p[:-1], p[1:]].sum() for p in paths])
            scores = pa.array(batch.column("shares").to_numpy() + along, pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], scores], names=scored.names)

    scored = found.drop("train", "shares", "path").withColumn("score", F.lit(0.0)).schema
    return found.drop("train").mapInArrow(score, scored).select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
