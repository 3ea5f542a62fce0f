"""The stages from raw documents to packed sequences, each against what brute force leaves of its input."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

import corpus_pipeline
from rescon.llm import quality_rules, simhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts(n=60, length=150):
    """Sentences of random syllables."""
    random = np.random.default_rng(5)
    syllables = [a + b for a in "bdfklmnprst" for b in "aeiou"]
    word = lambda: "".join(random.choice(syllables, 3))
    return [[word() for _ in range(length)] for _ in range(n)]


def test_fingerprint_bits_are_those_of_most_shingles():
    texts = [" ".join(t[: k * 9]) for k, t in enumerate(made_up_texts(40, 400))]
    for text in (*texts, "", " \n", "One", "One  TWO", "a b c d " * 400, "É é x y\x1cz Z"):
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % (1 << 64) == want


def test_quality_figures_are_those_of_plain_counting(spark):
    texts = ["a b c a b c a", "x y\nx y\n\n \n\nx y ", "é# ü$ %&|<>\n é# ü$ %&|<>", "one", "", None, " \t\n", "b a b a b a b\r\nb a", "l\nl\nm\nm\nm\x0b\n"]
    rows = quality_rules.quality_signals(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = r.text or ""
        words = [w for w in SPACE.split(text) if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if SPACE.sub("", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_each_stage_takes_out_what_it_should(spark, scratch):
    texts = made_up_texts()
    item = texts[7][20:45]
    texts[20][30:90] = texts[3][10:70]  # a passage of an earlier document
    texts += [[w + "###" for w in t] for t in texts[:6]]  # junk: 60 to 65
    texts += [[w.upper() if k % 40 == 0 else w for k, w in enumerate(texts[1])]]  # 66, a copy but for capitals
    rows = [(k, " ".join(t), "en", "web", 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
        kept[name] = {r.doc_id: r.text.split() for r in left.collect()}
    assert set(kept["quality_rules"]) == {*range(60), 66}
    assert set(kept["near_duplicates"]) == set(range(60))
    cut = {k: texts[k] if k != 20 else texts[k][:30] + texts[k][90:] for k in range(60)}
    assert kept["repeated_passages"] == cut
    assert kept["benchmark_passages"] == {k: t for k, t in cut.items() if k != 7}

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(kept["benchmark_passages"])
