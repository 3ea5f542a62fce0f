"""The text operators against brute force, on documents made up for the tests."""

from __future__ import annotations

import math
import re
import time
import tracemalloc
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rescon.llm import class_model, contamination, html_text, packing, quality_classifier, quality_rules
from rescon.llm import separators, simhash, substrings, url_filters
from rescon.llm.tokens import tokenizer_file


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_passages_of_earlier_documents_go(spark, docs):
    first, want = {}, {}
    for d, text in sorted(texts_of(docs).items()):
        words = text.split()
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), d) < d:
                gone[i : i + 13] = [True] * 13
        want[d] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = substrings.remove_repeats(docs, sketch_bits=16)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want
    assert {r.source for r in got.collect()} == {"kept"}


def test_long_words_are_told_apart(spark):
    """Words made up of two letters in a pattern on which polynomial hashes collide, and its complement."""
    pattern = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    words = [f"w{k}" for k in range(12)]
    texts = [" ".join([w, *words]) for w in (pattern, pattern.translate(str.maketrans("ab", "ba")), pattern)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs, sketch_bits=3).collect()} == {0: 0, 1: 0, 2: 13}


def test_small_blocks_change_nothing(docs, monkeypatch):
    rows = lambda: sorted((r.doc_id, r.n_removed, r.text) for r in substrings.remove_repeats(docs, sketch_bits=16).collect())
    whole = rows()
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 2000)
    assert rows() == whole


def test_a_full_sketch_changes_nothing(docs):
    rows = lambda bits: sorted((r.doc_id, r.n_removed) for r in substrings.remove_repeats(docs, sketch_bits=bits).collect())
    assert rows(6) == rows(20)


def test_near_duplicates_are_the_components_of_near_fingerprints(docs):
    got = simhash.near_duplicates(docs).collect()
    prints = np.array([r.fingerprint for r in got])
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 2
    groups = simhash.group_labels(len(got), *np.nonzero(near))
    for group in set(groups):
        members = [r for r, g in zip(got, groups) if g == group]
        assert {r.component_id for r in members} == {min(r.doc_id for r in members)}
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == {r.component_id for r in got}


def test_crowded_buckets_lose_no_link(spark):
    random = np.random.default_rng(3)
    prints = {0, -1, 7}
    while len(prints) < 300:
        flips = random.integers(0, 63, random.integers(1, 6))
        prints.add(int(np.bitwise_xor.reduce(1 << flips)) ^ 0x123456789ABCDEF)
    ordered = np.array(sorted(prints))
    near = np.bitwise_count((ordered[:, None] ^ ordered[None, :]).view(np.uint64)) <= 2
    want = simhash.group_labels(len(ordered), *np.nonzero(near))
    links = simhash.near_links(spark.createDataFrame([(x,) for x in prints], "fingerprint bigint"), bucket=40)
    roots = {r.node: r.root for r in simhash.connected(links).collect()}
    assert len({roots.get(x, x) for x in ordered.tolist()}) == len(set(want.tolist()))


def test_benchmark_passages(spark, docs):
    items = [(1, texts_of(docs)[4]), (2, "ONE"), (3, None), (4, " ".join(f"word{k}" for k in range(300, 320))), (5, "!?")]
    word = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for i in range(max(0, len(words) - 12) if len(words) > 12 else bool(words)):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(str(item))
    want = {}
    for d, text in texts_of(docs).items():
        words, found = word.findall(text.lower()), set()
        hit = [False] * len(words)
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if of := windows.get(tuple(words[i : i + size])):
                    hit[i : i + size], found = [True] * size, found | of
        want[d] = (len(words), sum(hit), sorted(found), sum(hit) > 0 and 20 * sum(hit) >= len(words))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = contamination.contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == want
    kept = contamination.keep_clean(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {d for d, w in want.items() if not w[3]} and kept.columns == docs.columns


def test_packing_places_every_token_once(docs):
    rows = packing.packed_documents(docs.select("doc_id", "text"), tokenizer_file(), size=64).collect()
    placed = {}
    for r in rows:
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in placed.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert {r.doc_id for r in rows} == set(range(16))
    assert all(r.length == 64 for r in rows if r.piece)


def test_word_by_word_ids_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    from rescon.llm.tokens import WordEncoder

    whole = Tokenizer.from_file(tokenizer_file().replace(".tiktoken", ".json"))
    with open(tokenizer_file(), "rb") as ranks:
        encode = WordEncoder(ranks.read(), remember=5)
    for text in ("a  b\n c\t d \n\n e'll  don't\xa0x \xa0y  ", "  é 12ab!!  \r\n x\x1c \x1c y \x85 z   a  ", "", " ", "   "):
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_ids_are_those_of_the_whole_vocabulary(spark):
    """Texts made up for the test hold the name of the end-of-text token."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file().replace(".tiktoken", ".json"))
    texts = ["see <|endoftext|> here", "<|endoftext|><|endoftext|>\n é", "a  <|endoftext|", "plain text"]
    rows = packing.packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), tokenizer_file()).collect()
    want = {k: np.array([*whole.encode(t, add_special_tokens=False).ids, 0], "<u4") for k, t in enumerate(texts)}
    assert {r.doc_id: (r.length, r.ids_crc32) for r in rows} == {k: (len(x), zlib.crc32(x.tobytes())) for k, x in want.items()}


def test_quality_rules(spark, docs):
    """Made-up prose and junk: the junk shows in the votes only, without any label."""
    syllables = ["ra", "ne", "to", "li", "su"]
    word = lambda k: syllables[k % 5] + syllables[k // 5 % 5] + syllables[k // 25 % 5]
    prose = [" ".join(word(k * j + j) for j in range(1, 90)) + "." for k in range(1, 41)]
    junk = [t.replace(" ", "### ") for t in prose[:6]]
    table = spark.createDataFrame(list(enumerate(prose + junk + ["### $$$ " * 80, "é ü ß " * 30])), "doc_id bigint, text string")
    signals = quality_rules.quality_signals(table, keep_text=False)
    rows = {r.doc_id: r for r in quality_rules.judge(signals, quality_rules.fit_label_model(signals)).collect()}
    assert (rows[46].n_words, rows[46].n_symbols, rows[46].n_repeat_words) == (160, 480, 160) and rows[47].word_chars == 90
    assert not any(rows[k].kept for k in range(40, 48))
    assert all(rows[k].quality > 0.5 for k in range(40))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_class_model_scores(docs):
    rows = class_model.score_texts(docs.withColumn("train", F.col("doc_id") % 5 != 1), n_frequent=50, n_classes=4).collect()
    tokens = {d: [*t.lower().split(), ""] for d, t in texts_of(docs).items()}
    seen = [w for d, words in tokens.items() if d % 5 != 1 for w in words]
    counts = {w: seen.count(w) for w in set(seen)}
    for r in rows:
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (len(seen) + 0.1 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]), len(seen))
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_class_model_probabilities_add_up(spark):
    """With one class, the words of a made-up training text and all unknown ones share the whole probability."""
    words = ["one", "two", "two", "three"]
    texts = [(" ".join(words), True), *((w, False) for w in sorted(set(words))), ("", False), ("xqz", False), ("twe", False)]
    schema = StructType().add("text", "string").add("train", "boolean").add("n_tokens", "string").add("id", "string", False)
    rows = class_model.score_texts(spark.createDataFrame([(*t, "old", t[0]) for t in texts], schema), n_frequent=4, n_classes=1).collect()
    score = {r.id: r.score for r in rows}
    after_end = {w: 10 ** (score[w] - score[""]) for w in score}
    known = sum(after_end[w] for w in set(words)) + 10 ** score[""]
    steps, word = class_model._steps([b"xqz", b"twe"])
    costs = class_model.spelling(spark.createDataFrame([(bytearray(b"one"),), (bytearray(b"three"),), (bytearray(),)], "word binary"))
    assert (10 ** costs.reshape(-1, 257)).sum(1) == pytest.approx(1)
    for w, cost in zip(("xqz", "twe"), np.bincount(word, costs[steps])):
        assert known + after_end[w] / 10**cost == pytest.approx(1)
    assert after_end["xqz"] < after_end["twe"] < 0.01 * after_end["one"]
    assert {r.n_tokens for r in rows} == {1, 2, 5}


def test_class_model_context_is_the_word_just_before(spark):
    """Texts made up for the test: what follows "r" is as likely whatever stands before it."""
    texts = [("a w a w a w r w", True), ("b v b v b v r", True)] * 5 + [(t, False) for t in ("a r w", "a r", "b r w", "b r")]
    rows = class_model.score_texts(spark.createDataFrame(texts, "text string, train boolean").withColumn("id", F.col("text")), n_frequent=4, n_classes=3)
    score = {r.id: r.score for r in rows.collect()}
    assert score["a r w"] - score["a r"] == pytest.approx(score["b r w"] - score["b r"])


def test_class_model_counts_in_little_memory(spark):
    """Counting word pairs in a task takes few bytes a token of the made-up texts."""
    number = {b"": 0, **{b"w%d" % k: k + 1 for k in range(999)}}
    texts = pa.RecordBatch.from_pydict({"text": [b" ".join(b"w%d" % (k * j % 999) for j in range(1, 200)) for k in range(2000)]})
    table = Mock()
    class_model.word_bigrams(table, number)
    count = table.mapInArrow.call_args.args[0]
    tracemalloc.start()
    try:
        (counts,) = count([texts])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(counts["n"].to_pylist()) == 2000 * 200
    assert peak < 30 * 2000 * 200


def test_classifier_learns_from_subwords():
    good, bad = [f"fine text number {k} with plain words".encode() for k in range(60)], [f"bu{k}y!! no{k}w!! chea{k}p!!".encode() for k in range(60)]
    model = quality_classifier.train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    score = lambda text: quality_classifier.text_score(text, model)
    assert min(map(score, good[40:])) > 0.5 > max(map(score, bad[40:]))
    assert 0 <= score(b"") <= 1


def test_classifier_features():
    """Weights add up to one for words and one for pairs, and white space makes no difference."""
    for text, total in ((b"", 0), (b" \n", 0), (b"a", 1), (b"a b", 2), ("é üß long-word".encode(), 2), (b"x" * 20000, 1)):
        rows, weights = quality_classifier.features(text)
        assert len(rows) == len(weights) and weights.sum() == pytest.approx(total, abs=1e-3)
        assert rows.tolist() == quality_classifier.features(b"\t" + text.replace(b" ", b" \n ") + b" ")[0].tolist()


def test_classifier_scores_every_row(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).union(spark.createDataFrame([(3, None)], "doc_id bigint, quality bigint"))
    model = quality_classifier.fit(docs, labels, max_rows=10)
    rows = quality_classifier.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_classifier.score(docs, quality_classifier.fit(docs, labels.where("false"))).count() == docs.count()


def test_token_files_are_counted_across_blocks(spark, scratch):
    ids = np.array([5, 9, 7, 7, 9, 9, 1, 2, 3, 4, 5, 6, 9, 8], "<u2")
    ids.tofile(f"{scratch}/a.bin")
    open(f"{scratch}/empty.bin", "wb").close()
    for block in (1, 3, 100):
        rows = separators.token_counts(spark, scratch, 9, block_ids=block).collect()
        assert sorted((r.document, r.start, r.n_tokens) for r in rows) == [(0, 0, 1), (1, 2, 2), (2, 5, 0), (3, 6, 6), (4, 13, 1)]


def test_url_rules(spark):
    rules = [url_filters.site_rule("net/", "block"), url_filters.site_rule("example.net/en", "allow"), url_filters.word_rule("casino")]
    urls = {
        "http://A.example.NET/english?x": ("a.example.net", "/english", "example.net/en", "allow"),
        "https://example.net/": ("example.net", "/", "net/", "block"), "http://planet/": ("planet", "/", None, "allow"),
        "ftp://casino.example.org#f": ("casino.example.org", "", None, "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    got = url_filters.judge_urls(pages, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls


def test_indexed_rules_decide_as_all_rules_would(spark):
    """Every rule is run on every made-up URL for comparison."""
    hosts = ["net", "example.net", "a.example.net", "example.com", "myexample.com", "casino.org", "fr.org", "best-poker.net"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/de/poker", "/DE/", "/fr/jackpot.html", "/casinos"]
    rules = [url_filters.site_rule(s, a) for s, a in (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("org", "block"))]
    rules += [url_filters.word_rule(w) for w in url_filters.BLOCKED_WORDS]
    pages = spark.createDataFrame([(f"http://{h}{p}", "kept", p) for h in hosts for p in paths], "url string, best string, token string")
    for row in url_filters.judge_urls(pages, rules).collect():
        fits = [r for r in rules if re.search(r.pattern, row.host + row.path)]
        best = max(fits, key=lambda r: (r.kind, len(r.name) * r.kind, r.action == "allow" and r.kind == 1, r.name), default=None)
        assert (row.matched, row.verdict, row.best) == (best and best.name, best.action if best else "allow", "kept")


def test_main_text():
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="story"><h2>Title &eacute;</h2>
    <p>First one, with   commas, and <b>text</b> that goes on for some time.<p>Second one.<ul><li>item<li>item <i>two</i></ul></div>
    <div class="comments"><p>I disagree, strongly, with all of this.</p></div><script>var a = "<p>no</p>"</script><footer>end"""
    want = "Title é\nFirst one, with commas, and text that goes on for some time.\nSecond one.\nitem\nitem two"
    assert html_text.main_text(page) == want
    assert html_text.main_text("") == "" and html_text.main_text("plain &amp; simple") == "plain & simple"


def test_text_after_an_unwanted_inline_element_stays():
    """Made-up pages: only the marked element itself goes."""
    first, second = "The first paragraph, which goes on for a while.", "The second one, after it."
    for mark in ('<span class="share"><span>Share</span> it</span>', '<a class="comments-link" href="#c">3 comments</a>', '<b hidden>x</b>'):
        assert html_text.main_text(f"<div>{mark}<p>{first}</p><p>{second}</p></div>") == f"{first}\n{second}"
        assert html_text.main_text(f"<div><p>By Ann {mark} today</p><p>{first}</p></div>") == f"By Ann today\n{first}"
    assert html_text.main_text(f'<div><p>{first}<span class="share">Share<p>{second}</div>') == f"{first}\n{second}"
    for address in ('"/the-hidden-valley"', "/the-hidden-valley", "'/?a= class=menu'"):
        assert html_text.main_text(f"<div><p>See <a href={address}>the valley</a>.</p><p>{first}</p></div>") == f"See the valley.\n{first}"


def test_all_parts_of_an_unmarked_article_stay():
    """Made-up pages without an article element: titles, short leads and the prose around a large table."""
    prose = [f"Paragraph {k}, with commas, goes on and on, as paragraphs of an article do, for more than a line." for k in range(6)]
    inner = "".join(f"<p>{p}</p>" for p in prose)
    menu = "<div>" + "".join(f'<a href="/{k}">Topic {k}</a> ' for k in range(5)) + "</div>"
    page = f"<body>{menu}<div><h1>Title</h1><p>A short lead.</p><div>{inner}</div></div></body>"
    assert html_text.main_text(page) == "\n".join(["Title", "A short lead.", *prose])
    cells = "".join(f"<tr><td>{k}</td><td>a, b</td></tr>" for k in range(100))
    page = f"<body>{menu}<div><h2>Title</h2><p>{prose[0]}</p><table><tbody>{cells}</tbody></table><p>{prose[1]}</p></div></body>"
    got = html_text.main_text(page).split("\n")
    assert got[:2] == ["Title", prose[0]] and got[-1] == prose[1] and len(got) == 203


def test_names_that_only_resemble_unwanted_ones_drop_nothing():
    """Made-up pages: captions, layout classes, an article's own header and empty drawings."""
    text = "A paragraph, which goes on for a while."
    for name in ("content no-sidebar", "has-sidebar", "menu-open page", "entry-header"):
        assert html_text.main_text(f'<div class="{name}"><p>{text}</p></div><p>End.</p>') == f"{text}\nEnd."
    for name in ("sidebar", "left-sidebar", "comments no-replies", "site-header"):
        assert html_text.main_text(f'<div class="{name}"><p>{text}</p></div><p>End.</p>') == "End."
    page = f"<figure><img src=a><figcaption>A caption.</figcaption></figure><p>{text}</p>"
    assert html_text.main_text(page) == f"A caption.\n{text}"
    for drawing in ("<svg/>", '<svg class="icon" />', "<math/>", "<svg>"):
        assert html_text.main_text(f"{drawing}<p>{text}</p>") == text
    assert html_text.main_text(f"<svg/><p>{text}</p><svg><text>No</text></svg><p>End.</p>") == f"{text}\nEnd."


def test_quotes_count_only_where_a_value_begins():
    """Made-up markup with stray quotes."""
    assert html_text.main_text("<img alt='Tom's house'><p>It is here.</p><p>They don't know.</p>") == "It is here.\nThey don't know."
    assert html_text.main_text('<p class="a"">First one.</p><p title = "a > b">Second.</p><p a=b"c>Third.') == "First one.\nSecond.\nThird."
    assert html_text.main_text("<p>Whole.</p><p title='it never ends") == "Whole."


def test_plain_containers_after_the_article_go():
    """A made-up page on which only scores tell the article."""
    prose = "".join(f"<p>Paragraph {k}, with commas, goes on and on, as those of an article do.</p>" for k in range(5))
    page = f"<body><h1>Title</h1><div>{prose}</div><div>12 High Street</div><div>Buy two, pay one!</div></body>"
    got = html_text.main_text(page).split("\n")
    assert got[0] == "Title" and len(got) == 6


def test_long_broken_pages_take_linear_time():
    """A megabyte each of made-up broken or deeply nested markup."""
    n = 1 << 20
    pages = ['<p class="x>word ', "<div>word ", "<a <b ", "<span class=share>a</b>", "</p>x<div>", "<header>a", "<svg>a", "<p a='", "<!-- ", "<li a=\"b'>x"]
    start = time.process_time()
    for part in pages:
        html_text.main_text(part * (n // len(part)))
    assert time.process_time() - start < 10 * len(pages)


def test_operators_take_empty_tables(spark, docs):
    none = docs.where("false")
    assert substrings.remove_repeats(none, sketch_bits=10).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert quality_rules.keep_good(none).count() == 0
    assert packing.packed_documents(none.select("doc_id", "text"), tokenizer_file()).count() == 0
    assert contamination.contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert class_model.score_texts(none.withColumn("train", F.lit(True))).count() == 0
    assert url_filters.judge_urls(none.select(F.col("text").alias("url")), [url_filters.site_rule("net/", "block")]).count() == 0
