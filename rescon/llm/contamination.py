"""Finding benchmark passages in a corpus with a positional inverted index.

The index holds a posting (term, text, position) for every word of every text.
It is written where it is made, so each file holds whole texts and nothing is
shuffled.  A phrase is found by intersecting postings, offset-adjusted: the two
rarest terms of each 13-word window are looked up, and only where both stand at
the right distance is the text itself compared.  Common words are never looked
up unless a phrase has no others.

Everything runs as DataFrame expressions.  Texts are known by a 64-bit hash, so
copies of a text share their matches.  A null or empty text has no words and no
matches; phrases without words match nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rescon.session import scratch_path

#: What separates words: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = SEPARATORS.replace("[", "[^", 1)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    return F.filter(F.split(lower_ascii(text), SEPARATORS), lambda w: w != "")


def stored(df: DataFrame, name: str, **options: object) -> DataFrame:
    """Write a table to the shared scratch folder and read it, so that Spark knows its size when it plans joins."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def index_texts(docs: DataFrame) -> DataFrame:
    """The postings of all texts: ``term`` (the word's hash), ``text_key`` and ``position``."""
    split = docs.select(F.xxhash64("text").alias("text_key"), F.split("text", SEPARATORS).alias("held"))
    found = split.select("text_key", F.posexplode("held").alias("position", "word")).where("word != ''")
    postings = found.select(F.xxhash64(lower_ascii(F.col("word"))).alias("term"), "text_key", "position")
    # One dictionary for the terms of a row group keeps a posting at a few bytes; small groups keep the writers small.
    return stored(postings, "postings", **{"parquet.dictionary.page.size": 8 << 20, "parquet.block.size": 32 << 20})


def rarest_terms(index: DataFrame, phrases: DataFrame, width: int) -> DataFrame:
    """For every window of every phrase its two rarest terms: ``item_id``, ``needed``, ``place`` in the phrase, ``term``.

    A window with a term that the index lacks is left out: it occurs nowhere.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    vocabulary = stored(phrases.select(F.explode(hashes).alias("term")).distinct(), "terms")
    counts = stored(index.join(vocabulary, "term").groupBy("term").count(), "term-counts")
    length = F.least(F.size("words"), F.lit(width))
    windows = phrases.select("item_id", "words", length.alias("n"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    places = windows.select("item_id", "start", "n", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("place"), hashes.alias("words"))
    places = places.select("item_id", "start", "n", "place", F.get("words", "place").alias("term")).join(counts, "term")
    ranked = places.groupBy("item_id", "start", "n").agg(F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias("terms"))
    whole = ranked.where(F.size("terms") == F.col("n"))
    return whole.select("item_id", F.least("n", F.lit(2)).alias("needed"), F.inline(F.slice("terms", 1, 2))).drop("count").distinct()


def phrase_matches(
    docs: DataFrame, phrases: DataFrame, index: DataFrame, width: int = 13, near_share: float = 0.8, slack: int = 3
) -> DataFrame:
    """Where texts hold windows of the phrases: ``text_key``, ``item_id``, ``start``, ``length`` and ``exact``.

    ``phrases`` has ``item_id`` and ``text``; ``index`` holds the postings of ``docs``.  An exact match is a window of
    ``width`` words (a shorter phrase is one window) at word ``start`` of the
    text.  A phrase whose rarest terms align with a text without an exact match
    gives one proximity match if at least ``near_share`` of its different words
    stand within ``slack`` words of its place.
    """
    phrases = phrases.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    phrases = stored(phrases, "phrases")
    anchors = stored(rarest_terms(index, phrases, width), "anchors")
    meets = index.join(anchors, "term").groupBy("text_key", "item_id", "needed", (F.col("position") - F.col("place")).alias("shift"))
    # Positions count from the first separator, if a text begins with one.
    aligned = stored(meets.count().where("count >= needed").select("text_key", "item_id", "shift"), "aligned")
    keys = stored(aligned.select("text_key").distinct(), "aligned-texts")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(keys, "text_key", "left_semi")
    texts = texts.dropDuplicates(["text_key"]).select("text_key", F.split(lower_ascii(F.col("text")), SEPARATORS).alias("held"))
    pairs = texts.join(aligned, "text_key").join(phrases, "item_id")
    length = F.least(F.size("words"), F.lit(width))
    begins = F.sequence(F.greatest(F.lit(0), -F.col("shift")), F.size("words") - length)
    begins = F.when(F.greatest(F.lit(0), -F.col("shift")) <= F.size("words") - length, begins).otherwise(F.array().cast("array<int>"))
    same = lambda i: F.slice("held", i + F.col("shift") + 1, length) == F.slice("words", i + 1, length)
    first = F.greatest(F.lit(1), F.col("shift") + 1 - slack)
    around = F.slice("held", first, F.size("words") + 2 * slack)
    near = F.size(F.array_intersect(around, "words")) >= near_share * F.size(F.array_distinct("words"))
    judged = pairs.select("text_key", "item_id", "shift", length.alias("length"), F.filter(begins, same).alias("exact"), near.alias("near"), (F.get("held", F.lit(0)) == "").cast("int").alias("lead"))
    exact = judged.select("text_key", "item_id", F.explode("exact").alias("i"), "shift", "lead", "length")
    exact = exact.select("text_key", "item_id", (F.col("i") + F.col("shift") - F.col("lead")).alias("start"), "length", F.lit(True).alias("exact"))
    loose = judged.where("near and size(exact) = 0").select("text_key", "item_id", F.greatest(F.lit(0), F.col("shift") - F.col("lead")).alias("start"), "length", F.lit(False).alias("exact"))
    return exact.union(loose).distinct()


def hit_texts(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Every text that holds a phrase: ``text_key``, ``n_hit`` (its words inside exact matches) and ``item_ids``."""
    hits = stored(phrase_matches(docs, benchmark, index_texts(docs), width).where("exact"), "matches")
    before = Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("text_key", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    n_hit = spans.withColumn("fresh", F.greatest(F.lit(0), fresh)).groupBy("text_key").agg(F.sum("fresh").alias("n_hit"))
    items = hits.groupBy("text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return stored(n_hit.join(items, "text_key"), "hits")


def contamination(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """The documents without their texts but with ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    A text is contaminated if at least ``share`` of its words stand in exact
    matches.  New columns replace those of the same name.
    """
    found = hit_texts(docs, benchmark)
    keyed = docs.withColumns({"text_key": F.xxhash64("text"), "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")})
    judged = keyed.drop("text", *found.columns[1:]).join(found, "text_key", "left")
    filled = {"n_hit": F.coalesce("n_hit", F.lit(0)).cast("bigint"), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))}
    return judged.withColumns(filled).withColumn("contaminated", F.expr(f"n_hit > 0 and n_hit >= {share} * n_words")).drop("text_key")


def keep_clean(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    found = hit_texts(docs, benchmark).select(F.col("text_key").alias("__key"), F.col("n_hit").alias("__hit"))
    joined = docs.join(found, F.xxhash64("text") == F.col("__key"), "left")
    n_words = F.regexp_count("text", F.lit(WORD))  # only counted where there is a hit
    clean = F.col("__hit").isNull() | (F.col("__hit") < F.expr(f"{share}") * n_words)
    return joined.where(clean).drop("__key", "__hit")
