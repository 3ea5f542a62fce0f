"""Jobs over a folder of tables: each applies one operator to a whole table and returns a digest of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.llm import class_model, contamination, embeddings, html_text, packing, quality_classifier, quality_rules, resampling, simhash, substrings, url_filters
from rescon.llm.texts import crc_bucket
from rescon.llm.tokens import tokenizer_file
from rescon.sources.tables import read_table


#: Sites to block or allow, with the beginnings of their paths.
BLOCKED_SITES = ("net/", "example.com/de/")
ALLOWED_SITES = ("example.net/en/", "org/fr/")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, and the rule that says so."""
    rules = [url_filters.site_rule(s, "block") for s in BLOCKED_SITES]
    rules += [url_filters.site_rule(s, "allow") for s in ALLOWED_SITES]
    rules += [url_filters.word_rule(w) for w in url_filters.BLOCKED_WORDS]
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "matched")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.page_texts(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document; a fifth of the ids is held out of the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(crc_bucket("doc_id", 5) != 0)
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, labels))
    return scored.select(
        "doc_id", (crc_bucket("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's log10 probability by single words and by the class model; a tenth of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = crc_bucket("doc_id", 10) == 0
    scored = class_model.score_texts(docs.withColumns({"held_out": held_out, "train": ~held_out}))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = contamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), items, "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's figures and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    signals = quality_rules.quality_signals(docs, keep_text=False)
    return quality_rules.judge(signals, quality_rules.fit_label_model(signals)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one's passages, and a digest of the words kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document's token ids lies in sequences of 2048 ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.packed_documents(docs, tokenizer or tokenizer_file())


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates and the smallest id in its group."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return embeddings.near_duplicate_vectors(vectors)


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance for the benchmark's kind of text, and its place among a drawn quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resampling.importance_draw(docs, read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
