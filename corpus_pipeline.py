"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rescon.llm import contamination, packing, quality_rules, simhash, substrings
from rescon.llm.tokens import tokenizer_file
from rescon.session import scratch_path
from rescon.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules refuse."""
    return quality_rules.keep_good(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    return substrings.cut_repeats(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return contamination.keep_clean(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay out the documents' tokens in training sequences."""
    return packing.packed_documents(docs.select("doc_id", "text"), tokenizer_file())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_first_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark_passages", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; what each returns is stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
