"""Raw documents to token files: quality, near-duplicates, benchmark leaks, source weights, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm import contamination, mixing, near_duplicates, quality, queries, token_counts, token_files
from lakeworks.session import load_table, run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def documents_without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.remove_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs, max_repeats=queries.MAX_REPEATS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files that keep the order of the mixture, so that documents read twice lie far apart."""
    tokenizer, order = token_counts.tokenizer_path(queries.VOCABULARY), mixing.stored_order()
    files = token_files.write_token_files(docs, run_folder(spark, "token-files"), tokenizer, queries.END_TOKEN, order=order)
    return token_files.read_token_files(files)


STAGES = [
    ("quality rules", good_documents),
    ("MinHash near-dedup", distinct_documents),
    ("benchmark decontamination", documents_without_leaks),
    ("mixing sources to target weights", weighted_sources),
    ("token-ID / binary output", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is written, and read again by the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
