"""Corpus jobs over the stored tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import contamination, lines, mixing, near_duplicates, quality, repeats, resampling, scoring, token_counts, token_files
from lakeworks.session import load_table, run_folder

#: Vocabulary of the token files and counts, and the id that ends each document there.
VOCABULARY = "word_bpe_49k.json"
END_TOKEN = 1
#: No source is read more than this many times as often as another.
MAX_REPEATS = 2.0


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in phrases of the benchmark, and of which items."""
    report = contamination.leak_report(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.length)
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, on pairs of words; the smallest id of a group is kept."""
    rule = near_duplicates.Similarity(words=2)
    groups = near_duplicates.near_duplicate_groups(load_table(spark, folder, "documents"), rule)
    return groups.withColumn("kept", F.expr("doc_id = component_id"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an earlier line of the corpus is equal to, or within a few edits of."""
    return lines.repeated_lines(load_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read all documents so that small sources weigh more than their size."""
    return mixing.mixing_order(load_table(spark, folder, "documents"), max_repeats=MAX_REPEATS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality.quality_figures(load_table(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each lies, its length and its checksum."""
    target = run_folder(spark, "token-files")
    files = token_files.write_token_files(load_table(spark, folder, "documents"), target, token_counts.tokenizer_path(VOCABULARY), END_TOKEN)
    return token_files.read_token_files(files)


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of the documents labelled good predicts each document than one of all documents."""
    good = load_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return scoring.loss_differences(load_table(spark, folder, "documents"), good)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages that an earlier document has are removed."""
    cut = repeats.remove_repeats(load_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, from a cache that this job starts empty."""
    cache = run_folder(spark, "token-counts")
    return token_counts.token_counts(load_table(spark, folder, "documents"), cache, token_counts.tokenizer_path(VOCABULARY))


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """How much the words of each document are those of the benchmark, and the tenth of the documents drawn by it."""
    return resampling.resample(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
