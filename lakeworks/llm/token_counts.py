"""Token counts from a cache: texts met before are looked up, and only new ones are encoded.

The cache is a Parquet folder keyed by a digest of the normalised text and a digest of the tokenizer's
file, so another tokenizer version never meets old counts. New counts are appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.arrays import blocks, utf8
from lakeworks.llm.tokens import encoder, ignores_space_runs

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_digest(tokenizer: str) -> str:
    """SHA-256 of the tokenizer's file: its version."""
    with open(tokenizer, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def normalised(text: Column, tokenizer: str) -> Column:
    """The text with what cannot change its tokens made alike: null is empty, and, for tokenizers that
    drop white space, each run of it is one space."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"[\t-\r ]+", " ") if ignores_space_runs(tokenizer) else text


def token_counts(documents: DataFrame, cache: str, tokenizer: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: bytes, tokens, and whether it has more than ``limit`` tokens.

    ``cache`` is a folder that all executors share; it is created where it does not exist. A null text
    counts as empty and repeated rows each get a row. Special strings in a text are encoded as the
    tokenizer does by default; no begin or end tokens are added. Runs that append at the same time may
    store a count twice, which is harmless: equal texts have equal counts.
    """
    spark = documents.sparkSession
    version = tokenizer_digest(tokenizer)
    text = F.col(f"`{text_column}`")
    keyed = documents.select(
        F.col(f"`{id_column}`").alias("id"),
        F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"),
        normalised(text, tokenizer).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))

    # An append of nothing creates the folder on the first run.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    misses = keyed.select("digest", "text").dropDuplicates(["digest"]).join(stored, "digest", "left_anti")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1):
            _, offsets = encoder(tokenizer).encode(*utf8(block.column(1)))
            yield pa.RecordBatch.from_pydict({"digest": block.column(0), "n_tokens": np.diff(offsets)})

    counted = misses.mapInArrow(count, "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    counts = stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.drop("text").join(counts, "digest", "left").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def tokenizer_path(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
