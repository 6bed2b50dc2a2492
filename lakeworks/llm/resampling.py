"""Drawing the documents that look most like a target collection.

Words, or runs of words, are counted in hashed buckets, over all documents and over the target. A bucket weighs the more
the larger its share is in the target compared with the documents; a document weighs the sum over its features. Adding
noise that is fixed for each document id turns the highest scores into a draw without replacement, with chances in proportion to e
to the power of the weight in thousandths.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.arrays import LOWER, WORD_CHARACTER, blocks, ranges, utf8, words
from lakeworks.llm.crc import crc32_spans
from lakeworks.operators.ordering import numbered

BUCKETS = 10_000
#: Weights and noise are whole thousandths.
UNIT = 1000


def feature_buckets(column: pa.Array, run: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each run of 1 to ``run`` consecutive words, the text it is from, and each text's number of words."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, WORD_CHARACTER)
    lengths, text = ends - starts, np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if run > 1:
        # All words again with one space between them, so that a run of words is one span.
        spaced = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
        moved = np.cumsum(lengths + 1) - lengths - 1
        spaced[ranges(moved, lengths)] = data[ranges(starts, lengths)]
        data, starts, ends = spaced, moved, moved + lengths
    found, texts = [], []
    for more in range(run):
        rows = np.flatnonzero(text[more:] == text[: len(text) - more]) if more else np.arange(len(text))
        found.append(crc32_spans(data, starts[rows], ends[rows + more]) % np.uint32(buckets))
        texts.append(text[rows])
    return np.concatenate(found).astype(np.int64), np.concatenate(texts), np.diff(first)


def bucket_counts(texts: DataFrame, text_column: str = "text", run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; a row for each bucket goes to the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in blocks(batches, 0):
            total += np.bincount(feature_buckets(block.column(0), run, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = texts.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(count, "bucket long, n long")
    sums = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        sums[row.bucket] = row.n
    return sums


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The weight of one feature of each bucket: the logarithm of its share in the target over its share in the documents."""
    buckets, s_all, t_all = len(documents), float(documents.sum()), float(target.sum())
    share = lambda s, t: (t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))
    return np.array([math.floor(UNIT * math.log(share(s, t))) for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, always the same for one id and seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-UNIT * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    least_words: int = 20,
    run: int = 1,
    buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: features, weight, score, and its rank if it is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` percent are drawn, rounded down. Ranks start at 1;
    ties go to the smaller id, null first. A null text has no words. Rows that share an id are ranked one after the other.
    """
    s, t = (bucket_counts(texts, text_column, run, buckets) for texts in (documents, target))
    gains = bucket_gains(s, t)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1):
            found, text, n_words = feature_buckets(block.column(1), run, buckets)
            # Whole numbers up to 2^53 stay exact in the float sums of bincount.
            weight = np.bincount(text, gains[found], block.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": block.column(0), "n_features": np.bincount(text, minlength=block.num_rows), "weight": weight, "long_enough": n_words >= least_words})

    rows = documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    weighed = rows.mapInArrow(weigh, f"doc_id {rows.schema[0].dataType.simpleString()}, n_features long, weight long, long_enough boolean")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("n_features"), F.asc("weight")]
    ranked = numbered(scored, order)
    drawn = ranked.agg(F.count_if("long_enough")).first()[0] * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
