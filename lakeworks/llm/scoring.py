"""Scores by cross-entropy difference between a target and a background model.

Both are bigram models over one vocabulary, all words of the corpus. The background counts every document, the target
the given ones. A document's own counts are taken out before it is scored, so that documents of the target get no
credit for having been counted. Counts are exact and summed over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.arrays import LOWER, NOT_SPACE, blocks, groups_of, hash_spans, mix, utf8, words
from lakeworks.llm.exchange import by_bucket, from_planes, packed, planes, shard_count, shard_of, table_of, unpacked

#: Weight, in words, of the shorter context when the longer one is rare.
SMOOTHING = 20.0
#: Stand for the border of a text, and for the number of all words.
BORDER, TOTAL = np.uint64(0xB04DE4), np.uint64(0x7074A1)


def _read(table: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Block by block: ids, which texts are in the target, and each word's text, hash, context and pair.

    A text ends with its border, which is also the context of its first word.
    """
    targets = table.filter(table["target"])["id"]
    for block in blocks(table.filter(pc.invert(table["target"])).to_batches(), "text"):
        data, offsets = utf8(block.column("text"))
        data = LOWER[data]
        starts, ends, first = words(data, offsets, NOT_SPACE)
        hashes = np.insert(hash_spans(data, starts, ends), first[1:], BORDER)
        text = np.repeat(np.arange(block.num_rows), np.diff(first) + 1)
        context = np.roll(hashes, 1)
        context[first[:-1] + np.arange(block.num_rows)] = BORDER
        yield block.column("id"), pc.is_in(block.column("id"), value_set=targets, skip_nulls=True).to_numpy(False), text, hashes, context, mix(context, hashes)


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order, with their counts added up."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], *(np.add.reduceat(c[order], starts) for c in counts)


def _counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and pairs of a shard, with their counts in all its texts and in those of the target."""
    found = [(np.array([TOTAL]), np.zeros(1, np.int64), np.zeros(1, np.int64))]
    for _, target, text, hashes, _, pairs in _read(table):
        own = target[text].astype(np.int64)
        keys = np.concatenate([hashes, pairs, [TOTAL]])
        found.append(_summed(keys, np.append(np.ones(2 * len(own), np.int64), len(own)), np.concatenate([own, own, [own.sum()]])))
    return _summed(*(np.concatenate(c) for c in zip(*found)))


def loss_differences(documents: DataFrame, targets: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its words, mean loss in bits a word under either model, and target minus background.

    A lower ``difference`` means more like the target. ``targets`` has the ids of the target documents; null ids match none.
    The border of a text is scored as a word, so an empty or null text has a score too. Repeated rows each count and
    get a row.
    """
    text, key = F.coalesce(F.col(f"`{text_column}`"), F.lit("")), F.col(f"`{id_column}`")
    shards = shard_count(documents, text)
    rows = documents.select(key.alias("id"), text.alias("text"), F.lit(False).alias("target"))
    wanted = targets.where(key.isNotNull()).select(key.alias("id"), F.lit("").alias("text"), F.lit(True).alias("target"))
    sharded = rows.unionByName(wanted).withColumn("shard", shard_of(F.col("id"), F.col("text"), shards)).groupBy("shard")

    def send(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys, every, target = _counts(table)
        return table_of(_SENT, [(b, key[0].as_py(), packed(keys[at]), planes(every[at]), planes(target[at])) for b, at in by_bucket(keys, shards)])

    def add(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys = [unpacked(raw) for raw in table["keys"].to_pylist()]
        group, sample = groups_of(np.concatenate(keys))
        total = lambda name: np.bincount(group, np.concatenate([from_planes(raw) for raw in table[name].to_pylist()]), len(sample)).astype(np.int64)[group]
        every, target = total("every"), total("target")
        parts = np.split(np.arange(len(group)), np.cumsum([len(k) for k in keys])[:-1])
        return table_of(_ADDED, [(shard, key[0].as_py(), planes(every[at]), planes(target[at])) for shard, at in zip(table["shard"].to_pylist(), parts, strict=True)])

    kinds = "keys binary, every binary, target binary"
    totals = sharded.applyInArrow(send, f"bucket int, shard int, {kinds}").groupBy("bucket").applyInArrow(add, "shard int, bucket int, every binary, target binary")
    result = pa.schema([("id", _arrow_type(documents, id_column)), *((n, pa.int64() if n == "n_words" else pa.float64()) for n in _SCORES)])

    def score(key: tuple[pa.Scalar], table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, _, _ = _counts(table)
        counts = np.zeros((2, len(keys)), np.int64)
        reply = {row["bucket"]: row for row in replies.to_pylist()}
        for b, at in by_bucket(keys, shards):
            counts[:, at] = from_planes(reply[b]["every"]), from_planes(reply[b]["target"])
        return pa.concat_tables([result.empty_table(), *(pa.table([ids, *_losses(keys, counts, *rest)], schema=result) for ids, *rest in _read(table))])

    kind = documents.select(key).schema[0].dataType.simpleString()
    scored = sharded.cogroup(totals.groupBy("shard")).applyInArrow(score, f"id {kind}, n_words long, target_loss double, background_loss double, difference double")
    return scored.withColumnRenamed("id", id_column)


def _losses(keys: np.ndarray, counts: np.ndarray, target: np.ndarray, text: np.ndarray, hashes: np.ndarray, context: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, losses and difference of each text, its own counts left out."""
    size = np.bincount(text, minlength=len(target))
    inside = target[text].astype(np.int64)

    def own(values: np.ndarray) -> np.ndarray:
        group, _ = groups_of(mix(values, text.astype(np.uint64)))
        return np.bincount(group)[group]

    def others(values: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        every, chosen = counts[:, np.searchsorted(keys, values)]
        return every - own, chosen - own * inside

    word_own = own(hashes)
    # The words of a text are also its contexts, so a context's own count is that of the word before.
    context_own = np.roll(word_own, 1)
    first = np.cumsum(size) - size
    context_own[first] = 1
    (word, word_t), (before, before_t), (pair, pair_t) = others(hashes, word_own), others(context, context_own), others(pairs, own(pairs))
    every, chosen = others(np.full(len(text), TOTAL), size[text])
    base = (word + 1) / (every + 1)
    likely = (pair + SMOOTHING * base) / (before + SMOOTHING)
    base_t = (word_t + SMOOTHING * base) / (chosen + SMOOTHING)
    likely_t = (pair_t + SMOOTHING * base_t) / (before_t + SMOOTHING)
    mean = lambda p: np.bincount(text, -np.log2(p), len(size)) / size
    target_loss, background_loss = mean(likely_t), mean(likely)
    return size - 1, target_loss, background_loss, target_loss - background_loss


def _arrow_type(documents: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(documents.select(f"`{column}`").schema[0].dataType)


_SCORES = ("n_words", "target_loss", "background_loss", "difference")
_SENT = pa.schema({"bucket": pa.int32(), "shard": pa.int32(), "keys": pa.binary(), "every": pa.binary(), "target": pa.binary()})
_ADDED = pa.schema({"shard": pa.int32(), "bucket": pa.int32(), "every": pa.binary(), "target": pa.binary()})
