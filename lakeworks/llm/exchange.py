"""Corpus-wide facts about small keys, without a row for each key.

Documents are dealt into shards of a few megabytes by a hash of their id. A shard sends each bucket its distinct keys as one packed
row, the bucket answers with one packed row, and the shard, which computes the same keys again, reads the answers in
order. A key that many documents share costs one entry per shard. Spark shuffles the texts once and both sides read
that shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20
#: Bytes of a key that are sent; with the bucket, that tells apart far more keys than a bucket holds.
KEY_BYTES = 6


def shard_count(documents: DataFrame, text: Column) -> int:
    """Shards that hold about ``SHARD_BYTES`` of text each."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(size / SHARD_BYTES))


def shard_of(key: Column, text: Column, shards: int) -> Column:
    """The shard of a row: by its id, or by its text where it has none."""
    return F.pmod(F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(shards)).cast("int")


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that gets any of the distinct, sorted ``keys``: its number and the keys' positions."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=buckets)
    ends = np.cumsum(counts)
    for b in np.flatnonzero(counts).tolist():
        yield b, order[ends[b] - counts[b] : ends[b]]


def packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    keys = np.zeros((len(raw) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, KEY_BYTES)
    return keys.view("<u8").ravel().astype(np.uint64)


def planes(values: np.ndarray) -> bytes:
    """Counts byte by byte, all lowest bytes first: small ones then compress to almost nothing."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)


def table_of(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema) if rows else schema.empty_table()
