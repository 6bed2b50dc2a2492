"""Fingerprints that are alike where texts compress alike.

A text is parsed into phrases as Lempel-Ziv compression does: each phrase is the shortest piece that has not been a phrase
before. Texts that share passages share phrases. The set of phrases is hashed into bins, and the smallest hash of each bin
is kept; the share of equal bins estimates how much of their phrases two texts have in common.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeworks.llm.arrays import blocks, hash_spans, utf8

BINS = 128
#: A bin keeps 16 bits of its smallest hash; the largest value marks a bin without a phrase.
EMPTY = 0xFFFF
#: After so many phrases the parser forgets them and starts anew, which bounds its memory on very long texts.
MOST_PHRASES = 1 << 20


def phrase_ends(text: bytes, most: int = MOST_PHRASES) -> list[int]:
    """Where each phrase of the text ends.

    The phrases form a tree: ``known`` leads from a phrase and the byte after it to the longer phrase. The last phrase may be one
    that occurred before.
    """
    known, ends, phrase = {}, [], 0
    for at, byte in enumerate(text, 1):
        key = phrase + byte
        phrase = known.get(key)
        if phrase is None:
            ends.append(at)
            if len(known) == most:
                known.clear()
            known[key] = len(ends) << 8
            phrase = 0
    return ends if not phrase else [*ends, len(text)]


def signatures(column: pa.Array, bins: int = BINS) -> list[str]:
    """The fingerprint of each text, as base64 of its bins; a null text counts as empty."""
    data, offsets = utf8(column)
    raw = data.tobytes()
    found = [phrase_ends(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    counts = np.array([len(x) for x in found], np.int64)
    text = np.repeat(np.arange(len(found)), counts)
    ends = np.concatenate([np.array(x, np.int64) for x in found]) + offsets[text] if len(found) else np.empty(0, np.int64)
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    hashed = hash_spans(data, starts, ends)
    place = text * bins + (hashed % np.uint64(bins)).astype(np.int64)
    least = np.full(len(found) * bins, np.iinfo(np.uint64).max)
    np.minimum.at(least, place, hashed)
    # Middle bits: the upper ones are near zero wherever a bin has many phrases.
    kept = np.minimum((least >> np.uint64(16)) & np.uint64(EMPTY), np.uint64(EMPTY - 1)).astype("<u2")
    kept[np.bincount(place, minlength=len(kept)) == 0] = EMPTY
    return [base64.b64encode(row.tobytes()).decode() for row in kept.reshape(-1, bins)]


def likeness(left: str, right: str) -> float:
    """Equal bins as a share of those that either text fills; two empty texts are alike."""
    a, b = (np.frombuffer(base64.b64decode(x), "<u2") for x in (left, right))
    used = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


@F.pandas_udf(DoubleType())
def _likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """The :func:`likeness` of two columns of fingerprints; null where one is missing."""
    return _likenesses(left, right)


def with_fingerprint(texts: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """The rows with the fingerprint of a text column; equal texts have equal fingerprints, null counts as empty."""
    at = texts.columns.index(text_column)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, at):
            found = pa.array(signatures(block.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*block.columns, found], [*block.schema.names, name])

    return texts.mapInArrow(sign, StructType([*texts.schema.fields, StructField(name, StringType())]))
