"""Phrases against a plain parser, and likeness against the phrases that texts share."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from lakeworks.llm.fingerprints import fingerprint_likeness, likeness, phrase_ends, signatures, with_fingerprint


def plain_phrases(text: bytes) -> list[bytes]:
    found, start = [], 0
    while start < len(text):
        end = start + 1
        while text[start:end] in found and end < len(text):
            end += 1
        found.append(text[start:end])
        start = end
    return found


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(1, 9))) for _ in range(words))


def test_phrases():
    rng = random.Random(6)
    for text in (b"", b"a", b"aa", b"aaaaaaa", b"abab", *(bytes(rng.choices(b"ab\xc3", k=200)) for _ in range(20))):
        ends = phrase_ends(text)
        assert [text[a:b] for a, b in zip([0, *ends], ends)] == plain_phrases(text)
    # A parser that forgets still covers the whole text.
    assert phrase_ends(b"ab" * 500, most=4)[-1] == 1000


def test_likeness_follows_shared_phrases():
    rng = random.Random(7)
    for shared in (0, 200, 400, 600):
        common = prose(rng, shared)
        a, b = (f"{common} {prose(rng, 600 - shared)}" for _ in range(2))
        one, two = (set(plain_phrases(x.encode())) for x in (a, b))
        left, right = signatures(pa.array([a, b]))
        assert abs(likeness(left, right) - len(one & two) / len(one | two)) < 0.15


def test_rows_and_columns_stay(spark):
    long = prose(random.Random(8), 60_000)
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None), (2, "", "y"), (3, "é", "z"), (4, long, "z"), (5, long + " end", "z")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, next string")
    found = with_fingerprint(texts)
    assert found.columns == ["doc_id", "text", "next", "fingerprint"]
    prints = {(r.doc_id, r.text): r.fingerprint for r in found.collect()}
    assert found.count() == 7 and len(prints) == 6
    assert prints[None, None] == prints[2, ""]
    other = found.select(fingerprint_likeness(F.col("fingerprint"), F.lit(prints[4, long])).alias("near"), "doc_id")
    near = {r.doc_id: r.near for r in other.collect()}
    assert near[4] == 1 and near[5] > 0.9 and near[2] == 0 and near[3] < 0.1
    assert with_fingerprint(texts.limit(0)).count() == 0
