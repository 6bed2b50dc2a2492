"""Checksums, weights, ranks against a plain computation over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeworks.llm.crc import BLOCK, crc32_spans
from lakeworks.llm.resampling import bucket_gains, feature_buckets, resample


def test_checksums_of_any_span():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5 * BLOCK, np.uint8)
    spans = [(0, 0), (7, 7), (0, len(data)), (1, 1 + BLOCK), (1, 2 + BLOCK), (3, 3 + 2 * BLOCK), (9, 10), (9, 10)]
    spans += [tuple(sorted(rng.integers(0, len(data), 2))) for _ in range(300)]
    starts, ends = np.array(spans).T
    assert crc32_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]
    assert len(crc32_spans(data, starts[:0], ends[:0])) == 0


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_buckets(text: str | None, run: int, buckets: int) -> list[int]:
    found = plain_words(text)
    return [zlib.crc32(" ".join(found[i : i + k]).encode()) % buckets for k in range(1, run + 1) for i in range(len(found) - k + 1)]


ODD = [None, "", " .,", "One", "one,TWO\nthree", "É é ÀB-ab", "x" * 700 + " y", "1 2 2 1 2 2"]


@pytest.mark.parametrize("run", [1, 3])
def test_buckets_of_runs_of_words(run):
    found, text, n_words = feature_buckets(pa.array(ODD, pa.string()), run, 97)
    for i, plain in enumerate(ODD):
        assert sorted(found[text == i].tolist()) == sorted(plain_buckets(plain, run, 97))
        assert n_words[i] == len(plain_words(plain))


def test_scores_and_ranks(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(60))), "x") for k in range(200)]
    rows += [(None, rows[0][1], None), rows[1], rows[1], *((1000 + k, text, "x") for k, text in enumerate(ODD))]
    target = [("a", " ".join(vocabulary[:20])), ("b", None), ("b", "w1 w1 unseen")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    found = resample(documents, spark.createDataFrame(target, "item_id string, text string"), percent=25, buckets=500).collect()

    count = lambda texts: Counter(b for text in texts for b in plain_buckets(text, 1, 500))
    s, t = count(r[1] for r in rows), count(r[1] for r in target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    expected = []
    for doc_id, text, _ in rows:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, plain_buckets(text, 1, 500)))
        expected.append((doc_id, len(plain_words(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    id_order = lambda r: (r[0] is not None, r[0] or 0)
    ranked = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], id_order(r)))
    ranked = ranked[: 25 * len(ranked) // 100]
    assert sorted((tuple(r)[:4] for r in found), key=lambda r: (*id_order(r), r)) == sorted(expected, key=lambda r: (*id_order(r), r))
    assert [tuple(r)[:4] for r in sorted((r for r in found if r.rank), key=lambda r: r.rank)] == ranked
    assert sorted(r.rank for r in found if r.rank) == list(range(1, len(ranked) + 1))


def test_nothing_to_draw_from(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert resample(documents, documents).count() == 0
    assert set(bucket_gains(np.zeros(3, np.int64), np.zeros(3, np.int64)).tolist()) == {0}
