"""Losses against a plain count, and held-out documents told apart."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from lakeworks.llm.scoring import SMOOTHING, loss_differences


def plain_losses(rows: list[tuple], targets: set[int]) -> list[tuple]:
    texts = [["|", *(text or "").lower().split(), "|"] for _, text, _ in rows]
    counts = []
    for chosen in (range(len(rows)), [i for i, r in enumerate(rows) if r[0] in targets]):
        words = Counter(w for i in chosen for w in texts[i][1:])
        pairs = Counter(p for i in chosen for p in zip(texts[i], texts[i][1:]))
        counts.append((words, pairs))
    found = []
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        words, pairs = Counter(text[1:]), list(zip(text, text[1:]))
        own, losses = Counter(pairs), [0.0, 0.0]
        for a, b in pairs:
            base = (counts[0][0][b] - words[b] + 1) / (sum(counts[0][0].values()) - len(pairs) + 1)
            for k, (every, both) in enumerate(counts):
                out = k == 0 or doc_id in targets
                if k:
                    base = (every[b] - out * words[b] + SMOOTHING * base) / (sum(every.values()) - out * len(pairs) + SMOOTHING)
                p = (both[a, b] - out * own[a, b] + SMOOTHING * base) / (every[a] - out * words[a] + SMOOTHING)
                losses[k] -= math.log2(p) / len(pairs)
        found.append((doc_id or 0, len(pairs) - 1, losses[1], losses[0], losses[1] - losses[0]))
    return sorted(found)


@pytest.mark.parametrize("size", [8 << 20, 300])
def test_losses_equal_a_plain_count(spark, monkeypatch, size):
    monkeypatch.setattr("lakeworks.llm.exchange.SHARD_BYTES", size)
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("a b c D é zz".split(), k=rng.randrange(20))), "x") for i in range(1, 60)]
    rows += [(None, "a b", "x"), (60, None, "x"), rows[3], (61, "word " * 400, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, target string")
    targets = spark.createDataFrame([(i,) for i in [*range(1, 20), 61, 999, None, 4]], "doc_id long")
    found = sorted((r.doc_id or 0, *list(r)[1:]) for r in loss_differences(documents, targets).collect())
    for row, expected in zip(found, plain_losses(rows, {*range(1, 20), 61}), strict=True):
        assert row == pytest.approx(expected)
    assert loss_differences(documents.limit(0), targets).count() == 0


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(7)
    topics = [[f"{t}{i}" for i in range(60)] + [f"c{i}" for i in range(60)] for t in "ab"]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=80))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    targets = documents.where("doc_id % 2 = 0 AND doc_id < 200").select("doc_id")
    held_out = loss_differences(documents, targets).where("doc_id >= 200").orderBy("difference").collect()
    assert sum(r.doc_id % 2 == 0 for r in held_out[:100]) >= 98
