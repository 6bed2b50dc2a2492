"""Removal of repeated passages against a plain search for every 50-byte string."""

from __future__ import annotations

import random

import numpy as np

from lakeworks.llm.repeats import merged_intervals, remove_repeats, repeated_stretches, suffix_order


def plain_removal(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    first: dict[bytes, float] = {}
    raw = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in raw:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], float("inf")), order(doc_id))
    found = []
    for doc_id, text in raw:
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < order(doc_id):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        found.append((order(doc_id), len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(found)


def test_suffixes_and_merged_intervals():
    rng = np.random.default_rng(2)
    texts = [np.append(rng.integers(1, 4, n), 0).astype(np.uint16) for n in (1, 30, 200, 77)]
    transforms, suffixes = [], []
    for text in texts:
        order = suffix_order(text)
        assert [tuple(text[i:]) for i in order] == sorted(tuple(text[i:]) for i in range(len(text)))
        transforms.append(text[order - 1])
        suffixes += [tuple(np.roll(text, -i)) for i in order]
    for depth in (1, 2, 5):
        rows, interval = merged_intervals(transforms, depth)
        merged = [(suffixes[r] * 5)[:depth] for r in rows]
        assert merged == sorted(merged)
        assert [a == b for a, b in zip(merged, merged[1:])] == [a == b for a, b in zip(interval, interval[1:])]


def test_merging_leaves_out_suffixes_without_an_equal():
    text = np.frombuffer(b"abcabcabd" + bytes(range(10, 90)), np.uint8) + np.uint8(1)
    text = np.append(text, 0).astype(np.uint8)
    order = suffix_order(text)
    rows, interval = merged_intervals([text[order - 1]], 2)
    _, first, size = np.unique(interval, return_index=True, return_counts=True)
    several = np.concatenate([rows[a : a + n] for a, n in zip(first, size) if n > 1])
    assert sorted(order[several]) == [*range(7)] and len(rows) < 12


def test_stretches_of_segments():
    rng = random.Random(4)
    for top in (120, 256):
        core = bytes(rng.randrange(top) for _ in range(60))
        segments = [core, core[:55], b"x" + core[:54], core[5:], core[11:] + b"yy"]
        offsets = np.cumsum([0, *map(len, segments)])
        masks = repeated_stretches(np.frombuffer(b"".join(segments), np.uint8), offsets, np.array([3, 1, 2, 9, 5]))
        assert [bin(m) for m in masks] == ["0b111111", "0b0", "0b111110", "0b111111", "0b0"]


def test_removal_equals_a_plain_search(spark):
    rng = random.Random(8)
    phrase = lambda n: "".join(rng.choice("abcdé \x00") for _ in range(n))
    shared = [phrase(n) for n in (48, 50, 51, 80, 300)] + ["z" * 120, "ab" * 70]
    rows = [(i if i % 31 else None, "".join(rng.choice([phrase(rng.randrange(60)), rng.choice(shared)]) for _ in range(rng.randrange(7)))) for i in range(240)]
    rows += [(7, rows[8][1]), (7, rows[8][1]), (300, None), (-1, ""), (301, phrase(49)), (302, rows[3][1])]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    found = sorted((float("inf") if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents).collect())
    assert found == plain_removal(rows)
    assert remove_repeats(documents.limit(0)).count() == 0


def test_many_shards_agree(spark, monkeypatch):
    monkeypatch.setattr("lakeworks.llm.exchange.SHARD_BYTES", 2000)
    test_removal_equals_a_plain_search(spark)
