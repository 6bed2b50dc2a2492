"""Phrases found through the index against a plain search of every position."""

from __future__ import annotations

import random
import re

import numpy as np

from lakeworks.llm.contamination import FMIndex, leak_report, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_report(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple[int, list[tuple[int, int]], list[str]]:
    own, hit, names = WORD.findall(lowered(text)), set(), set()
    for name, item in items:
        theirs = WORD.findall(lowered(item))
        size = min(10, len(theirs))
        for k in range(len(theirs) - size + 1 if theirs else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == theirs[k : k + size]:
                    hit.update(range(at, at + size))
                    names.add("" if name is None else str(name))
    spans = [(a, next(b for b in range(a, len(own) + 1) if b not in hit) - a) for a in sorted(hit) if a - 1 not in hit]
    return len(own), spans, sorted(names)


def cases() -> tuple[list, list]:
    rng = random.Random(9)
    some = lambda n: [rng.choice(["a", "B", "c9", "été", "É"]) for _ in range(n)]
    items = [(i, " ".join(some(n))) for i, n in enumerate([3, 9, 10, 11, 14, 30, 1, 0])] + [(None, None), (None, "q r s"), (3, "q r s"), (3, "q r s")]
    items[6] = (6, "unique")
    pieces = [text.split() for _, text in items if text]
    texts = []
    for _ in range(150):
        parts = [rng.choice([some(rng.randrange(12)), rng.choice(pieces)[rng.randrange(3) :]]) for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", ", ", "\n"]).join(w for p in parts for w in p))
    return items, [*texts, None, "", "...", "Unique", texts[3], "b " * 3000]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 5, 300), 0)
    index = FMIndex(text, 5)
    for size in (1, 2, 4):
        phrases = rng.integers(1, 5, (20, size))
        low, high = index.search(phrases, np.full(20, size))
        for phrase, a, b in zip(phrases, low, high):
            expected = [i for i in range(len(text) - size) if (text[i : i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


def test_report_equals_a_plain_search(spark, monkeypatch):
    items, texts = cases()
    documents = spark.createDataFrame([(i, x, "x") for i, x in enumerate(texts)], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [plain_report(x, items) for x in texts]
    for size in (16 << 20, 60):  # in one block and in several
        monkeypatch.setattr("lakeworks.llm.contamination.BENCHMARK_BLOCK_BYTES", size)
        found = sorted(leak_report(documents, benchmark).collect())
        assert [(r.n_words, [tuple(s) for s in r.spans], list(r["items"])) for r in found] == expected
    assert leak_report(documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert leak_report(documents.limit(0), benchmark).count() == 0


def test_removal_cuts_the_covered_words_alone(spark):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    rows = [(1, "Keep, this. One (two) THREE! And\nthis.", None), (2, "one two four", "x"), (None, None, "x"), (4, "one two three", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    cut = remove_leaks(documents, benchmark)
    assert cut.schema == documents.schema
    assert [r.text for r in cut.collect()] == ["Keep, this. ! And\nthis.", "one two four", None, ""]
