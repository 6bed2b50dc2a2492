"""Weights against their definition, and mixtures against the token budget of each source."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from lakeworks.llm.mixing import mix_sources, mixing_order, mixing_weights, stored_order
from lakeworks.session import run_folder


def test_weights_meet_the_limit_or_the_entropy():
    tokens = {"a": 1000, "b": 100, "c": 10, "none": 0}
    for limit in (1, 1.5, 4, 1000):
        weights = mixing_weights(tokens, max_repeats=limit)
        passes = [weights[s] / tokens[s] for s in "abc"]
        assert math.isclose(sum(weights.values()), 1) and weights["none"] == 0
        assert math.isclose(max(passes) / min(passes), min(limit, 100), rel_tol=1e-6)
    for bits in (1.0, 1.4):
        assert math.isclose(-sum(w * math.log2(w) for w in mixing_weights(tokens, target_entropy=bits).values() if w), bits, rel_tol=1e-6)
    assert mixing_weights({}, max_repeats=2) == {}
    with pytest.raises(ValueError, match="either"):
        mixing_weights(tokens)


def test_every_document_stays_and_budgets_are_met(spark):
    rows = [(i, f"w{i} " * (1 + i % 7), source, "x") for source, n in (("big", 4000), ("mid", 900), (None, 300)) for i in range(n)]
    rows += [(None, "one two", "mid", "x"), (5, None, "void", "x"), (6, "", "void", "x"), rows[0]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, pass string")
    mixed = mix_sources(documents, max_repeats=2.5)
    assert mixed.schema == documents.schema
    count = Counter(tuple(r) for r in mixed.collect())
    assert set(count) == set(map(tuple, rows))
    words = lambda text: len((text or "").split())
    tokens = Counter()
    read = Counter()
    for row in rows:
        tokens[row[2]] += words(row[1])
    for row, times in count.items():
        read[row[2]] += words(row[1]) * times
    weights = mixing_weights(dict(tokens), max_repeats=2.5)
    budget = max(tokens[s] / weights[s] for s in weights if weights[s])
    for source in ("big", "mid", None):
        assert abs(read[source] - weights[source] * budget) <= 14
    order = mixing_order(documents, max_repeats=2.5).collect()
    assert len(order) == sum(count.values())
    in_turn = sorted(order, key=lambda r: (r["pass"], r.block_order, r.document_order))
    assert [(r.doc_id, r.source) for r in in_turn] == [(r.doc_id, r.source) for r in mixed.collect()]
    assert mix_sources(documents.limit(0), max_repeats=2.5).count() == 0


def test_stored_mixture_keeps_its_order(spark):
    rows = [(i, "w " * (1 + i % 5), "ab"[i % 10 == 0]) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=1.5)
    folder = run_folder(spark, "mixing-test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed.write.parquet(folder)
        stored = spark.read.parquet(folder)
        assert len(stored.inputFiles()) > 1
        ids = [r.doc_id for r in stored.orderBy(*stored_order()).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ids == [r.doc_id for r in mixed.collect()]
    # The first pass has every document once, before any document comes again.
    assert sorted(ids[:3000]) == list(range(3000)) and len(ids) > 3000 and ids[:3000] != sorted(ids[:3000])
