"""Groups of near-duplicates against all pairs compared in full."""

from __future__ import annotations

import random
import re

import pytest

from lakeworks.llm.components import connected_components
from lakeworks.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicate_groups


def plain_groups(rows: list[tuple], size: int) -> list[tuple[int, int, int]]:
    def shingle_set(text: str | None) -> set:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()

    sets = [shingle_set(r[1]) for r in rows]
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((group[rows[i][0]], group[rows[j][0]]))
                group = {k: x if v == y else v for k, v in group.items()}
    return sorted((r[0], len(s), group[r[0]]) for r, s in zip(rows, sets))


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    return [w if rng.random() > share else f"x{rng.randrange(10**6)}" for w in words]


@pytest.mark.parametrize(("size", "part"), [(2, 4000), (5, 3)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, part):
    monkeypatch.setattr("lakeworks.llm.near_duplicates.PART_TEXTS", part)
    rng = random.Random(size)
    texts: list[str | None] = [None, "", "  ", "one", "ONE", "one two", "one  Two", "é é"]
    for share in (0.0, 0.01, 0.03, 0.05, 0.08):
        for length in (12, 60, 300):
            base = [f"w{rng.randrange(500)}" for _ in range(length)]
            for _ in range(8):
                base = edited(rng, base, share) if rng.random() < 0.6 else base
                texts.append(" ".join(edited(rng, base, share)))
    ids = rng.sample(range(10**6), len(texts))
    rows = [(i, x, "x") for i, x in zip(ids, texts)]
    rows.append(rows[-1])
    documents = spark.createDataFrame([*rows, (None, texts[-1], "x")], "doc_id long, text string, component string")
    rule = Similarity(words=size)
    found = near_duplicate_groups(documents, rule)
    assert sorted(map(tuple, found.collect())) == plain_groups(rows, size)
    kept = drop_near_duplicates(documents, rule)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, *(i for i, _, g in plain_groups(rows, size) if i == g)]
    assert near_duplicate_groups(documents.limit(0), rule).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (200, 200)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**dict.fromkeys(range(61), 0), 90: 90, 95: 90, 100: 90}
