"""Repeated lines against edit distances of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeworks.llm.lines import drop_repeated_lines, may_be_near, odd_before, probe_keys, repeated_lines, segment_keys, within_edits


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng: random.Random, text: str, most: int = 4) -> str:
    found = list(text)
    for _ in range(rng.randrange(most + 1)):
        k = rng.randrange(len(found))
        found[k : k + 1] = rng.choice([[], ["x"], ["x", found[k]], ["é", "😀", found[k]]])
    return "".join(found)


def test_distance_and_keys(spark):
    rng = random.Random(1)
    base = ["".join(rng.choice("abé😀") for _ in range(rng.choice([rng.randrange(5, 30), rng.randrange(50, 200)]))) for _ in range(1500)]
    rows = [(a, changed(rng, a)) for a in base] + [("", ""), ("", "ab"), ("abc", ""), ("a", "b")]
    for edits in (1, 2, 3):
        shorter, longer = F.when(F.char_length("a") <= F.char_length("b"), F.col("a")).otherwise(F.col("b")), F.when(F.char_length("a") <= F.char_length("b"), F.col("b")).otherwise(F.col("a"))
        meet = F.arrays_overlap(segment_keys(shorter, F.char_length(shorter), edits), probe_keys(longer, F.char_length(longer), edits))
        odd = may_be_near(odd_before(F.col("a")), odd_before(F.col("b")), F.lit(edits))
        found = spark.createDataFrame(rows, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), edits).alias("near"), meet.alias("meet"), odd.alias("odd"))
        for row in found.collect():
            assert row.near == (distance(row.a, row.b) <= edits), row
            assert row.odd or not row.near, row
            assert row.meet or not row.near or min(len(row.a), len(row.b)) <= edits, row


def plain_repeats(rows: list[tuple]) -> dict:
    places = [(d if d is not None else -1, k, line) for d, text, _ in rows for k, line in enumerate((text or "").split("\n"))]
    texts = sorted({p[2] for p in places if p[2].strip()})
    group = {t: t for t in texts}
    for i, a in enumerate(texts):
        for b in texts[:i]:
            most = min(2, len(a) // 10, len(b) // 10)
            if abs(len(a) - len(b)) <= most and distance(a, b) <= most:
                x, y = group[a], group[b]
                group = {k: x if v == y else v for k, v in group.items()}
    first: dict = {}
    for d, k, line in sorted(places):
        if line.strip():
            first.setdefault(group[line], (d, k))
    found: dict = {d: [0, []] for d, _, _ in places}
    for d, k, line in places:
        found[d][0] += 1
        if line.strip() and first[group[line]] != (d, k):
            found[d][1].append((k, *first[group[line]]))
    return {d: (n, sorted(r)) for d, (n, r) in found.items()}


def test_repeats_equal_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("ab ") for _ in range(rng.randrange(6, 40))) for _ in range(35)]
    rows = [(i, "\n".join(changed(rng, rng.choice(base), 2) for _ in range(rng.randrange(1, 6))), "x") for i in range(60)]
    rows += [(60, None, "x"), (61, "", "x"), (62, " \n\t\n", "x"), (None, base[0], "x"), rows[5]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    found = {-1 if r.doc_id is None else r.doc_id: (r.n_lines, [(x[0], -1 if x[1] is None else x[1], x[2]) for x in r.repeats]) for r in repeated_lines(documents).collect()}
    assert found == plain_repeats(rows)
    assert repeated_lines(documents.limit(0)).count() == 0
    # Without row 5 and its copy, whose lines are listed once for both.
    single = documents.where("doc_id IS NULL OR doc_id <> 5")
    listed = plain_repeats([r for r in rows if r[0] != 5])
    kept = lambda d, text: "\n".join(x for k, x in enumerate(text.split("\n")) if k not in {r[0] for r in listed[d][1]})
    rest = drop_repeated_lines(single)
    assert rest.columns == documents.columns
    assert {(r.doc_id, r.text) for r in rest.collect()} == {(d, None if t is None else kept(-1 if d is None else d, t)) for d, t, _ in rows if d != 5}


def test_short_lines_may_differ_by_one_edit(spark):
    texts = ["Share this article", "Share this article!", "Share that article?", "nineteen characters", "nineteen characters.", "Part 1", "Part 2"]
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.repeats[0].first_doc_id for r in found if r.repeats} == {1: 0, 4: 3}
