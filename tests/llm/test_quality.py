"""Quality figures against a plain count over every pair of positions."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from lakeworks.llm.quality import keep_good_documents, quality_figures, text_figures


def plain_figures(text: str) -> dict[str, int]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(found)
    longest = [0] * n
    for a in range(n):
        for b in range(n):
            k = 0
            while a != b and a + k < n and b + k < n and found[a + k] == found[b + k]:
                k += 1
            longest[a] = max(longest[a], k)
    inside = lambda least, span: len({i for a, k in enumerate(longest) if k >= least for i in range(a, a + (span or k))})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": n,
        "word_chars": sum(map(len, found)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": inside(3, 3),
        "covered_words": inside(10, None),
        "longest_repeat": max([k for k in longest if k >= 3], default=0),
    }


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a a", "a a a", "a a a a", "a b c a b c", "x\n\nx\n x\n", "é<é> #é\r\né", "word " * 90]
    for size in (2, 3, 8, 40):
        for _ in range(12):
            one = [rng.choice("abcdefghijklmnopqrstuvwxyz"[:size]) * rng.choice([1, 1, 9]) for _ in range(rng.randrange(1, 70))]
            texts.append(rng.choice([" ", "\n"]).join(one + one[: rng.randrange(30)]))
    return texts


def test_figures_equal_a_plain_count():
    texts = odd_texts()
    found = text_figures(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {k: int(v[i]) for k, v in found.items()} == plain_figures(text or ""), text


def test_clean_prose_stays_and_repeats_go(spark):
    rng = random.Random(1)
    prose = [" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(2)]
    rows = [(1, prose[0], "x"), (None, prose[1], None), (3, f"{prose[0]} {prose[0]}", "x"), (4, None, "x"), (5, "short", "x"), (1, prose[0], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, prose[1]), (1, prose[0]), (1, prose[0])])
    verdicts = quality_figures(documents)
    assert sorted((r.doc_id or 0, r.kept) for r in verdicts.collect()) == [(0, True), (1, True), (1, True), (3, False), (4, False), (5, False)]
    assert keep_good_documents(documents.limit(0)).count() == 0


def test_many_short_repeats_are_enough_to_reject(spark):
    rng = random.Random(2)
    made_up = lambda n: " ".join(str(rng.randrange(10**9)) for _ in range(n))
    texts = []
    for passages in (2, 4):  # of 50 words, each twice in 1000 words
        twice = [made_up(50) for _ in range(passages)]
        texts.append(" ".join([*twice, made_up(1000 - 100 * passages), *reversed(twice)]))
    few, many = quality_figures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert (few.covered_words, few.longest_repeat, few.base_failed, few.kept) == (200, 50, False, True)
    assert (many.covered_words, many.longest_repeat, many.base_failed, many.kept) == (400, 50, False, False)
