"""The whole pipeline on small made-up documents: what goes, what stays, and in which order it is stored."""

from __future__ import annotations

import os
import random

import pytest

from lakeworks.session import run_folder

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_documents_to_token_files(spark):
    import corpus_pipeline

    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clean = {i: text(120) for i in range(300)}
    leaked = text(30)
    copies = {1000: clean[3], 1001: clean[4] + " end"}
    bad = {2000: "too short", 2001: "same words again " * 60, 2002: None}
    leaks = {3000: f"{text(70)} {leaked} {text(70)}"}
    folder = run_folder(spark, "pipeline-test")
    rows = [(i, t, "en", "web" if i % 10 else "books", len(t or "")) for i, t in {**clean, **copies, **bad, **leaks}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    ids = [r.doc_id for r in found]
    kept = {*clean, *leaks}
    assert set(ids) == kept
    assert all(ids.count(i) <= 2 for i in kept) and len(ids) > len(kept)
    # Every document is read once before one is read again, and the order is not that of the ids.
    assert set(ids[: len(kept)]) == kept and ids[: len(kept)] != sorted(kept)
    lengths = {r.doc_id: r.n_tokens for r in found}
    # The leaked 30 of 170 words are gone; the others have 120.
    assert lengths[3000] < 1.3 * sum(lengths[i] for i in clean) / len(clean)
