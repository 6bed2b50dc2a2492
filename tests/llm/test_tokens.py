"""Token counts and token files against direct encoding of every text."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from lakeworks.llm.arrays import utf8
from lakeworks.llm.token_counts import token_counts
from lakeworks.llm.token_files import TokenFileReader, read_token_files, write_token_files
from lakeworks.llm.tokens import encoder
from lakeworks.session import run_folder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", "The", "it's", "can't,", "don'", "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "é", "é", "ÉCOLE", "Σας", "ΑΣ", " ", "\u0085", "\n", "\t ", " ", "12a", "a1!b", "日本", "x" * 500, "̀", "ﬁ", "İ", "a|b", "q\x00r", "\x1c"]
    return [None, "", " ", *parts, *("".join(rng.choices([*parts, " "], k=rng.randrange(1, 40))) for _ in range(400))]


def direct(texts: list[str | None], path: str = WORDS) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    texts, path = odd_texts(), os.path.join(FOLDER, name)
    for part in (texts, texts[:3], [], texts[::-1]):
        ids, offsets = encoder(path).encode(*utf8(pa.array(part, pa.string())))
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == direct(part, path)


def test_counts_and_cache(spark):
    texts = odd_texts()
    rows = [(i if i % 50 else None, x, "x") for i, x in enumerate([*texts, *texts[:40]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    cache = run_folder(spark, "token-cache-test")
    expected = sorted((r[0] or 0, len((r[1] or "").encode()), len(ids), len(ids) > 9) for r, ids in zip(rows, direct([r[1] for r in rows])))
    for _ in range(2):
        found = token_counts(documents, cache, WORDS, limit=9).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in found) == expected
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("digest").distinct().count() <= len(texts)
    assert token_counts(documents.limit(0), cache, WORDS).count() == 0


def test_files_hold_every_document_in_order(spark):
    texts = odd_texts()
    rows = [(None if i == 7 else (i * 37) % 401, x, "x") for i, x in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = write_token_files(documents, run_folder(spark, "token-files-test"), WORDS, end_token=1)
    found = read_token_files(files).collect()
    ids = {}
    for (doc_id, *_), tokens in zip(rows, direct(texts), strict=True):
        tokens = np.array([*tokens, 1], "<u4")
        ids.setdefault(doc_id, []).append((len(tokens), zlib.crc32(tokens)))
    assert {k: sorted(v) for k, v in ids.items()} == {k: sorted((r.n_tokens, r.ids_crc32) for r in found if r.doc_id == k) for k in ids}
    at = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens
    order = [-1 if r.doc_id is None else r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert order == sorted(order)
    assert read_token_files(write_token_files(documents.limit(0), run_folder(spark, "token-files-test"), WORDS, end_token=1)).count() == 0


def test_damage_is_found_and_other_documents_stay_readable(spark, tmp_path):
    documents = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string").coalesce(1)
    (row,) = write_token_files(documents, f"{tmp_path}/{uuid.uuid4().hex}", WORDS, end_token=1).collect()
    raw = bytearray(open(row.path, "rb").read())
    raw[10] ^= 1  # damaged on purpose
    copy = tmp_path / "damaged.zst"
    copy.write_bytes(raw)
    with fs.LocalFileSystem().open_input_file(str(copy)) as stream:
        reader = TokenFileReader(stream)
        with pytest.raises(Exception, match="damaged|decompress"):
            reader.tokens(0)
        assert reader.tokens(1).tolist() == [*direct(["three"])[0], 1]


def test_files_follow_a_given_order(spark):
    documents = spark.createDataFrame([(i, f"text {i}", (i * 7919) % 1000) for i in range(1000)], "doc_id long, text string, place long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = write_token_files(documents, run_folder(spark, "token-files-test"), WORDS, end_token=1, order=[documents.place])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files.count() > 1
    found = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [(r.doc_id * 7919) % 1000 for r in found] == list(range(1000))
