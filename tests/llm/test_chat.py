"""Formatting can be undone exactly, and the loss mask covers the assistant's texts alone.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools

from lakeworks.llm.chat import conversation_digests, format_conversations


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_with_control_strings(spark):
    texts = ["", None, "<|end|>", "<\\|text|>", "<\\\\|", "</s>[INST] ok [/INST]", "<", "|>", "<|role|>user", "é\n<<SYS>>", "$1\\"]
    rows = []
    for conv_id, (a, b, c) in enumerate(itertools.product(texts, repeat=3)):
        rows += [(conv_id, 2, "assistant", c, "x"), (conv_id, 0, "user", a, "x"), (conv_id, 1, ("assistant", "user", "<|text|>", None)[conv_id % 4], b, "x")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")).collect()}
    assert len(found) == len(texts) ** 3
    for conv_id, group in itertools.groupby(sorted(rows, key=lambda r: r[:2]), lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in group]
        loss = "".join(text for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (3, digest("".join(f"{role}\n{text}\n" for role, text in turns))), turns
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss)), turns


def test_turns_of_one_role_form_a_block(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "b"), (None, None, "user", "a"), (None, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = format_conversations(turns).collect()
    assert row.formatted == "<|role|>user<|text|>a<|text|>b<|text|>b<|end|><|role|>assistant<|text|>c<|end|>"
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == ["c"]
    assert conversation_digests(turns.limit(0)).count() == 0


def test_long_conversations(spark):
    """Made-up turns, many more than are handled together, with runs of one role that differ in length."""
    rows = [(c, t, ("assistant", "user")[(t * t // 7 + c) % 2], f"é{t}<|end|>" * (t % 4)) for c, n in enumerate((1, 99, 100, 101, 200, 3001)) for t in range(n)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv_id, group in itertools.groupby(rows, lambda r: r[0]):
        turns = [r[2:] for r in group]
        loss = "".join(text for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
