"""Conversations as training text with a loss mask, written with Spark expressions only.

A run of turns with the same role is one block: ``<|role|>user<|text|>first<|text|>second<|end|>``. Strings that
would read as control strings inside a role or text get a backslash after their first character, one more than
they have, so that formatting can be undone exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What makes a bracket before it a control string, of this template or of other common ones.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"
#: Array elements that are handled together, so that no step copies or walks through all of a long conversation.
_CHUNK = 100


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where it is used for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(items: Column) -> Column:
    def cut(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_CHUNK))
        return F.transform(starts, lambda at: F.slice(array, at, _CHUNK))

    return _once(items, cut)


def _starts(sizes: Column) -> Column:
    """The sum of all sizes before each, first within chunks and then over them."""
    zero = F.array(F.lit(0))
    append = lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size))

    def joined(chunks: Column) -> Column:
        before = F.aggregate(chunks, zero, lambda sums, chunk: append(sums, F.element_at(chunk, -1)))
        moved = lambda chunk, start: F.transform(F.slice(chunk, 1, F.size(chunk) - 1), lambda at: at + start)
        return F.flatten(F.zip_with(chunks, F.slice(before, 1, F.size(chunks)), moved))

    return _once(F.transform(_chunks(sizes), lambda chunk: F.aggregate(chunk, zero, append)), joined)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss_spans`` with the start and length in characters
    of each text of ``trained_role`` in it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn, then
    role and text, null first; repeated rows are repeated turns. A null role or text is empty, and turns
    without a conv_id form one conversation.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    # A turn opens a block where the role before it differs, and closes one where the role after it does.
    roles, size = F.col("rows.role"), F.size("rows")
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), roles), 1, size)
    opens = F.zip_with("rows", before, lambda turn, role: F.struct(turn.role.alias("role"), turn.text.alias("text"), (~turn.role.eqNullSafe(role)).alias("opens")))

    def part(turn: Column, next_role: Column) -> Column:
        head = F.when(turn.opens, F.concat(F.lit("<|role|>"), escaped(turn.role), F.lit("<|text|>"))).otherwise("<|text|>")
        tail = F.when(turn.role.eqNullSafe(next_role), "").otherwise("<|end|>")
        return F.struct(head.alias("head"), escaped(turn.text).alias("text"), tail.alias("tail"), (turn.role == trained_role).alias("trained"))

    def span(part: Column, start: Column) -> Column:
        return F.when(part.trained, F.struct((start + F.char_length(part.head)).alias("start"), F.char_length(part.text).alias("length")))

    whole = lambda part: F.concat(part.head, part.text, part.tail)
    return (
        grouped.select("conv_id", F.zip_with(opens, F.slice(roles, 2, size), part).alias("parts"))
        .select("conv_id", "parts", F.transform("parts", whole).alias("texts"))
        .select(
            "conv_id",
            F.array_join("texts", "").alias("formatted"),
            F.array_compact(F.zip_with("parts", _starts(F.transform("texts", F.char_length)), span)).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns that were formatted, as an array of role and text."""
    blocks = F.transform(F.split(formatted, r"<\|end\|>"), lambda block: F.split(block, r"<\|text\|>"))

    def turns(block: Column) -> Column:
        role = unescaped(F.substr(F.element_at(block, 1), F.lit(len("<|role|>") + 1)))
        return F.transform(F.slice(block, 2, F.size(block)), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""

    def stretch(text: Column, spans: Column) -> Column:
        first, last = F.try_element_at(spans, F.lit(1)), F.try_element_at(spans, F.lit(-1))
        return F.struct(spans.alias("spans"), first.start.alias("start"), F.substr(text, first.start + 1, last.start + last.length - first.start).alias("text"))

    def read(part: Column) -> Column:
        return F.transform(part.spans, lambda s: unescaped(F.substr(part.text, s.start - part.start + 1, s.length)))

    stretches = _once(formatted, lambda text: F.transform(_chunks(loss_spans), lambda spans: stretch(text, spans)))
    return F.array_join(F.flatten(F.transform(stretches, read)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with digests of what can be read back from its formatted text.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` all text under the
    loss mask, of ``loss_chars`` characters.
    """
    formatted = format_conversations(turns)
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    found = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
