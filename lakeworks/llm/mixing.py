"""Mixing sources by temperature, without dropping a document.

A source's weight is its share of all tokens to a power. At power 1 sources mix as they come; at 0 they weigh the
same. The power is bisected to the smallest one at which no source repeats more than allowed, or to a given entropy.

Weights become whole passes over each source and a part of one more. That part takes blocks of documents in an
order drawn from a hash until the source's token budget is met; inside the last block it takes documents the same
way. The cuts are one row per source, so finding them moves no text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import run_folder

#: Documents in a block, on average.
BLOCK_DOCUMENTS = 1000


def bisect_power(fits: Callable[[float], bool]) -> float:
    """The smallest power in [0, 1] that fits, for a condition that holds from some power on."""
    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mixing_weights(tokens: dict[str, int], max_repeats: float | None = None, target_entropy: float | None = None) -> dict[str, float]:
    """A weight for each source; they add up to 1.

    ``max_repeats`` limits how often any source is passed when the least repeated one is passed once.
    ``target_entropy``, in bits, is met from above and is reached exactly where some power in [0, 1] gives it.
    Sources without tokens weigh nothing.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    full = {source: n for source, n in tokens.items() if n > 0}
    total = math.fsum(full.values())

    def weights(power: float) -> dict[str, float]:
        raised = {source: (n / total) ** power for source, n in full.items()}
        scale = math.fsum(raised.values())
        return {source: x / scale for source, x in raised.items()}

    def fits(power: float) -> bool:
        found = weights(power)
        if target_entropy is not None:
            return -math.fsum(w * math.log2(w) for w in found.values()) <= target_entropy
        passes = [w / full[source] for source, w in found.items()]
        return max(passes) <= max_repeats * min(passes) * (1 + 1e-12)

    return dict.fromkeys(tokens, 0.0) | (weights(bisect_power(fits)) if full else {})


def word_count(text: Column) -> Column:
    """Words between white space, as a measure of tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\t-\r ]+")), F.lit(0)).cast("long")


def _drawn(*columns: Column) -> Column:
    return F.xxhash64(F.lit("mixing"), *columns)


def _permutation(source: Column, doc_id: Column) -> dict[str, Column]:
    """The columns to sort a mixture by: passes in turn, in each the blocks of all sources mixed, and documents mixed inside a block."""
    turn = F.col("pass")
    return {"pass": turn, "block_order": _drawn(turn, source, F.col("block")), "document_order": _drawn(turn, doc_id)}


def mix_sources(
    documents: DataFrame,
    max_repeats: float | None = None,
    target_entropy: float | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``documents``, each as often as its source's weight asks and at least once, sorted as they are to be read.

    The token budget is the least at which every source is passed once, so nothing is lost. Null sources form one
    source; sources without a word are passed once. Rows that share an id stay or repeat together. Columns and
    their names stay; the copies of a row are equal. ``max_repeats`` and ``target_entropy`` are those of
    :func:`mixing_weights`. One row per source goes through the driver.
    """
    mixed = _mixed(documents, max_repeats, target_entropy, id_column, source_column, text_column)
    doc_id, source = (F.col(f"_{documents.columns.index(c)}") for c in (id_column, source_column))
    ordered = mixed.orderBy(*_permutation(source, doc_id).values())
    return ordered.select(*[F.col(f"_{k}").alias(c) for k, c in enumerate(documents.columns)])


def stored_order() -> list[Column]:
    """The order in which the rows of Parquet files were written, for rows read from them."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def mixing_order(documents: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mixture as a reading order: one row for each time a document is read.

    ``pass`` counts from 0; sorting by pass, block_order and document_order gives the permutation.
    """
    mixed = _mixed(documents, max_repeats, target_entropy, id_column, source_column, text_column)
    doc_id, source = (F.col(f"_{documents.columns.index(c)}") for c in (id_column, source_column))
    return mixed.select(
        doc_id.alias("doc_id"),
        source.alias("source"),
        *[column.alias(name) for name, column in _permutation(source, doc_id).items()],
        "source_weight",
        "source_repeats",
    )


def _mixed(documents: DataFrame, max_repeats, target_entropy, id_column: str, source_column: str, text_column: str) -> DataFrame:
    spark = documents.sparkSession
    source, doc_id = F.col(f"`{source_column}`"), F.col(f"`{id_column}`")
    folder = run_folder(spark, "mixing")
    documents.select(source.alias("source"), doc_id.alias("doc_id"), word_count(F.col(f"`{text_column}`")).alias("tokens")).write.parquet(folder)
    counted = spark.read.parquet(folder)

    sources = counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")).collect()
    tokens = {row.source: row.tokens for row in sources}
    weights = mixing_weights(tokens, max_repeats, target_entropy)
    budget = max((n / weights[s] for s, n in tokens.items() if n), default=0.0)
    rows = []
    for row in sources:
        repeats = max(1.0, weights[row.source] * budget / row.tokens) if row.tokens else 1.0
        passes = math.floor(repeats + 1e-9)
        rest = max(0, round((repeats - passes) * row.tokens))
        rows.append((row.source, weights[row.source], repeats, passes, rest, math.ceil(row.docs / BLOCK_DOCUMENTS)))
    schema = f"source {counted.schema['source'].dataType.simpleString()}, source_weight double, source_repeats double, passes long, rest long, blocks long"
    plan = spark.createDataFrame(rows, schema)

    # The last pass: whole blocks below the cut, and of the block at the cut the documents up to a second cut.
    block = F.pmod(_drawn(F.col("doc_id")), F.col("blocks"))
    placed = counted.join(F.broadcast(plan), counted.source.eqNullSafe(plan.source)).select(
        plan.source, "doc_id", "tokens", "passes", "rest", block.alias("block"), _drawn(F.col("passes"), plan.source, block).alias("block_order"), _drawn(F.col("passes"), F.col("doc_id")).alias("document_order")
    )
    before = lambda *keys, by: F.coalesce(F.sum("tokens").over(Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = placed.where("rest > 0").groupBy("source", "block", "block_order", "rest").agg(F.sum("tokens").alias("tokens"))
    cut = (
        sizes.withColumn("before", before("source", by=["block_order", "block"]))
        .where("before < rest AND before + tokens >= rest")
        .select(F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), F.col("before").alias("cut_before"), F.col("block_order").alias("cut_order"))
    )
    inside = placed.join(F.broadcast(cut), placed.source.eqNullSafe(cut.cut_source) & (placed.block == cut.cut_block))
    last = (
        inside.groupBy("source", "document_order", "rest", "cut_before", "cut_order", "cut_block").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", before("source", by=["document_order"]))
        .where("cut_before + before < rest")
        .groupBy("source", "cut_order", "cut_block").agg(F.max("document_order").alias("cut_document"))
    )
    cuts = {row.source: row for row in last.collect()}
    closed = [(*r, *((c.cut_order, c.cut_block, c.cut_document) if (c := cuts.get(r[0])) else (None, None, None))) for r in rows]
    plan = spark.createDataFrame(closed, schema + ", cut_order long, cut_block long, cut_document long").withColumnRenamed("source", "plan_source")

    # Numbered names cannot clash with those of the plan.
    row = documents.toDF(*[f"_{k}" for k in range(len(documents.columns))])
    row_id, row_source = (F.col(f"_{documents.columns.index(c)}") for c in (id_column, source_column))
    block = F.pmod(_drawn(row_id), F.col("blocks"))
    order = F.struct(_drawn(F.col("passes"), F.col("plan_source"), block), block)
    cut_at = F.struct(F.col("cut_order"), F.col("cut_block"))
    more = F.col("cut_order").isNotNull() & ((order < cut_at) | ((order == cut_at) & (_drawn(F.col("passes"), row_id) <= F.col("cut_document"))))
    joined = row.join(F.broadcast(plan), row_source.eqNullSafe(F.col("plan_source")))
    times = F.sequence(F.lit(0).cast("long"), F.col("passes") - 1 + more.cast("long"))
    return joined.select(*row.columns, "source_weight", "source_repeats", block.alias("block"), F.explode(times).alias("pass"))
