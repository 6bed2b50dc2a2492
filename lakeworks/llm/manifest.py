"""A manifest of a dataset by which every record can be checked alone.

Each record has a digest. Digests in order are joined in runs into the digest above them, up to one root. Whoever holds
the root can check a record with the digests beside its way to the root, its proof, and needs no other record.

A level is one aggregation: the digests of a run are spread over as many columns as a run has slots. All columns
together make the digest above, and all but a record's own are its part of the proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.ordering import numbered
from lakeworks.session import run_folder

FANOUT = 8
_STEPS = "array<struct<before: string, after: string>>"


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def record_digest(*values: Column) -> Column:
    """The digest of a record: each value with its length in bytes, so that no two records read alike; null is a dash."""
    marked = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return digest(*marked)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step.before, below, step.after))


def proof_digest(proof: Column) -> Column:
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _levels(nodes: DataFrame, most: int, folder: str) -> list[DataFrame]:
    """The stored runs of each level, from the lowest up.

    ``nodes`` has tree, place, n (nodes of the tree on this level) and node, a struct with the digest. The last level has one
    row for each tree. A tree that has one node left passes it on as it is.
    """
    spark, levels = nodes.sparkSession, []
    while not levels or most > 1:
        slot, run = F.col("place") % FANOUT, F.floor(F.col("place") / FANOUT)
        slots = [F.max(F.when(slot == k, F.col("node"))).alias(f"slot{k}") for k in range(FANOUT)]
        runs = nodes.groupBy("tree", run.alias("place"), "n").agg(*slots)
        above = F.when(F.col("n") > 1, F.sha2(F.concat_ws("", *[F.col(f"slot{k}.digest") for k in range(FANOUT)]), 256))
        runs.withColumn("digest", F.coalesce(above, "slot0.digest")).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        most = -(-most // FANOUT)
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"), F.struct("digest").alias("node"))
    return levels


def _nodes_below(runs: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of a level with its proof, given the proofs of the nodes above: tree, place, node, proof, and the rest of ``above``."""
    text = [F.coalesce(F.col(f"slot{k}.digest"), F.lit("")) for k in range(FANOUT)]
    step = lambda k: F.struct(F.concat(F.lit(""), *text[:k]).alias("before"), F.concat(F.lit(""), *text[k + 1 :]).alias("after"))
    child = lambda k: F.when(F.col(f"slot{k}").isNotNull(), F.struct(F.lit(k).alias("k"), F.col(f"slot{k}").alias("node"), step(k).alias("step")))
    children = F.explode(F.array_compact(F.array(*[child(k) for k in range(FANOUT)]))).alias("child")
    more = [c for c in above.columns if c not in ("tree", "place", "proof", "node")]
    joined = runs.join(above.select("tree", "place", "proof", *more), ["tree", "place"])
    own = F.when(F.col("n") > 1, F.array("child.step")).otherwise(F.array().cast(_STEPS))
    spread = joined.select("tree", "place", "n", "proof", *more, children)
    return spread.select("tree", (F.col("place") * FANOUT + F.col("child.k")).alias("place"), F.col("child.node").alias("node"), F.concat(own, "proof").alias("proof"), *more)


def _trees(leaves: DataFrame, most: int, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """The top of each tree (tree, digest), and the levels below it."""
    levels = _levels(leaves, most, folder)
    return levels[-1].select("tree", "digest"), levels


def manifest(records: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """One row per record: the columns ``order`` and ``keep``, and leaf, subroot, root and proof.

    Each group has a tree of its own over its records in ascending order, and a top tree joins the groups' roots in
    ascending order of the group; null comes first in both. Records that are equal in ``order`` follow each other by
    digest, so that repeated rows give the same root wherever they stood. The proof lists what stands before and after at each
    step to the root; a tree of a single node has none.
    """
    spark, folder = records.sparkSession, run_folder(records.sparkSession, "manifest")
    carried = F.struct(F.col(f"`{leaf}`").alias("digest"), F.struct(F.col(f"`{order}`"), *[F.col(f"`{c}`") for c in keep]).alias("record"))
    rows = records.select(F.col(f"`{group}`").alias("group"), carried.alias("node"))
    by = [F.asc_nulls_first("group"), F.asc_nulls_first(F.col("node.record").getField(order)), F.asc("node.digest")]
    placed = numbered(rows, by)

    # One row for each group, in order: its number, where it starts and its size.
    groups = numbered(placed.groupBy("group").agg(F.min("position").alias("start"), F.count("*").alias("n")), [F.asc("start")], "tree")
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    leaves = placed.join(groups, placed.group.eqNullSafe(groups.group)).select("tree", (F.col("position") - F.col("start")).alias("place"), "n", "node")

    tops, levels = _trees(leaves, largest, f"{folder}/records")
    subroots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).alias("n"), F.struct("digest").alias("node"))
    root, upper = _trees(subroots, n_groups, f"{folder}/groups-above")
    way = root.select("tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("root"), F.array().cast(_STEPS).alias("proof"))
    for runs in reversed(upper):
        way = _nodes_below(runs, way)
    way = way.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "root", F.col("node.digest").alias("subroot"), "proof")
    for runs in reversed(levels):
        way = _nodes_below(runs, way)
    return way.select("node.record.*", F.col("node.digest").alias("leaf"), "subroot", "root", "proof")
