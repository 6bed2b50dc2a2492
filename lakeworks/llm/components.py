"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id reachable from it, ``component``, for every id in ``links`` (columns a and b).

    Each round links every node's neighbours to the smallest of them, first the larger ones and then the smaller
    ones, until each node is linked with the smallest of its component alone. Only links go through the shuffle, a round's
    result is stored in the shared folder, and a node with many links is reduced by partial minima.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(edges: DataFrame) -> DataFrame:
        """Edges (node, near) become edges from each near to the smallest of the node and its neighbours."""
        least = edges.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        return edges.join(least, "node")

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    edges, before, rounds = stored(edges, "0"), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = star(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        linked = star(large)
        small = linked.select(F.col("near").alias("node"), F.col("least").alias("near")).unionByName(linked.select("node", F.col("least").alias("near")))
        rounds += 1
        edges = stored(small.where("node <> near").distinct(), str(rounds))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("near").alias("id")).distinct()
    return edges.select(F.col("node").alias("id"), F.col("near").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))
