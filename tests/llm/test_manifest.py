"""Roots and proofs against a plain tree; a changed record no longer leads to the root."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from lakeworks.llm.manifest import FANOUT, folded, manifest, proof_digest, record_digest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a list of digests, and what stands beside each node on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = nodes[k - k % FANOUT : k - k % FANOUT + FANOUT]
            proofs[leaf] += run[: k % FANOUT] + run[k % FANOUT + 1 :]
            at[leaf] = k // FANOUT
        nodes = [digest(*nodes[k : k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
    return nodes[0], proofs


def test_roots_and_proofs(spark):
    sizes = {None: 3, "": 1, "a": 65, "b": 8, "é": 9, **{f"group {k}": 1 for k in range(10)}}
    rows = [(None if k == 2 else k // 2, group, f"{group} {k}" if k % 5 else None, "x") for group, size in sizes.items() for k in range(size)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, text string, node string")
    leaf = record_digest(*[F.col(c) for c in ("doc_id", "lang", "text")])
    changed = record_digest(F.col("doc_id"), F.col("lang"), F.upper("text"))
    found = manifest(records.select("*", leaf.alias("leaf"), changed.alias("changed")), keep=["lang", "changed", "node"])
    found = found.select("*", proof_digest(F.col("proof")).alias("proof_sha256"), folded(F.col("leaf"), F.col("proof")).alias("again"), folded(F.col("changed"), F.col("proof")).alias("other"))

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, group, text, _ in rows:
        groups.setdefault(group, []).append((doc_id is not None, doc_id or 0, digest(field(doc_id), field(group), field(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    expected = {
        (g, leaf, trees[g][0], root, digest(*trees[g][1][k], *upper[n]))
        for n, g in enumerate(order)
        for k, (*_, leaf) in enumerate(sorted(groups[g]))
    }
    result = found.collect()
    assert len(result) == len(rows)
    assert {(r.lang, r.leaf, r.subroot, r.root, r.proof_sha256) for r in result} == expected
    assert all(r.again == root and r.node == "x" for r in result)
    assert all((r.other == root) == (r.changed == r.leaf) for r in result)
    assert {r.changed == r.leaf for r in result} == {True, False}


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(5, None, "f" * 64)], "doc_id long, lang string, leaf string")
    (row,) = manifest(one).collect()
    assert (row.doc_id, row.leaf, row.subroot, row.root, row.proof) == (5, "f" * 64, "f" * 64, "f" * 64, [])
    assert manifest(one.limit(0)).count() == 0
