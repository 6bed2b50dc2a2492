"""Near-duplicate documents by MinHash, verified step by step and then exactly.

Documents with the same set of word shingles are one text. Texts whose signatures agree in a band are candidates. Their
signatures are compared a batch of hashes at a time: given the matches so far, the posterior probability that the
sets are similar enough is bounded, and a pair is dropped once it falls below the chosen miss probability. What is left is
compared on the full sets.

Links are looked for between texts that are not yet connected. First each text is compared with the first text of its
bands, which joins most of a large group at the cost of one comparison each. Texts with the same first text form a family;
the rest of a family is compared in one place, so its pairs are never written out. Last come the bands that still hold
several families and groups, compared in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.arrays import LOWER, NOT_SPACE, blocks, groups_of, hash_spans, mix, ranges, utf8, words
from lakeworks.llm.components import connected_components
from lakeworks.session import run_folder

BATCH = 25
#: Texts, and shingles in them, that are compared in one task; a larger family or band is split, and its parts meet in pairs.
PART_TEXTS = 4000
PART_SHINGLES = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """What counts as near: shingles of ``words`` words, and at least ``percent`` of the union in common.

    With 40 bands of 5 hashes, a pair at 80 % misses all bands with probability 1.3e-7. ``miss`` is the posterior
    probability of similarity under which a pair is dropped.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    miss: float = 1e-9


@lru_cache(maxsize=4)
def _factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 2**64, count, np.uint64) | np.uint64(1), rng.integers(0, 2**64, count, np.uint64)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words, or of all words where there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    found = hashes[: len(hashes) - size + 1]
    for k in range(1, size):
        found = mix(found, hashes[k : len(hashes) - size + 1 + k])
    found = np.sort(found)
    return found[np.append(True, found[1:] != found[:-1])]


def signature(found: np.ndarray, count: int) -> np.ndarray:
    """The upper half of the smallest value of each of ``count`` hash functions over a set."""
    factors, terms = _factors(count)
    least = np.full(count, 2**64 - 1, np.uint64)
    for start in range(0, len(found), 512):
        least = np.minimum(least, (found[start : start + 512, None] * factors + terms).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _sets(batch: pa.RecordBatch, column: int, size: int) -> Iterator[np.ndarray]:
    data, offsets = utf8(batch.column(column))
    data = LOWER[data]
    starts, ends, first = words(data, offsets, NOT_SPACE)
    hashes = hash_spans(data, starts, ends)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield shingles(hashes[a:b], size)


@lru_cache(maxsize=4)
def least_matches(rule: Similarity) -> np.ndarray:
    """For each number of hashes compared, the fewest matches with which a pair may still be similar enough.

    The prior is uniform, so after m matches in n hashes the similarity is Beta(m + 1, n - m + 1) distributed. Its upper
    tail at the threshold equals the probability of at most m successes in n + 1 draws.
    """
    from math import comb

    p, least = rule.percent / 100, []
    for n in range(1, rule.bands * rule.rows + 1):
        tail, m = 0.0, -1
        while tail < rule.miss and m < n:
            m += 1
            tail += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        least.append(m)
    return np.array([0, *least])


def may_be_similar(left: np.ndarray, right: np.ndarray, rule: Similarity) -> np.ndarray:
    """Compare rows of signatures, a batch of hashes at a time, dropping pairs on the way."""
    alive, matches, least = np.arange(len(left)), np.zeros(len(left), np.int64), least_matches(rule)
    for start in range(0, left.shape[1], BATCH):
        end = min(start + BATCH, left.shape[1])
        matches[alive] += (left[alive, start:end] == right[alive, start:end]).sum(axis=1)
        alive = alive[matches[alive] >= least[end]]
    kept = np.zeros(len(left), bool)
    kept[alive] = True
    return kept


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(left) + len(right) - len(np.union1d(left, right)) if len(left) and len(right) else 0
    return bool(common) and 100 * common >= percent * (len(left) + len(right) - common)


def _links_within(table: pa.Table, rule: Similarity) -> pa.Table:
    """Links that connect the groups in a table, each found on signatures and then on full sets.

    Texts with an equal ``met`` have been compared before.
    """
    ids, group, met = table["id"].to_numpy(), table["component"].to_numpy().copy(), table["met"].to_numpy()
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(ids), -1)
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    after = np.cumsum(sizes)
    number, distinct = groups_of(np.concatenate(sets))
    held, found = np.zeros(len(distinct), bool), []
    largest = np.bincount(np.unique(group, return_inverse=True)[1]).argmax()
    for row in np.flatnonzero(group != np.unique(group)[largest]).tolist():
        others = np.flatnonzero((group != group[row]) & (met != met[row]))
        others = others[may_be_similar(np.broadcast_to(signatures[row], (len(others), signatures.shape[1])), signatures[others], rule)]
        if not len(others):
            continue
        own = number[after[row] - sizes[row] : after[row]]
        held[own] = True
        theirs = sizes[others]
        common = np.add.reduceat(held[number[ranges(after[others] - theirs, theirs)]], np.cumsum(theirs) - theirs, dtype=np.int64)
        held[own] = False
        for near in others[100 * common >= rule.percent * (theirs + sizes[row] - common)].tolist():
            if group[near] != group[row]:  # not connected by a link just found
                found.append((ids[row], ids[near]))
                group[group == group[near]] = group[row]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicate_groups(documents: DataFrame, rule: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the size of its set, and the smallest id that links lead to, its own included.

    Words are parted by white space, and A-Z equal a-z. A document without words is linked with nothing. Rows that
    share an id are one node of the graph, with the links of each. Rows without an id are left out.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    hashes = rule.bands * rule.rows

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1):
            rows = []
            for found in _sets(block, 1, rule.words):
                least = signature(found, hashes)
                bands = least[: rule.bands * rule.rows].reshape(rule.bands, rule.rows).astype(np.uint64)
                keys = np.arange(rule.bands, dtype=np.uint64)
                for k in range(rule.rows):
                    keys = mix(keys, bands[:, k])
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), keys.view(np.int64), least.astype(np.uint16).tobytes()))
            sizes, digests, keys, signatures = zip(*rows)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())], names=["id", "size", "digest", "bands", "signature"])

    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text")).where("id IS NOT NULL")
    signed = stored(texts.mapInArrow(sign, "id long, size long, digest binary, bands array<long>, signature binary"), "signed")

    # The first document of each set stands for it.
    full = signed.where("size > 0")
    firsts = stored(full.groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    copies = full.select("id", "digest").join(firsts, "digest").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    chosen = full.join(firsts, (full["digest"] == firsts["digest"]) & (full["id"] == firsts["first"])).select("id", full["digest"], "bands", "signature").dropDuplicates(["digest"])
    banded = chosen.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    banded = stored(banded.join(shared.select("band", "first"), "band"), "bands")

    # What pairs are verified on: signatures and full sets of the candidates alone.
    candidates = banded.select("id").distinct()

    def collect_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1):
            found = [s.tobytes() for s in _sets(block, 1, rule.words)]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in found], pa.binary()), pa.array(found, pa.binary())], names=["id", "digest", "shingles"])

    size = (F.octet_length("shingles") / 8).cast("long").alias("size")
    sets = texts.join(candidates, "id", "left_semi").mapInArrow(collect_sets, "id long, digest binary, shingles binary")
    sides = stored(chosen.select("id", "digest", "signature").join(sets, ["id", "digest"]).select("id", "signature", "shingles", size).distinct(), "sets")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, hashes) for k in (2, 3)]
            at = np.flatnonzero(may_be_similar(*signatures, rule))
            as_set = lambda k, row: np.frombuffer(batch.column(k)[row].as_py(), np.uint64)
            linked = [row for row in at.tolist() if similar(as_set(4, row), as_set(5, row), rule.percent)]
            yield batch.select([0, 1]).take(pa.array(linked, pa.int64()))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        left, right = (sides.select(F.col("id").alias(s), F.col("signature").alias(f"signature_{s}"), F.col("shingles").alias(f"shingles_{s}")) for s in "ab")
        rows = pairs.join(left, "a").join(right, "b").select("a", "b", "signature_a", "signature_b", "shingles_a", "shingles_b")
        return stored(rows.mapInArrow(verify, "a long, b long"), name)

    stars = banded.where("id <> first").groupBy("id").agg(F.min("first").alias("b")).select(F.col("id").alias("a"), "b")
    links = linked(stars, "star-links")
    groups = stored(connected_components(links), "star-groups")

    def compare(table: pa.Table) -> pa.Table:
        return _links_within(table, rule)

    def links_within(members: DataFrame, name: str) -> DataFrame:
        """Links between texts of different components and ``met`` that are in one ``place``."""
        share = F.greatest(F.count("*") / PART_TEXTS, F.sum("size") / PART_SHINGLES)
        ends = [f(c).alias(f"{n}_{c}") for c in ("component", "met") for n, f in (("low", F.min), ("high", F.max))]
        sizes = members.join(sides.select("id", "size"), "id").groupBy("place").agg(F.ceil(share).cast("int").alias("parts"), *ends)
        parts = sizes.where("low_component < high_component AND low_met < high_met").select("place", "parts")
        # Of a place in several parts, each part meets each other one and itself.
        own, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        dealt = members.join(parts, "place").select("place", "id", "component", "met", own.alias("part"), other.alias("other"))
        meeting = dealt.select("place", "id", "component", "met", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
        return stored(meeting.join(sides, "id").groupBy("place", "p", "q").applyInArrow(compare, "a long, b long"), name)

    families = stored(banded.groupBy("id").agg(F.min("first").alias("family")), "families")
    component = F.coalesce("component", "id").alias("component")
    members = families.join(groups, "id", "left").select(F.col("family").alias("place"), "id", component, F.col("id").alias("met"))
    links = links.unionByName(links_within(members, "family-links"))
    groups = stored(connected_components(links), "family-groups")

    members = banded.join(families, "id").join(groups, "id", "left").select(F.col("band").alias("place"), "id", component, F.col("family").alias("met"))
    links = links.unionByName(links_within(stored(members, "placed"), "band-links")).unionByName(copies)
    groups = connected_components(links).withColumnRenamed("id", "node")
    result = signed.join(groups, signed.id == groups.node, "left")
    return result.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, rule: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that links lead from to a smaller id; rows without an id stay, and of rows that
    repeat an id, all or none do."""
    groups = near_duplicate_groups(documents, rule, id_column, text_column)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(gone, documents[id_column] == gone["_gone"], "left_anti")
