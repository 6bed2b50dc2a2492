"""Passages that repeat across documents, found by merging Burrows-Wheeler transforms.

Only stretches of text whose anchor occurs in two documents or more can repeat, so only those segments are gathered,
each distinct one once. A bucket holds all segments of its anchors. It sorts the suffixes of small runs of segments,
and merges the runs' transforms by refining one interleaving: after h rounds suffixes are ordered by their first h
bytes. After as many rounds as a passage has bytes, the intervals of equal prefixes are the repeated passages, and no
suffix has been sorted again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.anchors import GRAM, segments
from lakeworks.llm.arrays import blocks, groups_of, hash_spans, mix, ranges, utf8
from lakeworks.llm.exchange import by_bucket, packed, shard_count, shard_of, table_of, unpacked

#: Bytes of the shortest passage that counts. A segment has at most 32 stretches up to this length.
PASSAGE_BYTES = 50
#: Bytes of segments whose suffixes are sorted together before merging.
RUN_BYTES = 1 << 18
NO_ID = 2**63 - 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a text in order; its last symbol is smaller than any other."""
    n = len(symbols)
    rank, bits, length = symbols.astype(np.uint64), max(1, int(symbols.max()).bit_length()), 1
    while 2 * length * bits <= 64:  # the first key packs as many symbols as fit
        rank = (rank << np.uint64(bits * length)) | np.append(rank[length:], np.zeros(min(length, n), np.uint64))[:n]
        length *= 2
    order = np.argsort(rank)
    key, at = rank[order], np.arange(n)
    rank = np.empty(n, np.int64)
    while True:
        # ``at`` are the places in the order that are still open, ``key`` tells their suffixes apart.
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        rank[order[at]] = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
        at = at[~(new & np.append(new[1:], True))]
        if not len(at):
            return order
        rows = order[at]
        key = (rank[rows] << 31) | np.where(rows + length < n, rank[np.minimum(rows + length, n - 1)] + 1, 0)
        by = np.argsort(key)
        order[at], key = rows[by], key[by]
        length *= 2


def merged_intervals(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms into the order of their suffixes' first ``depth`` symbols.

    Returns the rows of the transforms, numbered one transform after the other, in merged order, and the number
    of the interval each lies in: suffixes in one interval have a common prefix of ``depth`` symbols. Suffixes that are
    alone in their interval may be missing.
    """
    symbols = np.concatenate(transforms)
    longer, start = np.empty(len(symbols), np.int64), 0  # the row of the suffix with one more symbol in front
    for transform in transforms:
        longer[start + np.argsort(transform, kind="stable")] = np.arange(start, start + len(transform))
        start += len(transform)
    # A place holds a row and the symbol in front of it in one number, so that a round looks up both at once.
    bits = 8 * symbols.itemsize
    kind = np.uint32 if len(symbols) < 1 << (32 - bits) else np.uint64
    places = (np.arange(len(symbols)).astype(kind) << kind(bits)) | symbols
    following = places[longer]
    interval = np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        # Sorting by the symbol in front, and only by it, orders the suffixes by one symbol more.
        front = places.astype(symbols.dtype)
        order = np.argsort(front, kind="stable")
        front, interval, places = front[order], interval[order], following[places[order] >> kind(bits)]
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = (front[1:] != front[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new[:-1], dtype=np.int32)
        # A suffix without an equal has none either with more symbols in front.
        shared = ~(new[:-1] & new[1:])
        if 8 * np.count_nonzero(shared) < 7 * len(shared):
            interval, places = interval[shared], places[shared]
    return (places >> kind(bits)).astype(np.int64), interval


def repeated_stretches(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, size: int = PASSAGE_BYTES) -> np.ndarray:
    """For each segment, a bit for each of its stretches of ``size`` bytes that a smaller document has too."""
    lengths = np.diff(offsets)
    masks = np.zeros(len(lengths), np.uint32)
    if not len(lengths):
        return masks
    starts = np.searchsorted(offsets[:-1], np.arange(0, offsets[-1], RUN_BYTES))
    cuts = starts[np.append(True, starts[1:] != starts[:-1])].tolist()
    kind = np.uint8 if data.max() < 254 else np.uint16  # UTF-8 leaves room for two more symbols
    transforms, position, owner = [], [], []
    for a, b in zip(cuts, [*cuts[1:], len(lengths)], strict=True):
        # Each segment ends with symbol 1 and the run with symbol 0; bytes come after both.
        size_of = lengths[a:b] + 1
        text = np.ones(int(size_of.sum()) + 1, kind)
        ends = np.cumsum(size_of)
        text[ranges(ends - size_of, lengths[a:b])] = data[offsets[a] : offsets[b]].astype(kind) + kind(2)
        text[-1] = 0
        order = suffix_order(text)
        transforms.append(text[order - 1])
        segment = np.append(np.repeat(np.arange(b - a), size_of), b - a - 1)[order]
        owner.append((segment + a).astype(np.int32))
        position.append((order - (ends - size_of)[segment]).astype(np.int32))
    rows, interval = merged_intervals(transforms, size)
    owner, position = np.concatenate(owner)[rows], np.concatenate(position)[rows]
    whole = np.flatnonzero(position + size <= lengths[owner])
    interval, owner, position = interval[whole], owner[whole], position[whole]
    if len(whole):
        new = np.append(True, interval[1:] != interval[:-1])
        first = np.minimum.reduceat(docs[owner], np.flatnonzero(new))[np.cumsum(new) - 1]
        hit = first < docs[owner]
        np.bitwise_or.at(masks, owner[hit], np.uint32(1) << position[hit].astype(np.uint32))
    return masks


def _shared_context(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Segments that have enough bytes in common with another, before or after their anchor, to share a stretch."""
    spare = PASSAGE_BYTES - GRAM
    shared = np.zeros(len(starts), bool)
    for a, b in ((at - spare // 2, at), (at + GRAM, at + GRAM + spare - spare // 2 + 1)):
        rows = np.flatnonzero((a >= starts) & (b <= ends))
        if len(rows):
            group, _ = groups_of(mix(hash_spans(data, a[rows], b[rows]), anchor[rows]))
            shared[rows[np.bincount(group)[group] > 1]] = True
    return shared


def _found(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Block by block: ids, bytes and offsets of the texts, and first stretch, last stretch, anchor's place and anchor of the segments."""
    for block in blocks(table.to_batches(), "text", 1 << 20):
        ids = block.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        data, offsets = utf8(block.column("text"))
        yield ids, data, offsets, *segments(data, offsets, PASSAGE_BYTES)


def _shared_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a shard, sorted, and whether each occurs in documents of different ids."""
    anchors, docs = [], []
    for ids, _, offsets, first, _, _, anchor in _found(table):
        anchors.append(anchor)
        docs.append(ids[np.searchsorted(offsets, first, "right") - 1])
    anchor, doc = np.concatenate([np.empty(0, np.uint64), *anchors]), np.concatenate([np.empty(0, np.int64), *docs])
    order = np.argsort(anchor)
    anchor, doc = anchor[order], doc[order]
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
    if not len(starts):
        return anchor, np.empty(0, bool)
    return anchor[starts], np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its size, what was removed, and the remaining bytes as ``kept``.

    Removed is every byte in a stretch of ``PASSAGE_BYTES`` that also starts in a document with a smaller id. All texts are
    judged as they came. A null text is empty; a null id counts as greater than any other; rows that share an id do not
    count as each other's copies, and each gets a row. The first document with a passage keeps it.
    """
    text, key = F.coalesce(F.col(f"`{text_column}`"), F.lit("")), F.col(f"`{id_column}`").cast("long")
    shards = shard_count(documents, text)
    sharded = documents.select(key.alias("id"), text.alias("text"), shard_of(key, text, shards).alias("shard")).groupBy("shard")

    def send(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        anchors, shared = _shared_anchors(table)
        rows = [(b, packed(anchors[at]), np.packbits(shared[at]).tobytes()) for b, at in by_bucket(anchors, shards)]
        return table_of(_ANCHORS, [(b, key[0].as_py(), keys, flags) for b, keys, flags in rows])

    def answer(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys = [unpacked(raw) for raw in table["keys"].to_pylist()]
        flags = [np.unpackbits(np.frombuffer(raw, np.uint8), count=len(k)).astype(bool) for raw, k in zip(table["flags"].to_pylist(), keys, strict=True)]
        group, _ = groups_of(np.concatenate(keys))
        repeated = (np.bincount(group) > 1)[group] | np.concatenate(flags)
        parts = np.split(repeated, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"shard": table["shard"], "bucket": table["bucket"], "repeated": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})

    answers = sharded.applyInArrow(send, "bucket int, shard int, keys binary, flags binary").groupBy("bucket").applyInArrow(answer, "shard int, bucket int, repeated binary")

    def gather(key: tuple[pa.Scalar], table: pa.Table, replies: pa.Table) -> pa.Table:
        anchors, _ = _shared_anchors(table)
        reply = dict(zip(replies["bucket"].to_pylist(), replies["repeated"].to_pylist(), strict=True))
        repeated = np.zeros(len(anchors) + 1, bool)
        for b, at in by_bucket(anchors, shards):
            repeated[at] = np.unpackbits(np.frombuffer(reply[b], np.uint8), count=len(at)).astype(bool)
        found = []
        for ids, data, offsets, first, last, place, anchor in _found(table):
            at = np.flatnonzero(repeated[np.searchsorted(anchors, anchor)])
            found.append(_distinct(anchor[at], ids[np.searchsorted(offsets, first[at], "right") - 1], place[at] - first[at], data, first[at], last[at] + PASSAGE_BYTES))
        found = _distinct(*_joined(found))
        bucket = (found[0] % np.uint64(shards)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = [(int(bucket[at[0]]), key[0].as_py(), *_packed_segments(at, *found)) for at in np.split(order, cuts) if len(at)]
        return table_of(_SEGMENTS, rows)

    gathered = sharded.cogroup(answers.groupBy("shard")).applyInArrow(gather, "bucket int, shard int, anchors binary, docs binary, places binary, lengths binary, bytes binary")

    def settle(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sent = [_unpacked_segments(*(table[name][k].as_py() for name in _SEGMENTS.names[2:])) for k in range(table.num_rows)]
        sizes = [len(s[0]) for s in sent]
        anchor, doc, place, data, starts, ends = _joined(sent)
        digest = mix(hash_spans(data, starts, ends), anchor)
        group, sample = groups_of(digest)
        first = np.full(len(sample), NO_ID, np.int64)
        np.minimum.at(first, group, doc)
        # A segment that is alone with its anchor repeats as a whole or not at all.
        a, b = starts[sample], ends[sample]
        several = np.flatnonzero(_shared_context(data, a, b, a + place[sample], anchor[sample]))
        a, lengths = a[several], b[several] - a[several]
        masks = np.zeros(len(sample), np.uint32)
        masks[several] = repeated_stretches(data[ranges(a, lengths)], np.concatenate([[0], np.cumsum(lengths)]), first[several])
        parts = np.split(np.arange(len(group)), np.cumsum(sizes)[:-1])
        rows = [(shard, digest[at].tobytes(), first[group[at]].tobytes(), masks[group[at]].tobytes()) for shard, at in zip(table["shard"].to_pylist(), parts, strict=True)]
        return table_of(_SETTLED, rows)

    settled = gathered.groupBy("bucket").applyInArrow(settle, "shard int, digests binary, firsts binary, masks binary")

    def cut(key: tuple[pa.Scalar], table: pa.Table, replies: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(replies[name].to_pylist()), kind)
        digests, firsts, masks = joined("digests", np.uint64), joined("firsts", np.int64), joined("masks", np.uint32)
        order = np.argsort(digests)
        digests, firsts, masks = np.append(digests[order], np.uint64(0)), np.append(firsts[order], NO_ID), np.append(masks[order], np.uint32(0))
        rows = []
        for ids, data, offsets, first, last, _, anchor in _found(table):
            digest = mix(hash_spans(data, first, last + PASSAGE_BYTES), anchor)
            at = np.searchsorted(digests[:-1], digest)
            known = np.flatnonzero(digests[at] == digest) if len(digests) > 1 else np.empty(0, np.int64)
            at, first, width = at[known], first[known], last[known] - first[known] + 1
            doc = ids[np.searchsorted(offsets, first, "right") - 1]
            stretch = ranges(np.zeros(len(width), np.int64), width)
            later = np.repeat(doc > firsts[at], width)
            hit = later | ((np.repeat(masks[at], width) >> stretch.astype(np.uint32)) & 1).astype(bool)
            start = (np.repeat(first, width) + stretch)[hit]
            change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + PASSAGE_BYTES, minlength=len(data) + 1)
            removed = np.cumsum(change)[:-1] > 0
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                gone = removed[a:b]
                spans = int(gone[:1].sum()) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((None if ids[k] == NO_ID else int(ids[k]), b - a, int(gone.sum()), spans, data[a:b][~gone].tobytes()))
        return table_of(_RESULT, rows)

    return sharded.cogroup(settled.groupBy("shard")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _distinct(anchor: np.ndarray, doc: np.ndarray, place: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct segments, each with its smallest document and with its bytes copied out of ``data``."""
    group, sample = groups_of(mix(hash_spans(data, starts, ends), anchor))
    first = np.full(len(sample), NO_ID, np.int64)
    np.minimum.at(first, group, doc)
    lengths = ends[sample] - starts[sample]
    after = np.cumsum(lengths)
    return anchor[sample], first, place[sample], data[ranges(starts[sample], lengths)], after - lengths, after


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Segments of several parts as one, with their places moved along."""
    moved = np.cumsum([0, *(len(p[3]) for p in parts)])
    return (*(np.concatenate([p[k] for p in parts]) for k in range(4)), *(np.concatenate([p[k] + m for p, m in zip(parts, moved)]) for k in (4, 5)))


def _packed_segments(at: np.ndarray, anchor: np.ndarray, doc: np.ndarray, place: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, ...]:
    lengths = ends[at] - starts[at]
    return anchor[at].tobytes(), doc[at].tobytes(), place[at].astype(np.uint8).tobytes(), lengths.astype(np.uint8).tobytes(), data[ranges(starts[at], lengths)].tobytes()


def _unpacked_segments(anchors: bytes, docs: bytes, places: bytes, lengths: bytes, data: bytes) -> tuple[np.ndarray, ...]:
    after = np.cumsum(np.frombuffer(lengths, np.uint8), dtype=np.int64)
    starts = np.append(0, after[:-1])
    return np.frombuffer(anchors, np.uint64), np.frombuffer(docs, np.int64), np.frombuffer(places, np.uint8).astype(np.int64), np.frombuffer(data, np.uint8), starts, after


_ANCHORS = pa.schema({"bucket": pa.int32(), "shard": pa.int32(), "keys": pa.binary(), "flags": pa.binary()})
_SEGMENTS = pa.schema({"bucket": pa.int32(), "shard": pa.int32(), "anchors": pa.binary(), "docs": pa.binary(), "places": pa.binary(), "lengths": pa.binary(), "bytes": pa.binary()})
_SETTLED = pa.schema({"shard": pa.int32(), "digests": pa.binary(), "firsts": pa.binary(), "masks": pa.binary()})
_RESULT = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})
