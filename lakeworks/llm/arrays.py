"""Texts of an Arrow column as byte arrays, and the words in them.

Operators that need Python work on blocks of a few megabytes of whole texts: memory stays bounded
whatever the partition holds, and NumPy does the work per byte or word. A single text longer than a
block forms a block of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Bytes outside ASCII white space (space, and tab to carriage return).
NOT_SPACE = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
WORD_CHARACTER = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset at which each begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps its Python workers for later stages; what they hold on to would be missing there.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def blocks(batches: Iterable[pa.RecordBatch], column: str | int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of about ``limit`` bytes of text each; none is empty."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes for which ``inside`` holds, none crossing texts.

    The third array gives, for each text, the number of words in the texts before it; it has one
    entry more than there are texts.
    """
    held = inside[data]
    opens, closes = held.copy(), held.copy()
    opens[1:] &= ~held[:-1]
    closes[:-1] &= ~held[1:]
    full = offsets[:-1] < offsets[1:]
    opens[offsets[:-1][full]] = held[offsets[:-1][full]]
    closes[offsets[1:][full] - 1] = held[offsets[1:][full] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two 64-bit values; the order counts."""
    x = (a ^ (b * _SECOND)) * _FACTOR
    x ^= x >> np.uint64(32)
    x *= _SECOND
    x ^= x >> np.uint64(29)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    found = mix(lengths.astype(np.uint64), eight[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    rows, done = np.flatnonzero(lengths > 8), 8
    while len(rows):
        left = lengths[rows] - done
        found[rows] = mix(found[rows], eight[starts[rows] + done] & _LOW_BYTES[np.minimum(left, 8)])
        rows, done = rows[left > 8], done + 8
    return found


def order_of(values: np.ndarray) -> np.ndarray:
    """Positions that put equal 64-bit hashes next to each other, each group in ascending position.

    Sorting hash and position packed into one number is several times faster than an argsort; hashes
    that share the packed bits but differ in full are sorted again in full.
    """
    bits = np.uint64(max(1, len(values)).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort((values & ~low) | np.arange(len(values), dtype=np.uint64)) & low).astype(np.int64)
    ranked = values[order]
    if np.any((ranked[1:] != ranked[:-1]) & ((ranked[1:] ^ ranked[:-1]) <= low)):
        order = np.argsort(values, kind="stable")
    return order


def groups_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the number of its group of equals, and the first position of each group."""
    order = order_of(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    group = np.empty(len(values), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, order[new]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start .. start + length - 1``, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
