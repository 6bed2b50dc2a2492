"""Anchors: positions in a text that depend only on the bytes around them.

Every stretch of ``size`` bytes holds at least one anchor, the run of ``GRAM`` bytes with the smallest hash in it. Equal
stretches therefore have equal anchors at equal places, wherever they stand. Stretches that follow each other and
share an anchor form a segment, of ``size - GRAM + 1`` stretches at most.
"""

from __future__ import annotations

import numpy as np

from lakeworks.llm.arrays import mix

GRAM = 20


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on; ``data`` has at least that many."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n = len(data) - GRAM + 1
    last = eight[16 : n + 16] & np.uint64(0xFFFFFFFF)
    return mix(mix(eight[:n], eight[8 : n + 8]), last)


def segments(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last stretch of each segment, as start positions in ``data``, its anchor's position and hash.

    No stretch crosses from one text into the next, so texts shorter than ``size`` have none.
    """
    if len(data) < size:
        none = np.empty(0, np.int64)
        return none, none, none, np.empty(0, np.uint64)
    hashes = gram_hashes(data)
    width = size - GRAM + 1
    # The position in the low bits makes the first of equal grams the smallest, and tells where it is.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    # The smallest of each window, by minima over windows of doubled width.
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    # Stretches that would cross into the next text belong to no segment.
    inside = np.ones(len(least) + 1, bool)
    for end in offsets[1:-1].tolist():
        inside[max(0, end - size + 1) : end] = False
    inside[-1] = False
    new |= np.append(False, ~inside[:-2])
    starts = np.flatnonzero(new & inside[:-1])
    stops = np.flatnonzero(inside[:-1] & (np.append(new[1:], True) | ~inside[1:]))
    anchors = (least[starts] & low).astype(np.int64)
    return starts, stops, anchors, hashes[anchors]
