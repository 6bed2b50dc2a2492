"""CRC-32 of many spans of bytes at once.

Without its start and end values, the checksum of a span is the XOR of what each byte adds by itself, and that depends only
on the byte and on its distance from the end of the span. A table holds these contributions for all distances inside a
block. The start value adds a constant for each length. A span that is longer than a block is cut into blocks counted from its end,
and the checksum so far moves on by a whole block before the next one is added.
"""

from __future__ import annotations

import numpy as np

from lakeworks.llm.arrays import ranges

BLOCK = 256
_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds at each distance from the end, and what the start value adds for each length."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    pass_zero = lambda register: (register >> np.uint32(8)) ^ one[register & np.uint32(255)]
    added, constants = [one], [np.array(_ONES)]
    for _ in range(BLOCK):
        added.append(pass_zero(added[-1]))
        constants.append(pass_zero(constants[-1]))
    return np.stack(added[:BLOCK]), np.array(constants, np.uint32)


_ADDED, _CONSTANTS = _tables()


def _moved_on(register: np.ndarray) -> np.ndarray:
    """The checksum so far after another ``BLOCK`` zero bytes; its four bytes act like bytes of the text."""
    one_byte = lambda k: _ADDED[BLOCK - 1 - k, (register >> np.uint32(8 * k)) & np.uint32(255)]
    return one_byte(0) ^ one_byte(1) ^ one_byte(2) ^ one_byte(3)


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each span; spans may overlap, repeat and be empty."""
    found = np.zeros(len(starts), np.uint32)
    full = np.flatnonzero(ends > starts)
    if not len(full):
        return found
    lengths = (ends - starts)[full]
    from_end = ranges(np.zeros_like(lengths), lengths)
    at = np.repeat(ends[full] - 1, lengths) - from_end
    # Each span is read backwards, so its first block in the text is its last one here.
    added = _ADDED[from_end % BLOCK, data[at]]
    blocks = -(-lengths // BLOCK)
    last = np.cumsum(blocks) - 1
    begins = ranges(np.zeros_like(blocks), blocks) * BLOCK + np.repeat(np.cumsum(lengths) - lengths, blocks)
    sums = np.bitwise_xor.reduceat(added, begins)
    value = sums[last] ^ _CONSTANTS[(lengths - 1) % BLOCK + 1]
    rows, done = np.flatnonzero(blocks > 1), 1
    while len(rows):
        value[rows] = _moved_on(value[rows]) ^ sums[last[rows] - done]
        done += 1
        rows = rows[blocks[rows] > done]
    found[full] = value ^ _ONES
    return found
