"""Quality rules: length, symbols and repeated lines or words, and long repeats found by a suffix array.

Every text is judged as a whole. Its suffixes, taken word by word, are sorted by prefix doubling; the
longest common prefixes of neighbours give the maximal repeated substrings. A text fails if such
repeats cover too much of it or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeworks.llm.arrays import NOT_SPACE, blocks, groups_of, hash_spans, mix, order_of, utf8, words

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_FACTOR = np.uint64(0x5E4D)
_STARTS_CHARACTER = (_CODES & 0xC0) != 0x80
_NOT_NEWLINE = _CODES != 0x0A

#: A repeat counts towards the covered part of a text from this many words on.
REPEAT_WORDS = 10
#: Manuals and licence texts, which repeat more phrases than most clean prose, have up to 23 % of their words in such repeats.
MAX_COVERED = 0.25
MAX_REPEAT_WORDS = 200

_FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_words long, longest_repeat long, base_failed boolean, kept boolean"


def longest_repeats(hashes: np.ndarray, text: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that begin a repeat of three words or more within their text, and its length in words.

    ``hashes`` are those of all words in a row, ``text`` the number of each word's text and ``stop``
    the number of the first word after it. Repeats may overlap.
    """
    n = len(hashes)
    at = np.arange(n)
    padded = np.concatenate([hashes, np.zeros(2, np.uint64)])
    triples = mix(mix(mix(hashes, padded[1:-1]), padded[2:]), text.astype(np.uint64))
    short = at + 3 > stop
    triples[short] = mix(at[short].astype(np.uint64), _FACTOR)  # equal to no other
    order = order_of(triples)
    new = _changes(triples[order])
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = _group_starts(new), -1
    levels = [rank]
    repeats = tied = order[_shared(new)]
    while len(tied):
        # Suffixes equal in so many words are ordered by what follows; a text that ends there comes first.
        rank, length = levels[-1].copy(), 3 << (len(levels) - 1)
        after = tied + length
        key = (rank[tied] << 32) | np.where(after < stop[tied], rank[np.minimum(after, n)] + 1, 0)
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        new = _changes(key)
        rank[tied] += _group_starts(new) - _group_starts(_changes(key >> 32))
        tied = tied[_shared(new)]
        levels.append(rank)
    suffixes = repeats[np.argsort(levels[-1][repeats])]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        common += np.where(levels[k][left + common] == levels[k][right + common], 3 << k, 0)
    for _ in range(2):  # what is left is shorter than a triple
        same = np.flatnonzero((np.maximum(left, right) + common < stop[left]) & (text[left] == text[right]))
        same = same[hashes[left[same] + common[same]] == hashes[right[same] + common[same]]]
        grown = np.zeros(len(common), bool)
        grown[same] = True
        common += grown
        left, right = np.where(grown, left, n - 1), np.where(grown, right, n - 1)
    longest = np.zeros(len(suffixes), np.int64)
    longest[:-1] = common
    longest[1:] = np.maximum(longest[1:], common)
    return suffixes, longest


def _changes(ranked: np.ndarray) -> np.ndarray:
    """Where a sorted array takes a new value."""
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return new


def _group_starts(new: np.ndarray) -> np.ndarray:
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _shared(new: np.ndarray) -> np.ndarray:
    """Members of groups of two or more."""
    return ~(new & np.append(new[1:], True))


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the union of the spans."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1))[:n] > 0


def text_figures(column: pa.Array) -> dict[str, np.ndarray]:
    """The figures of each text that the rules judge."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets, NOT_SPACE)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    per_text = lambda values: np.add.reduceat(np.append(values, 0), first[:-1]) * (count > 0)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    line_starts, line_ends, line_first = words(data, offsets, _NOT_NEWLINE)
    line_text = np.repeat(np.arange(len(count)), np.diff(line_first))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[full], line_ends[full], line_text[full]
    group, sample = groups_of(mix(hash_spans(data, line_starts, line_ends), line_text.astype(np.uint64)))
    copies = np.ones(len(group), bool)
    copies[sample] = False

    suffixes, longest = longest_repeats(hash_spans(data, starts, ends), text, np.repeat(first[1:], count))
    long = longest >= REPEAT_WORDS
    most = np.zeros(len(count), np.int64)
    np.maximum.at(most, text[suffixes], longest)
    return {
        "n_words": count,
        "word_chars": total(_STARTS_CHARACTER[data] & NOT_SPACE[data]),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[copies], minlength=len(count)),
        "n_repeat_words": per_text(_covered(suffixes, np.full(len(suffixes), 3), len(text))),
        "covered_words": per_text(_covered(suffixes[long], longest[long], len(text))),
        "longest_repeat": most,
    }


def quality_figures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the figures of its whole text and the verdict.

    ``base_failed``: fewer than 50 words, or more than half of the words in three-word windows that
    occur twice or more. ``kept`` also asks that repeats of ``REPEAT_WORDS`` or more cover at most
    ``MAX_COVERED`` of the words and that none is longer than ``MAX_REPEAT_WORDS``. A null text counts
    as empty and fails. Rows are judged one by one, so repeated rows and null ids stay as they are.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1):
            yield pa.RecordBatch.from_pydict({id_column: block.column(0), **_verdicts(block.column(1))})

    rows = documents.select(id_column, text_column)
    return rows.mapInArrow(judge, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, {_FIGURES}")


def keep_good_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass the rules of :func:`quality_figures`, every column unchanged."""
    at = documents.columns.index(text_column)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, at):
            yield block.filter(pa.array(_verdicts(block.column(at))["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def _verdicts(column: pa.Array) -> dict[str, np.ndarray]:
    found = text_figures(column)
    n = found["n_words"]
    found["base_failed"] = (n < 50) | (100 * found["n_repeat_words"] > 50 * n)
    repeated = (found["covered_words"] > MAX_COVERED * n) | (found["longest_repeat"] > MAX_REPEAT_WORDS)
    found["kept"] = ~found["base_failed"] & ~repeated
    return found
