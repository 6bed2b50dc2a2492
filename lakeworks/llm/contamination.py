"""Benchmark phrases in training texts, found with an FM-index of each shard of texts.

A shard is a few megabytes of whole texts. Only runs of words that follow each other in the benchmark, too, are indexed:
no phrase can lie anywhere else. The index is the Burrows-Wheeler transform of those words, in a wavelet tree that
answers how often a word stands before a row. All phrases are searched backwards at once; occurrences are located by
walking to the nearest sampled suffix, and the words they cover are merged into spans.

The benchmark is the query set. It is taken in blocks of bounded size, each sent to all tasks and searched for in all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.arrays import LOWER, WORD_CHARACTER, blocks, groups_of, hash_spans, ranges, utf8, words
from lakeworks.llm.repeats import suffix_order

PHRASE_WORDS = 10
#: Bytes of benchmark texts that are searched for at a time.
BENCHMARK_BLOCK_BYTES = 16 << 20
#: Every so many positions of the indexed words, the suffix's place is stored.
SAMPLE = 8


class WaveletTree:
    """Counts of a symbol before a position, by one row of bits for each binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self._levels: list[tuple[int, np.ndarray, int]] = []
        for digit in range(digits - 1, -1, -1):
            ones = (symbols >> digit) & 1 == 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self._levels.append((digit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for digit, before, zeros in self._levels:
            one = (symbol >> digit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class FMIndex:
    """An index of a text of symbols; the last one is 0 and occurs nowhere else."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        self._last = text[order - 1]
        self._tree = WaveletTree(self._last, max(1, (symbols - 1).bit_length()))
        self._before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        sampled = order % SAMPLE == 0
        self._sampled, self._places = np.concatenate([[0], np.cumsum(sampled)]), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase; phrases end at the right edge."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._last), np.int64)
        for k in range(phrases.shape[1]):
            at = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[at, phrases.shape[1] - 1 - k]
            low[at] = self._before[symbol] + self._tree.rank(symbol, low[at])
            high[at] = self._before[symbol] + self._tree.rank(symbol, high[at])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the text of the suffixes in these rows."""
        found, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(left):
            stored = self._sampled[rows + 1] > self._sampled[rows]
            found[left[stored]] = self._places[self._sampled[rows[stored]]] + steps
            left, rows = left[~stored], rows[~stored]
            symbol = self._last[rows]
            rows = self._before[symbol] + self._tree.rank(symbol, rows)
            steps += 1
        return found


@dataclass
class Phrases:
    """The distinct phrases of a block of benchmark items, in numbers of its sorted vocabulary."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[np.ndarray]
    names: list[str]


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, first = words(data, offsets, WORD_CHARACTER)
    return starts, ends, first, hash_spans(data, starts, ends)


def phrases_of(texts: list[str | None], names: list[str], size: int = PHRASE_WORDS) -> Phrases:
    """Every run of ``size`` words of each text, or the whole text where it has fewer."""
    *_, first, hashes = _word_hashes(*utf8(pa.array(texts, pa.string())))
    vocabulary = np.sort(hashes)
    vocabulary = vocabulary[np.append(True, vocabulary[1:] != vocabulary[:-1])[: len(vocabulary)]]
    number = np.searchsorted(vocabulary, hashes) + 2  # 0 ends the indexed text and 1 parts its runs
    found: dict[tuple[int, ...], set[int]] = {}
    pairs = set()
    for item, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        own = number[a:b].tolist()
        pairs.update(x * (len(vocabulary) + 2) + y for x, y in zip(own, own[1:]))
        for k in range(max(1, len(own) - size + 1) if own else 0):
            found.setdefault(tuple(own[k : k + size]), set()).add(item)
    phrases = np.zeros((len(found), size), np.int64)
    for k, phrase in enumerate(found):
        phrases[k, size - len(phrase) :] = phrase
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return Phrases(vocabulary, np.array(sorted(pairs), np.int64), phrases, lengths, [np.array(sorted(x)) for x in found.values()], names)


def find_phrases(data: np.ndarray, offsets: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[list[str]]]:
    """Word starts, word ends, words before each text, which words a phrase covers, and the items found in each text."""
    starts, ends, first, hashes = _word_hashes(data, offsets)
    hit, items = np.zeros(len(starts), bool), [[] for _ in offsets[1:]]
    if not len(starts) or not len(wanted.lengths):
        return starts, ends, first, hit, items
    number = np.searchsorted(wanted.vocabulary, hashes)
    known = wanted.vocabulary[np.minimum(number, len(wanted.vocabulary) - 1)] == hashes
    number = np.where(known, number + 2, 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    # A run: known words, each pair of neighbours as in the benchmark.
    linked = np.zeros(len(starts), bool)
    both = np.flatnonzero(known[:-1] & known[1:] & (text[:-1] == text[1:]))
    if len(wanted.pairs):
        pair = number[both] * (len(wanted.vocabulary) + 2) + number[both + 1]
        linked[both + 1] = wanted.pairs[np.minimum(np.searchsorted(wanted.pairs, pair), len(wanted.pairs) - 1)] == pair
    begins = np.flatnonzero(known & ~linked)
    size = np.diff(np.append(np.cumsum(known)[begins] - 1, known.sum()))
    kept = size >= wanted.lengths.min()
    begins, size = begins[kept], size[kept]
    if not len(begins):
        return starts, ends, first, hit, items
    word = np.append(ranges(begins, size + 1), 0)  # one place after each run for the symbol that parts it from the next
    parts = np.cumsum(size + 1) - 1
    indexed = number[np.minimum(word, len(number) - 1)]
    indexed[parts], indexed[-1] = 1, 0

    index = FMIndex(indexed, len(wanted.vocabulary) + 2)
    low, high = index.search(wanted.phrases, wanted.lengths)
    phrase = np.repeat(np.arange(len(low)), high - low)
    at = word[index.locate(ranges(low, high - low))]
    change = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + wanted.lengths[phrase], minlength=len(starts) + 1)
    hit = np.cumsum(change)[:-1] > 0
    codes = text[at].astype(np.int64) * len(low) + phrase
    for code in codes[groups_of(codes.astype(np.uint64))[1]].tolist() if len(codes) else []:
        items[code // len(low)].extend(wanted.names[i] for i in wanted.items[code % len(low)])
    return starts, ends, first, hit, [sorted(set(x)) for x in items]


def benchmark_blocks(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[Phrases]:
    """The phrases of all items, a block at a time; items without an id are named by an empty string."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = benchmark.select(F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")).alias("name"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / BENCHMARK_BLOCK_BYTES))
    for k in range(count):
        block = rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == k).collect()
        yield phrases_of([r.text for r in block], [r.name for r in block])


def _searched(documents: DataFrame, benchmark: DataFrame, at: int) -> DataFrame:
    """The rows with the columns ``words``, ``spans`` and ``items`` added at the end; the text is column ``at``."""
    spans, items = (F.array().cast(kind) for kind in ("array<struct<start:bigint,length:bigint>>", "array<string>"))
    found = documents.select("*", F.lit(0).cast("long").alias("words"), spans.alias("spans"), items.alias("items"))
    for wanted in benchmark_blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(wanted)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, at):
                _, _, first, hit, items = find_phrases(*utf8(block.column(at)), shared.value)
                *kept, _, spans, names = block.columns
                for k, earlier in enumerate(spans.to_pylist()):  # of the blocks before
                    for span in earlier:
                        hit[first[k] + span["start"] : first[k] + span["start"] + span["length"]] = True
                names = pa.array([sorted({*a, *b}) for a, b in zip(items, names.to_pylist(), strict=True)], names.type)
                spans = pa.array([_spans(hit[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], spans.type)
                yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(first)), spans, names], names=block.schema.names)

        found = found.mapInArrow(search, found.schema)
    return found


def leak_report(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its words, the spans that benchmark phrases cover, and the items they come from.

    Words are runs of digits, ASCII letters and non-ASCII characters; A-Z equal a-z. ``spans`` holds start and
    length in words, merged and in order. Null texts have no words, and repeated rows each get a row.
    """
    found = _searched(documents.select(id_column, text_column).toDF("id", "text"), benchmark, 1)
    return found.select(F.col("id").alias(id_column), F.col("words").alias("n_words"), "spans", "items")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents without the words that benchmark phrases cover; every other character and column stays."""
    at = documents.columns.index(text_column)
    names, schema = documents.columns, documents.schema
    found = _searched(documents.toDF(*[f"_{k}" for k in range(len(names))]), benchmark, at)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, at):
            *kept, _, spans, _ = block.columns
            data, offsets = utf8(block.column(at))
            starts, ends, first = words(LOWER[data], offsets, WORD_CHARACTER)
            texts = block.column(at).to_pylist()
            for k, found in enumerate(spans.to_pylist()):
                if found:
                    raw, done, parts = data[offsets[k] : offsets[k + 1]].tobytes(), 0, []
                    for span in found:
                        word = first[k] + span["start"]
                        parts.append(raw[done : starts[word] - offsets[k]])
                        done = int(ends[word + span["length"] - 1] - offsets[k])
                    texts[k] = b"".join([*parts, raw[done:]]).decode()
            kept[at] = pa.array(texts, kept[at].type)
            yield pa.RecordBatch.from_arrays(kept, names=names)

    return found.mapInArrow(cut, schema)


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()
    return [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]
