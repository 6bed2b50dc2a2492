"""Token ids of whole texts, encoding each distinct piece between white space once.

A tokenizer that drops white space and splits at it gives a text the ids of its pieces in a row, so a
piece needs encoding only where the worker has not met it yet. Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

from lakeworks.llm.arrays import LOWER, NOT_SPACE, groups_of, hash_spans, ranges, words

#: Pieces that a worker remembers; beyond that it starts afresh, which changes speed alone.
REMEMBERED_PIECES = 300_000

_CODES = np.arange(256)
_LETTER = (_CODES | 0x20 >= 0x61) & (_CODES | 0x20 <= 0x7A)
_SIGN = (_CODES > 0x20) & (_CODES < 0x7F) & ~_LETTER & ~((_CODES >= 0x30) & (_CODES <= 0x39))


#: The split rule of vocabularies made of lower-case words: contractions, runs of letters, single digits
#: and runs of other signs. No token spans white space, or a letter and a sign that follows it.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _splits_into_words(path: str) -> list[bytes] | None:
    """The special strings of a tokenizer whose tokens are parts of words, or None for any other."""
    if not path.endswith(".json"):
        return None
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    steps = (rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    normal = (rules["normalizer"] or {}).get("normalizers") or []
    added = [t["content"] for t in rules["added_tokens"]]
    fits = (
        steps[0].get("pattern") == {"Regex": WORD_RULE}
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and [n["type"] for n in normal] == ["NFC", "Replace", "Lowercase"]
        and normal[1]["pattern"] == {"Regex": "\\s+"}
        and not rules["post_processor"]
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in rules["added_tokens"])
        and not any(c.isspace() for text in added for c in text)
    )
    return [text.encode() for text in added] if fits else None

#: Bytes that are not printable in Latin-1 take the characters from 256 on, in order.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF)]
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(_HIDDEN)}


class TextEncoder:
    """Encodes blocks of texts with the tokenizer file at ``path`` (.json or .model)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self._special = _splits_into_words(path)
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._word = tokenizer.model.tokenize
            self._encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which those of each text begin."""
        if self._special is None:
            raw = data.tobytes()
            return _joined(self._encode([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]))
        data, starts, ends, first = self._pieces(data, offsets)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes = hash_spans(data, starts, ends)
        group, sample = groups_of(hashes)
        if len(self._known) > REMEMBERED_PIECES:
            self._forget()
        keys = hashes[sample].tolist()
        new = [i for i, key in enumerate(keys) if key not in self._known]
        if new:
            at = sample[new]
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            ids, bounds = _joined(self._encode_pieces(texts))
            base = len(self._known)
            self._known.update((keys[i], base + k) for k, i in enumerate(new))
            self._ids.append(ids)
            self._lengths.append(np.diff(bounds))
            self._ids, self._lengths = [np.concatenate(self._ids)], [np.concatenate(self._lengths)]
        lengths = self._lengths[0]
        begins = np.cumsum(lengths) - lengths
        row = np.fromiter((self._known[key] for key in keys), np.int64, len(keys))[group]
        each = lengths[row]
        total = np.concatenate([[0], np.cumsum(each)])
        return self._ids[0][ranges(begins[row], each)], total[first]


    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text between white space, cut where a sign follows a letter.

        Case is dropped first, as the tokenizer does, unless that would make a special string. Signs
        that follow a letter within a special string are no place to cut.
        """
        lowered = LOWER[data]
        raw = lowered.tobytes()
        if not any(text in raw for text in self._special):
            data = lowered
        starts, ends, first = words(data, offsets, NOT_SPACE)
        cut = _SIGN.copy()
        cut[[b for text in self._special for a, b in zip(text, text[1:]) if _LETTER[a]]] = False
        at = np.flatnonzero(_LETTER[data[:-1]] & cut[data[1:]]) + 1
        at = at[~np.isin(at, offsets)]
        starts, ends = np.sort(np.concatenate([starts, at])), np.sort(np.concatenate([ends, at]))
        return data, starts, ends, np.searchsorted(starts, offsets)

    def _encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """A piece of lower-case letters is one word, which the vocabulary's merges encode alone."""
        found = [[t.id for t in self._word(_byte_signs(x))] if _plain_word(x) else None for x in texts]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._encode([texts[i] for i in rest]), strict=True):
            found[i] = ids
        return found


def _plain_word(text: str) -> bool:
    return text.isalpha() and text == text.lower() and is_normalized("NFC", text)


def _byte_signs(text: str) -> str:
    """The text as byte-level vocabularies spell it: one printable character for each byte."""
    return text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_SIGNS)


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((x for row in ids for x in row), np.uint32, int(lengths.sum()))
    return flat, np.concatenate([[0], np.cumsum(lengths)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a file, kept between tasks."""
    return TextEncoder(path)


def ignores_space_runs(path: str) -> bool:
    """Whether any run of white space in a text could be one space without a change of its ids."""
    return _splits_into_words(path) is not None
