"""Token ids of whole texts, word by word.

The supported tokenizers never join tokens across white space, so texts are put together from
the ids of their words, and a worker keeps the words it has met.
"""

from __future__ import annotations

import json as _json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from starvault.llm.words import Hasher, texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_SLOTS = 1 << 21
_MOST_WORDS = 1 << 19  # kept by a worker; then it starts anew
_MOST_PARTS = 1 << 17  # kept as strings, which take ten times the room

# A lower-casing tokenizer that splits texts by this pattern sees letters and the marks after them as two parts.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content (default: word_bpe_49k.json in the folder TOKENIZER_DIR), to send to workers."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def _extended(held: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``held`` with ``more`` after its first ``used`` numbers; its room doubles when it runs out."""
    if used + len(more) > len(held):
        held = np.concatenate([held[:used], np.zeros(used + 2 * len(more), held.dtype)])
    held[used : used + len(more)] = more
    return held


class WordTokens:
    """Ids of words: word ``k`` has ``flat[start[k]:start[k] + size[k]]``."""

    _by_json: dict[str, WordTokens] = {}

    def __init__(self, json: str):
        self.tokenizer = Tokenizer.from_str(json)
        self.parts_only = None
        if _json.dumps(_SPLIT) in json and '"Lowercase"' in json:
            self.parts_only = Tokenizer(self.tokenizer.model)
            self.parts_only.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._reset()

    @classmethod
    def of(cls, json: str) -> WordTokens:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if json not in cls._by_json:
            cls._by_json[json] = cls(json)
        return cls._by_json[json]

    def _reset(self) -> None:
        self.parts: dict[str, tuple[int, ...]] = {"": ()}
        self.slot_hash, self.slot_word = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        self.start, self.size, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.known, self.used = 0, 0  # words, and ids in ``flat``

    def _encoded(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of each word, through its parts where they are known to be independent."""
        plain = [_PLAIN.fullmatch(w) for w in words] if self.parts_only else [None] * len(words)
        pairs = [m and (m[1].lower(), m[2]) for m in plain]
        if len(self.parts) > _MOST_PARTS:
            self.parts = {"": ()}
        if new := list({p for pair in pairs if pair for p in pair if p not in self.parts}):
            found = self.parts_only.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = tuple(found.ids)
            ends = np.cumsum(np.bincount(found.word_ids, minlength=len(new))).tolist()
            self.parts.update((p, ids[a:b]) for p, a, b in zip(new, [0, *ends], ends))
        others = [w for w, pair in zip(words, pairs) if not pair]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else [])
        return [self.parts[pair[0]] + self.parts[pair[1]] if pair else tuple(next(rest).ids) for pair in pairs]

    def _words(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slice by slice: the number of every word, and each text's first place among them (and the end)."""
        for batch in texts(column):
            starts, ends, first = batch.words()
            hashes = Hasher(batch.data).spans(starts, ends)
            slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
            word = self.slot_word[slot].astype(np.int64)
            miss = np.flatnonzero(self.slot_hash[slot] != hashes)
            if len(miss):
                if self.known + len(miss) > _MOST_WORDS + len(starts):
                    self._reset()
                    miss = np.arange(len(starts))
                _, at, which = np.unique(hashes[miss], return_index=True, return_inverse=True)
                at, data = miss[at], batch.data.tobytes()
                ids = self._encoded([data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                size = np.fromiter(map(len, ids), np.int64, len(ids))
                number = np.arange(self.known, self.known + len(ids))
                self.start = _extended(self.start, self.known, self.used + np.cumsum(size) - size)
                self.size = _extended(self.size, self.known, size)
                self.flat = _extended(self.flat, self.used, np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum())))
                self.known, self.used = self.known + len(ids), self.used + int(size.sum())
                self.slot_hash[slot[at]], self.slot_word[slot[at]] = hashes[at], number
                # Of new words in one slot the last stays; hash and number are of the same one.
                word[miss] = number[which]
            yield word, first

    def ids(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slice by slice: the ids of its texts in a row, and each text's first place in them (and the end)."""
        for word, first in self._words(column):
            size = self.size[word]
            end = np.cumsum(size)
            places = np.arange(int(end[-1]) if len(end) else 0) + np.repeat(self.start[word] - (end - size), size)
            yield self.flat[places], np.concatenate([[0], end])[first]

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        found = [np.diff(np.concatenate([[0], np.cumsum(self.size[word])])[first]) for word, first in self._words(column)]
        return np.concatenate([np.zeros(0, np.int64), *found])
