"""Minimal perfect hash over 128-bit keys, built and probed with numpy."""

from __future__ import annotations

import numpy as np

from tally.llm.words import mix

_BITS = np.uint64(63)


class PerfectHash:
    """Maps n distinct keys to 0..n-1 in about three bits a key.

    Every level is a bit array; keys that hash to a bit alone stay there and the
    others go on to the next level.  A key's number is the count of set bits
    before its own.  Keys outside the set get some number too, or -1.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.concatenate(([0], np.cumsum(counts)))

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(low + np.uint64(level + 1) * (high | np.uint64(1))) % np.uint64(size * 64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        sizes, words = [], []
        while len(low):
            size = len(low) * 2 // 64 + 1
            place = cls._place(high, low, len(sizes), size)
            alone = np.bincount(place.astype(np.int64), minlength=size * 64) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = ~alone[place.astype(np.int64)]
            high, low = high[left], low[left]
        return cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.empty(0, np.uint64))

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        out = np.full(len(low), -1, np.int64)
        todo, start = np.arange(len(low)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = self._place(high[todo], low[todo], level, size)
            word, bit = (place >> np.uint64(6)).astype(np.int64) + start, place & _BITS
            found = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word[found]] & ((np.uint64(1) << bit[found]) - np.uint64(1))
            out[todo[found]] = self.before[word[found]] + np.bitwise_count(below)
            todo, start = todo[~found], start + size
        return out

    def dump(self) -> tuple[bytes, bytes]:
        return self.sizes.tobytes(), self.words.tobytes()

    @classmethod
    def load(cls, sizes: bytes, words: bytes) -> PerfectHash:
        return cls(np.frombuffer(sizes, np.int64), np.frombuffer(words, np.uint64))
