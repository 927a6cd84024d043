"""Words and word shingles as 64-bit hashes, the same in every process.

A word is a run of bytes other than blank and ``\\t\\n\\v\\f\\r``; letters A-Z are
lower-cased, all other characters stay as they are.  ``bytes.split`` and
``bytes.lower`` do exactly that on UTF-8.
"""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; a shorter text is one run."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    last = len(hashes) - width + 1
    out = hashes[:last]
    for at in range(1, width):
        out = out * _STEP + hashes[at:at + last]
    return mix(out + np.uint64(width))
