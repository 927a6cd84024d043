"""Words of whole Arrow columns at once: where they lie and a 64-bit code of each.

A word is a run of bytes other than blank and ``\\t\\n\\v\\f\\r``, as it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tally.llm.words import mix

TOGETHER = 2 ** 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, ``size`` of them at least."""
    known = _powers.get(name)
    if known is None or len(known) < size:
        factors = np.full(max(size, TOGETHER), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= 2 * TOGETHER:  # those for one very long text aren't kept
            _powers[name] = known
    return known


@dataclass
class Words:
    """The words of the rows ``begin`` to ``end`` of a column."""

    begin: int
    end: int
    codes: np.ndarray
    row: np.ndarray  # of each word, from 0
    first: np.ndarray  # number of each row's first word, and the number of words


def words_of(texts: pa.Array) -> Iterator[Words]:
    """Words of a binary column, about ``TOGETHER`` bytes of text at a time.  NULL has none."""
    if texts.null_count:
        texts = texts.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + TOGETHER, "right")) - 1)
        yield _words(whole[bounds[begin]:bounds[end]], bounds[begin:end + 1] - bounds[begin], begin, end)
        begin = end


def _words(data: np.ndarray, bounds: np.ndarray, begin: int, end: int) -> Words:
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    opens = bounds[:-1][bounds[:-1] < len(data)]  # where a text begins
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[opens] = inside[opens]
    stops[:-1] &= ~inside[1:]
    before = opens[opens > 0] - 1
    stops[before] = inside[before]
    at, last = np.flatnonzero(starts), np.flatnonzero(stops)
    total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[data] * _power("up", _BASE, len(data))[:len(data)], dtype=np.uint64)))
    codes = mix((total[last + 1] - total[at]) * _power("down", pow(_BASE, -1, 2 ** 64), len(data))[at])
    first = np.searchsorted(at, bounds)
    return Words(begin, end, codes, np.repeat(np.arange(end - begin), np.diff(first)), first)


def grams(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of every run of ``width`` words, across texts too."""
    last = max(0, len(codes) - width + 1)
    out = codes[:last]
    for at in range(1, width):
        out = out * _STEP + codes[at:at + last]
    return mix(out)
