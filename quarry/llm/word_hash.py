"""Hashes of words and word n-grams, computed on whole blocks of text.

Text is taken as the UTF-8 bytes of an Arrow array. Every word gets a 64-bit
polynomial hash from one running sum over the bytes, so a block costs a few
passes over arrays and no loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 17


def byte_values(separators: bytes) -> np.ndarray:
    """A random 64-bit value for each byte; 0 for separators, and the same for
    A-Z as for a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with all bits stirred."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(pow(_BASE, -1, 1 << 64), _PIECE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each begins and the last ends. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def blocks(data: np.ndarray, at: np.ndarray, size: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: number of the first text,
    bytes and offsets. A longer text is a run of its own."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


class Words(NamedTuple):
    """Words of a block: hashes, where each starts and ends in the bytes, and
    for each text the place of its first word, with the total last."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_hashes(data: np.ndarray, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the place of each text's first word."""
    words = find_words(data, at, values)
    return words.hashes, words.first


def find_words(data: np.ndarray, at: np.ndarray, values: np.ndarray) -> Words:
    """All words of a block. Words never cross texts."""
    inside = (values != 0)[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[at[:-1][at[:-1] < len(data)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(span_hashes(data, starts, ends, values), starts, ends, np.searchsorted(starts, at))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of the bytes from each start to before its end, in order and
    without overlap."""
    hashes, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        low = starts[k]
        stop = max(k + 1, int(np.searchsorted(starts, low + _PIECE // 2)))
        while stop > k + 1 and ends[stop - 1] - low > _PIECE:
            stop -= 1
        size = int(ends[stop - 1] - low)
        up, down = (_UP, _DOWN) if size <= _PIECE else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * up[:size], out=sums[1:])
        hashes[k:stop] = (sums[ends[k:stop] - low] - sums[starts[k:stop] - low]) * down[starts[k:stop] - low]
        k = stop
    return mixed(hashes)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` successive words; empty for fewer words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for j in range(n):
        total = total * np.uint64(_BASE) + words[j : len(words) - n + 1 + j]
    return mixed(total)


class WordTable:
    """What ``describe`` says of a list of words, kept by word so that each is
    described once. Beyond ``limit`` words the table starts anew."""

    def __init__(self, describe: Callable[[list[str]], np.ndarray], limit: int = 1 << 19):
        self.describe, self.limit = describe, limit
        self.keys, self.rows = np.empty(0, np.uint64), describe([])

    def __call__(self, data: np.ndarray, words: Words) -> np.ndarray:
        """One row for every word of the block."""
        keys, first, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.keys, self.rows = self.keys[:0], self.rows[:0]
        new = first[~np.isin(keys, self.keys, assume_unique=True)]
        if len(new):
            rows = self.describe([data[words.starts[k] : words.ends[k]].tobytes().decode() for k in new])
            known = np.concatenate([self.keys, words.hashes[new]])
            order = np.argsort(known)
            self.keys, self.rows = known[order], np.concatenate([self.rows, rows])[order]
        return self.rows[np.searchsorted(self.keys, keys)[places]]
