"""A compressed full-text index over integer sequences, with batched backward search.

The suffixes are sorted to a fixed depth by prefix doubling, which is enough to
find patterns up to that length. The Burrows-Wheeler transform is kept as a
wavelet matrix: one bit vector per symbol bit with a running count per 64 bits,
so a rank query costs two look-ups per level.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)[:-1]])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first `depth` symbols at least."""
    n = len(text)
    rank = text.astype(np.int64)
    length = 1
    order = np.argsort(rank, kind="stable")
    while length < depth:
        following = np.zeros(n, dtype=np.int64)
        following[: max(0, n - length)] = rank[length:] + 1
        both = rank * (int(rank.max()) + 2) + following
        order = np.argsort(both, kind="stable")
        ranked = both[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        length *= 2
    return order


class FmIndex:
    """Backward search over a sequence of positive symbols with separators (0), the last of which ends it."""

    def __init__(self, text: np.ndarray, depth: int):
        order = sort_suffixes(text, depth)
        last = text[order - 1].astype(np.int64)
        self.size = len(text)
        self.levels = max(1, int(text.max()).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1))])
        self.bits: list[BitRanks] = []
        self.zeros: list[int] = []
        for level in range(self.levels - 1, -1, -1):
            bit = (last >> level) & 1
            self.bits.append(BitRanks(bit))
            self.zeros.append(int(len(bit) - bit.sum()))
            last = np.concatenate([last[bit == 0], last[bit == 1]])

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of symbol + pattern, given those of each pattern."""
        at = np.concatenate([low, high, np.zeros(len(low), dtype=np.int64)])
        wanted = np.concatenate([symbol, symbol, symbol])
        for ranks, zeros, level in zip(self.bits, self.zeros, range(self.levels - 1, -1, -1)):
            ones = ranks.ones(at)
            at = np.where((wanted >> level) & 1, zeros + ones, at - ones)
        low, high, origin = np.split(at, 3)
        first = self.smaller[symbol] - origin
        return first + low, first + high

    def search(self, text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """For each pattern text[end - length : end] the start of its interval if it occurs twice or more, else -1."""
        low = np.zeros(len(ends), dtype=np.int64)
        high = np.full(len(ends), self.size, dtype=np.int64)
        alive = np.arange(len(ends))
        for back in range(1, length + 1):
            low, high = self.extend(low, high, text[ends[alive] - back])
            shared = high - low > 1
            alive, low, high = alive[shared], low[shared], high[shared]
        found = np.full(len(ends), -1, dtype=np.int64)
        found[alive] = low
        return found
