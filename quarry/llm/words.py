"""Words of whole texts as numpy arrays: where they stand and a 64-bit hash of each.

A word is a run of characters other than space and the ASCII controls tab to
carriage return. Work runs over chunks of about CHUNK_BYTES, so the arrays stay
small however many rows an Arrow batch holds; only a single longer text makes a
longer chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The word pattern for engines that take regular expressions, and its complement.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BREAK_PATTERN = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[9, 10, 11, 12, 13, 32]] = True
# Odd 64-bit multipliers that spread bits.
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_BYTES = np.array([0] + [(1 << (8 * i)) - 1 for i in range(1, 9)], dtype=np.uint64)
_LONG_WORD = 256


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    h = h ^ (h >> np.uint64(32))
    h = h * _M1
    h = h ^ (h >> np.uint64(29))
    h = h * _M2
    return h ^ (h >> np.uint64(32))


@dataclass
class WordChunk:
    """Consecutive rows of a batch: bytes, and per word its byte span and row (from first_row)."""

    first_row: int
    n_rows: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_words: np.ndarray  # n_rows + 1 offsets into starts and ends

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight = np.ndarray(shape=(len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        h = mix(size.astype(np.uint64) * _M2 + _M1)
        at = np.flatnonzero(size <= _LONG_WORD)
        done = 0
        while len(at):
            left = size[at] - done
            piece = eight[self.starts[at] + done] & _LOW_BYTES[np.minimum(left, 8)]
            v = (h[at] ^ piece) * _M1
            h[at] = v ^ (v >> np.uint64(31))
            done += 8
            at = at[left > 8]
        for i in np.flatnonzero(size > _LONG_WORD):
            h[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
        return mix(h)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a text column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset :]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return at, whole


def word_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[WordChunk]:
    """Cut a text column into chunks of whole rows and find their words."""
    if not len(column):
        return
    at, whole = string_buffers(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(at, at[row] + chunk_bytes, side="right")) - 1)
        last = min(last, len(column))
        data = whole[at[row] : at[last]]
        bounds = at[row : last + 1] - at[row]
        inside = ~_IS_BREAK[data]
        first, final = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        final[:-1] &= ~inside[1:]
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
        first[heads] = inside[heads]
        final[tails] = inside[tails]
        starts = np.flatnonzero(first)
        yield WordChunk(row, last - row, data, starts, np.flatnonzero(final) + 1, np.searchsorted(starts, bounds))
        row = last
