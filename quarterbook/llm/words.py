"""Vectorised word hashing over Arrow text columns.

Words are found and hashed directly on the UTF-8 bytes of a batch, without a Python string for
each word. A word's hash is a polynomial of its bytes modulo 2^64, read off running sums, so one
pass over the bytes serves all words; ASCII capitals count as their small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2^64
MIX = np.uint64(0xFF51AFD7ED558CCD)

_BYTES = np.arange(256)
#: Everything but ASCII white space: tokens as written, punctuation included.
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
#: ASCII letters and digits and all bytes of non-ASCII characters: words without punctuation.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, extended when a longer text arrives."""

    up = _powers(BASE, BLOCK_BYTES + 1)
    down = _powers(pow(BASE, -1, 1 << 64), BLOCK_BYTES + 1)

    @classmethod
    def reach(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(cls.up):
            return _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def blocks(data: np.ndarray, offsets: np.ndarray, limit: int = BLOCK_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of at most ``limit`` bytes (or one longer row): first, end, bytes, offsets."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


class Words:
    """The words of one block: ``hashes`` in text order, ``bounds`` of each text's words in them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray = WORD_BYTES):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = member[data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never spans two texts
        opens[edges] = inside[edges + 1]
        closes[edges - 1] = inside[edges]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, self._down = _Powers.reach(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=self._sums[1:])
        self.hashes = self._between(self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def _between(self, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of every word."""
        return self._between(np.minimum(self.starts + size, self.ends))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each text's bounds in them.

    A text of fewer words has none.
    """
    weights = _powers(BASE, size + 1)[1:]
    runs = max(0, len(hashes) - size + 1)
    out = np.zeros(runs, np.uint64)
    for k in range(size):
        out += hashes[k:k + runs] * weights[k]
    lengths = np.maximum(np.diff(bounds) - size + 1, 0)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    keep = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], lengths)
    return mixed(out[keep]), ends
