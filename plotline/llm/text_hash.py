"""Word hashes of whole Arrow string columns, computed with numpy.

The operators on word sequences (shingles, repeated windows, fingerprints) need
the words of every text and a 64-bit hash of each.  Splitting texts into Python
strings costs far more than hashing them, so the functions here work on the raw
UTF-8 bytes of a column: one pass finds the word edges, one running sum of
``T[byte] * R**position`` gives every word's polynomial hash.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so bytes
can be split without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: byte spans in ``data``, hashes, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]
    text_start: np.ndarray  # text i has the bytes text_start[i]:text_start[i + 1]
    total: np.ndarray  # running sums, for the hash of any span

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span, the same wherever they stand."""
        inverse = powers_of(pow(_BASE, -1, 2**64), len(self.data) + 1)
        return mixed((self.total[end] - self.total[start]) * inverse[start])


def powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for the next call of the process."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    rows = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), rows.astype(np.int64)


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one row where that row alone is longer."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, min(high, rows)
        low = high


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Words:
    """Words of the texts that ``offsets`` cut out of ``data``; ``fold_case`` hashes A-Z as a-z."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    letter = ~_SPACE[data]
    after_gap, before_gap = edge[:-1].copy(), edge[1:].copy()
    after_gap[1:] |= ~letter[:-1]
    before_gap[:-1] |= ~letter[1:]
    start = np.flatnonzero(letter & after_gap)
    end = np.flatnonzero(letter & before_gap) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    values *= powers_of(_BASE, n)
    np.cumsum(values, out=total[1:])
    words = Words(data, start, end, start, np.searchsorted(start, offsets), offsets, total)
    return words._replace(hash=words.span_hashes(start, end))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive hashes; empty where there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mixed(out)
