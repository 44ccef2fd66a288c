"""Vectorised word handling for the Arrow batches of text operators.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D. Batches are cut
into blocks of whole texts with a bounded number of bytes, so memory follows the longest single
text and never the batch. All hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = True
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = BYTE_CODES[LOWER_BYTES]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of codes[start:end] for each span; equal content gives equal hashes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(codes) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Whole texts laid end to end: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word."""
        gap = SPACE_BYTES[self.data]
        fresh = np.zeros(len(gap) + 1, bool)
        fresh[self.offsets] = True
        before = np.empty(len(gap), bool)
        before[:1] = True
        np.logical_or(gap[:-1], fresh[1:-1], out=before[1:])
        after = np.empty(len(gap), bool)
        after[-1:] = True
        np.logical_or(gap[1:], fresh[1:-1], out=after[:-1])
        return np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of text i are word_offsets[i] up to word_offsets[i + 1]."""
        return np.searchsorted(self.spans[0], self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    def word_hashes(self, lower: bool = True) -> np.ndarray:
        return span_hashes((LOWER_CODES if lower else BYTE_CODES)[self.data], *self.spans)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks; a null counts as an empty text."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield Block(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def window_hashes(words: np.ndarray, word_offsets: np.ndarray,
                  size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = words[:n].copy()
    for k in range(1, size):
        h *= np.uint64(_BASE)
        h += words[k:n + k]
    inside = np.ones(n, bool)
    for edge in word_offsets[1:-1]:
        inside[max(0, edge - size + 1):edge] = False
    first = np.flatnonzero(inside)
    return mix(h[first]), first
