"""Words and rolling hashes of Arrow text columns, computed with numpy over blocks of documents.

A *word* is a longest run of bytes other than space and the five ASCII controls from tab to
carriage return.  Documents are handled a block of about a megabyte at a time (a longer document
is a block of its own), so memory follows the longest document, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)

IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64; kept and grown between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any slices of a sequence of bytes or 64-bit hashes, from running sums of ``codes[i] * BASE**i``."""

    def __init__(self, codes: np.ndarray):
        codes = BYTE_CODES[codes] if codes.dtype == np.uint8 else codes
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes)), out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = powers(INVERSE_BASE, len(self.sums))[starts]
        return mix((self.sums[ends] - self.sums[starts]) * shift + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` elements, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * powers(INVERSE_BASE, n) + np.uint64(width))


@dataclass
class Block:
    """Consecutive documents: their bytes one after another, document i at bounds[i]:bounds[i + 1]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of a block: byte ranges and hashes; document i has words first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a text column in blocks of whole documents; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield Block(low, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
        low = high


def split_words(block: Block, lower: bool = False) -> Words:
    """The words of each document; ``lower`` folds A-Z before hashing."""
    data, bounds = block.data, block.bounds
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = RollingHash(ASCII_LOWER[data] if lower else data).slices(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def windows_inside(first: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` elements begin a window of ``width`` that stays in its own document."""
    owner_end = np.repeat(first[1:], np.diff(first))
    return np.arange(total) + width <= owner_end


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by repeated doubling."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after another."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(np.asarray(starts, np.int64) - before, lengths)
