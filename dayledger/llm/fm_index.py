"""A compressed full-text index over integer sequences: the Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np

from dayledger.llm.suffixes import order_of, suffix_ranks


class WaveletMatrix:
    """Counts of any symbol in any prefix of a sequence, from one packed bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in reversed(range(max(int(size - 1).bit_length(), 1))):
            bits = symbols >> shift & 1 > 0
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(bits) + 7 >> 3] = np.packbits(bits, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1].astype(np.int32)
            self.levels.append((shift, words, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.base = self.descend(np.arange(size), np.zeros(size, np.int64))

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            word = positions >> 6
            mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & mask)
            positions = np.where(symbols >> shift & 1, zeros + ones, positions - ones)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self.descend(symbols, positions) - self.base[symbols]


class FMIndex:
    """Backward search over sequences of symbols from 1, stored one after another with a 0 behind each."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        self.size = int(symbols.max(initial=0)) + 1
        self.suffixes = order_of(suffix_ranks(symbols, ends))
        counts = np.bincount(symbols, minlength=self.size)
        self.smaller = np.cumsum(counts) - counts
        self.transform = WaveletMatrix(symbols[self.suffixes - 1], self.size)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each symbol and go on as those in low:high do."""
        both = np.concatenate([symbols, symbols])
        found = self.smaller[both] + self.transform.rank(both, np.concatenate([low, high]))
        return found[: len(low)], found[len(low) :]
