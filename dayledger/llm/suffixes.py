"""Suffix orders of numpy sequences, by prefix doubling."""

from __future__ import annotations

import numpy as np

PACKED_BITS = 21


def dense(keys: np.ndarray) -> np.ndarray:
    """The rank of every key among the distinct keys, from 0."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def order_of(ranks: np.ndarray) -> np.ndarray:
    """Positions sorted by rank, then position."""
    n = len(ranks)
    if n >> 31:
        return np.argsort(ranks, kind="stable")
    return np.sort(ranks << 31 | np.arange(n)) & ((1 << 31) - 1)


def rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The dense rank of every pair; both inputs are ranks from 0 to at most the length."""
    n = len(first)
    if n >= 1 << PACKED_BITS:
        return dense(first * (int(second.max(initial=0)) + 1) + second)
    packed = np.sort(first << 2 * PACKED_BITS | second << PACKED_BITS | np.arange(n))
    keys = packed >> PACKED_BITS
    ranks = np.empty(n, np.int64)
    ranks[packed & ((1 << PACKED_BITS) - 1)] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])[:n]
    return ranks


def suffix_ranks(ranks: np.ndarray, ends: np.ndarray, known: int = 1) -> np.ndarray:
    """Ranks of the suffixes of many strings stored one after another; equal suffixes share a rank.

    ``ranks`` orders the suffixes by their first ``known`` elements and ``ends`` holds, for every
    position, where its string ends.  A suffix that ends sorts before its continuations.
    """
    n, longest = len(ranks), int((ends - np.arange(len(ranks))).max(initial=0))
    while known < longest:
        later = np.arange(n) + known
        inside = later < ends
        ranks = rank_pairs(ranks, np.where(inside, ranks[np.minimum(later, n - 1)] + 1, 0))
        if len(ranks) and ranks.max() == n - 1:
            break
        known *= 2
    return ranks
