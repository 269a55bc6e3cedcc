"""Buckets of n-gram sets, taken apart before their full counts are moved.  All sets are random numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from dayledger.llm import ngram_join

PERCENT = 85


def taken_apart(sets: list[np.ndarray], buckets: list[int]) -> list[list[int]]:
    """The sets, by number, that are left together."""
    coarse = [np.minimum(ngram_join.group_counts(own, ngram_join.COARSE_GROUPS), ngram_join.FULL).astype(np.uint8).tobytes() for own in sets]
    columns = [pa.array(buckets), pa.array(range(len(sets))), pa.array([len(own) for own in sets]), pa.array(coarse, pa.binary())]
    batch = pa.record_batch(columns, ["bucket", "set_key", "n_shingles", "coarse"])
    left = {}
    for found in ngram_join._taken_apart(iter([batch]), PERCENT):
        for row in found.to_pylist():
            left.setdefault(row["bucket"], []).append(row["set_key"])
    return sorted(left.values())


@pytest.mark.parametrize("size", [5, 100, 1000])
def test_only_sets_that_can_be_alike_stay_together(size):
    rng = np.random.default_rng(size)
    one, other, third, fourth = rng.integers(0, 1 << 63, (4, size), dtype=np.uint64)
    copy = np.concatenate([one[: size - size // 20], fourth[: size // 20]])
    assert taken_apart([one, other, copy, third, other, fourth], [1, 1, 1, 1, 2, 2]) == [[0, 2]]


def test_very_large_sets_are_left_to_the_full_counts():
    one, other = np.random.default_rng(0).integers(0, 1 << 63, (2, 60_000), dtype=np.uint64)
    assert taken_apart([one, other], [1, 1]) == [[0, 1]]


def test_an_ngram_of_one_in_a_thousand_documents_counts_as_common(spark):
    rows = [(i, "the same four words" if i < 11 else f"made up text {i}") for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert len(ngram_join.common_shingles(docs, 4)) == 1
