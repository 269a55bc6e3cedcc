"""Which n-gram sets are compared, on texts made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa

from dayledger.llm import ngram_join


def candidates(spark, texts: list[str]) -> set[tuple[int, int]]:
    """The pairs of texts to compare, by position, if all of them share an n-gram."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(ngram_join.profiles(docs, 5, 80).collect(), key=lambda row: row.set_key)
    ids = {row.set_key: row.doc_id for row in rows}
    columns = [pa.array([7] * len(rows)), pa.array([row.set_key for row in rows]), pa.array([bytes(row.counts) for row in rows])]
    bucket = pa.record_batch(columns, ["bucket", "set_key", "counts"])
    found = ngram_join._tree_pairs(iter([bucket]), every=True, percent=80)
    return {tuple(sorted((ids[a], ids[b]))) for batch in found for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True)}


def made_up(name: str, words: int) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def test_unrelated_texts_are_not_compared_at_any_length(spark):
    assert candidates(spark, [made_up("a", 9000), made_up("b", 9000)]) == set()
    assert candidates(spark, [made_up(name, 9000) for name in "abc"] + [made_up(name, 300) for name in "def"]) == set()


def test_alike_texts_of_any_two_lengths_are_compared(spark):
    pick = random.Random(3)
    texts = [made_up(f"x{size}y", size + pick.choice([0, size // 5])) for size in (20, 110, 125, 230, 500, 1000, 7000, 8100) for _ in range(4)]
    texts = sorted(set(texts), key=len) + [made_up(f"x{size}y", size + size // 9) for size in (110, 230, 500, 1000, 8100)]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    alike = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 80 * len(a | b)}
    assert len(alike) > 5 and alike <= candidates(spark, texts)
