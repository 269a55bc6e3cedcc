"""Counts of texts that are longer than a chunk.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from dayledger.llm import token_counts
from dayledger.llm.token_counts import TokenCounter
from dayledger.llm.vocabulary import tokenizer_file


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_file(token_counts.MODEL), chunk_chars=200, overlap=16)


@pytest.mark.parametrize("parts", [["word", "é", "日本", " ", "  ", ". "], ["x" * 90, "日" * 40, " "], ["x", "日"], [" "]])
def test_spliced_chunks_count_like_the_whole_text(counter, parts):
    pick = random.Random(5)
    for _ in range(50):
        text = "".join(pick.choices(parts, k=pick.randint(250, 600)))
        assert counter.count(text) == len(counter.model.encode(text)), text


def test_the_splice_decides_the_count(counter, monkeypatch):
    text = "extraordinarily complicated explanations " * 40
    assert counter.count(text) == len(counter.model.encode(text))
    monkeypatch.setattr(token_counts, "common_boundary", lambda text, left, right, high: right[0])
    assert counter.count(text) != len(counter.model.encode(text))


def test_a_very_long_text_and_an_empty_table(spark):
    text = "many words, " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = token_counts.token_counts(docs).collect()
    whole = TokenCounter(tokenizer_file(token_counts.MODEL)).model.encode(text)
    assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text), len(whole), True)
    assert token_counts.token_counts(docs.limit(0)).collect() == []
