"""Lines with changed words, against a comparison of all pairs.  All lines are made up for the tests."""

from __future__ import annotations

import random

import pytest

from dayledger.llm import line_dedup

SCHEMA = "doc_id long, text string"


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 10))) for _ in range(n)]


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_changed_words_are_found_and_others_left_alone(spark):
    rng = random.Random(3)
    rows, near = [], set()
    for i, (n, changed) in enumerate([(8, 1), (12, 1), (12, 2), (20, 3), (36, 4), (12, 0)] * 60):
        words = made_up_words(rng, n)
        copy = list(words)
        for place in rng.sample(range(n), changed):
            copy[place] = made_up_words(rng, 1)[0]
        a, b = " ".join(words), " ".join(copy)
        rows += [(i, a), (1000 + i, b)]
        if distance(a, b) <= 0.2 * max(len(a), len(b)):
            near.add(1000 + i)
    kept = {row.doc_id for row in line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    gone = {doc for doc, _ in rows} - kept
    assert gone <= near and len(gone) >= 0.9 * len(near) and len(near) > 250


@pytest.mark.parametrize("rows", [[], [(1, None), (None, ""), (2, " \n ")]])
def test_nothing_to_compare(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, line_dedup.without_repeated_lines(docs).collect())) == sorted(map(str, docs.collect()))


def test_columns_named_like_the_steps_and_a_very_long_line(spark):
    line = " ".join(made_up_words(random.Random(4), 20_000))
    rows = [(1, line, 5, "x"), (2, line + "\nanother line", 6, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int, repeated string")
    left = sorted(map(tuple, line_dedup.without_repeated_lines(docs).collect()))
    assert left == [rows[0], (2, "another line", 6, "y")]


def test_huge_lines_of_one_word(spark):
    rows = [(i, line) for i, line in enumerate(["again " * 200_000, "again " * 200_000, "x" * 3_000_000, "x" * 3_000_000])]
    left = line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert sorted(row.doc_id for row in left.select("doc_id").collect()) == [0, 2]
