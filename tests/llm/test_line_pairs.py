"""Which lines of a common key are compared, on lines made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from dayledger.llm import line_dedup


def test_all_lines_of_a_key_near_in_length_are_compared_across_groups(spark):
    pick = random.Random(4)
    chars = {content: pick.choice([1, 3, 8, 9, 10, 26, 27, 28, 33, 80, 81, 100]) for content in range(80)}
    roots = {content: content // 10 * 10 for content in range(40) if content % 10}
    keys = {(pick.randrange(6), content) for content in chars for _ in range(2)}
    contents = spark.createDataFrame([(c, n, 0, 0) for c, n in chars.items()], "content long, chars int, high long, low long")
    shared = spark.createDataFrame(sorted(keys), "key long, content long")
    found = line_dedup.other_pairs(contents, shared, spark.createDataFrame(list(roots.items()), "node long, root long"))
    expected = {
        (b, a)
        for a, b in combinations(chars, 2)
        if any((key, a) in keys and (key, b) in keys for key in range(6))
        and roots.get(a, a) != roots.get(b, b)
        and 5 * min(chars[a], chars[b]) >= 4 * max(chars[a], chars[b])
    }
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def fingerprints(spark, lines: list[str]):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return line_dedup.fingerprinted(line_dedup.lines_of(docs)).localCheckpoint()


def test_long_lines_with_the_same_common_words_are_told_apart_by_their_fingerprints(spark):
    pick = random.Random(5)
    common = ["the", "of", "and", "that", "with", "which", "from", "have", "this", "there", "would", "about", "their", "people"]
    lines = [" ".join(pick.choices([*common, ""], k=300)) + " " + " ".join(f"{pick.random():.8f}"[2:] for _ in range(60)) for _ in range(40)]
    found = fingerprints(spark, lines)
    pairs = found.alias("x").join(found.alias("y"), F.expr(f"x.content > y.content and {line_dedup.may_be_alike('x', 'y')}"))
    assert pairs.count() <= 10


def test_short_lines_with_a_common_key_are_only_paired_when_alike(spark):
    lines = ["one common beginning alpha", "one common beginning alphas", "one common beginning gamma", "other words here entirely"]
    contents = fingerprints(spark, lines)
    first = contents.agg(F.min("content")).first()[0]
    shared = contents.select(F.lit(1).alias("key"), "content", F.lit(first).alias("first"))
    texts = {row.content: row.short for row in contents.collect()}
    near = line_dedup.other_pairs(contents, shared, spark.createDataFrame([], "node long, root long"), line_dedup.alike_if_short)
    found = {frozenset((texts[a], texts[b])) for a, b in near.collect()}
    assert frozenset(lines[:2]) in found and not any(lines[3] in pair for pair in found)


def test_keys_of_two_lines_far_apart_are_not_kept(spark):
    keys = [(1, 10, 50, 0, 0), (1, 11, 50, -1, -1), (2, 10, 50, 0, 0), (2, 12, 50, 1, 0), (3, 10, 50, 0, 0)]
    keys += [(4, 10, 50, 0, 0), (4, 11, 50, -1, -1), (4, 13, 50, -1, -2)]
    found = line_dedup.shared_part(spark.createDataFrame(keys, "key long, content long, chars int, high long, low long"))
    expected = [(2, 12, 10, True), (4, 10, 10, False), (4, 11, 10, False), (4, 13, 10, False)]
    assert sorted(map(tuple, found.collect())) == expected


def test_lines_that_pass_word_by_word_are_within_the_edit_distance(spark):
    pairs = [("aaaa bbbb cccc dddd eeee", "aaaa bbbb xxxx dddd eeee", True), ("aaaa bbbb cccc dddd", "aaaa bbbb cccc", False)]
    pairs += [("aaaa bbbb cccc dddd eeee", "aaaa bbbb cccc dddd", False)]
    pairs += [("aaaa bbbb cccc dddd eee", "aaaa bbbb cccc dddd", True)]
    frame = spark.createDataFrame(pairs, "left string, right string, near boolean")
    assert frame.where(f"near != ({line_dedup.near_word_by_word()})").count() == 0
