"""The document operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dayledger.llm import byte_dedup, decontamination, line_dedup, ngram_join, packing, passage_dedup, quality
from dayledger.llm import token_counts, toxicity, web_derivatives
from dayledger.llm.vocabulary import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NO_ID = 1 << 63


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: [(x is None, x) for x in row])


def made_up_rows(n: int = 90) -> list[tuple[int | None, str | None]]:
    """Odd rows: null and repeated ids, null, empty and periodic texts, shared stretches."""
    pick = random.Random(5)
    shared = [" ".join(pick.choice(["ab", "the", "x", "né", "日", "of"]) for _ in range(pick.randint(0, 60))) for _ in range(12)]
    texts = [None, "", "a" * 80, "ab " * 30, " \n\t"]
    rows = [
        (pick.choice([None, *range(60)]), pick.choice([*texts, " ".join(pick.choice(shared) for _ in range(3))]))
        for _ in range(n)
    ]
    return rows + rows[:3]


def frame(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row_key": F.lit("x"), "found": F.lit(1)}).repartition(4)


def test_passages_of_earlier_documents_go(spark):
    rows, width, first = made_up_rows(), 20, {}
    words = [WORD.findall(text or "") for _, text in rows]
    ranks = [NO_ID if doc is None else doc for doc, _ in rows]
    for own, rank in zip(words, ranks, strict=True):
        for i in range(len(own) - width + 1):
            first[tuple(own[i : i + width])] = min(rank, first.get(tuple(own[i : i + width]), NO_ID))
    expected = []
    for (doc, _), own, rank in zip(rows, words, ranks, strict=True):
        gone = {j for i in range(len(own) - width + 1) if first[tuple(own[i : i + width])] < rank for j in range(i, i + width)}
        expected.append((doc, " ".join(w for j, w in enumerate(own) if j not in gone), len(own), len(gone)))
    assert in_order(passage_dedup.without_repeated_passages(frame(spark, rows), width).collect()) == in_order(expected)


def test_strings_that_return_go(spark):
    rows, width = made_up_rows(), 40
    data = [(text or "").encode() for _, text in rows]
    counts = Counter(own[i : i + width] for own in data for i in range(len(own) - width + 1))
    expected = []
    for (doc, _), own in zip(rows, data, strict=True):
        gone = {j for i in range(len(own) - width + 1) if counts[own[i : i + width]] > 1 for j in range(i, i + width)}
        spans = sum(j - 1 not in gone for j in gone)
        kept = bytes(b for j, b in enumerate(own) if j not in gone)
        expected.append((doc, hashlib.sha256(kept).hexdigest(), len(own), len(gone), spans))
    found = byte_dedup.without_repeated_strings(frame(spark, rows), width)
    assert in_order(found.withColumn("kept", F.sha2("kept", 256)).collect()) == in_order(expected)


def test_groups_of_alike_documents(spark):
    pick = random.Random(5)
    known = [f"w{i}" for i in range(300)]
    sources = [[pick.choice(known) for _ in range(pick.choice([1, 3, 8, 60, 200]))] for _ in range(8)]
    rows = [(None, None), (5, ""), (6, " \n")]
    for doc in range(150):
        words = list(pick.choice(sources))
        for _ in range(pick.choice([0, 0, 1, 3])):
            words[pick.randrange(len(words))] = pick.choice(known)
        rows.append((doc, " ".join(words)))
    sets = []
    for _, text in rows:
        words = WORD.findall(text or "")
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i, h in enumerate(group) if h == g) for g in set(group) if rows[g][0] is not None}
    expected = [(doc, len(own), least[g] if own else doc) for (doc, _), own, g in zip(rows, sets, group, strict=True)]
    assert in_order(ngram_join.ngram_groups(frame(spark, rows)).collect()) == in_order(expected)
    kept = ngram_join.one_of_each_group(frame(spark, rows))
    assert kept.where("length(trim(text)) > 1").count() == len({g for g, own in zip(group, sets, strict=True) if own})


def test_near_copies_leave_the_corpus(spark):
    words = [f"w{i}" for i in range(360)]
    rows = [(1, " ".join(words[:300])), (2, " ".join(words)), (3, " ".join(words[:200] + words[:100:-1]))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows), "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def test_lines_within_a_fifth_of_each_other(spark):
    pick = random.Random(2)
    known = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(2000)]
    rows = [(None, None), (None, "\n \n")]
    for i in range(200):
        words = pick.choices(known, k=30)
        rows.append((2 * i, " ".join(words)))
        words[pick.randrange(30)] = "changed"
        rows.append((2 * i + 1, " ".join(words).upper() + f"\nonly {pick.random()} {i}"))
    left = line_dedup.without_repeated_lines(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "row_key", "found"]
    texts = {row.doc_id: row.text for row in left.where("doc_id is not null").collect()}
    assert all(texts[doc] == text for doc, text in rows if doc is not None and doc % 2 == 0)
    found = sum(texts[doc].startswith("only") for doc in texts if doc % 2)
    assert found >= 0.95 * 200


def test_short_lines_that_share_keys_with_others(spark):
    pick = random.Random(7)
    known = ["".join(pick.choices("abcdefghijklmnop", k=5)) for _ in range(2000)]
    rows = []
    for i in range(5000):
        words = pick.choices(known, k=6)
        rows.append((2 * i, " ".join(words)))
        words[pick.randrange(6)] = pick.choice(known)
        rows.append((2 * i + 1, " ".join(words)))
    left = line_dedup.without_repeated_lines(frame(spark, rows))
    assert left.where("doc_id % 2 = 1").count() == 0
    assert left.count() >= 4990


def test_lines_that_differ_in_symbols_and_spacing_are_alike(spark):
    rows = [(1, "le&&& treque.\n-----"), (2, "Le | treque\nanother line"), (3, "  le\ttreque ?!\n=====\n-----")]
    left = line_dedup.without_repeated_lines(frame(spark, rows)).select("doc_id", "text")
    assert in_order(left.collect()) == [(1, rows[0][1]), (2, "another line"), (3, "=====")]


def test_packed_pieces_restore_the_documents(spark):
    rows = [(None, None), (1, ""), (2, "a b. C"), (2, "a b. C"), *((i, "word " * (i % 40)) for i in range(3, 400))]
    capacity, used = 16, {}
    pieces = packing.pack(frame(spark, rows), capacity=capacity).collect()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == used.get(piece.sequence_id, 0)
        used[piece.sequence_id] = piece.offset + piece.length
    total = sum(len((text or "").replace(".", " .").split()) + 1 for _, text in rows)
    assert sum(used.values()) == total and max(used.values()) <= capacity
    assert len(used) <= total / capacity * 1.02 + 1
    assert packing.pack(frame(spark, rows).limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    parts = ["a", " ", "  ", "\n", "é", "▁", "word", "<s>", "日本", "\x00", ".", "🙂"]
    pick = random.Random(1)
    counter = token_counts.TokenCounter(tokenizer_file(token_counts.MODEL), chunk_chars=20, overlap=4)
    for _ in range(2000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 60)))
        assert counter.count(text) == len(counter.model.encode(text)), text
    assert token_counts.token_counts(frame(spark, [(None, None), (1, "a b")])).count() == 2


def test_text_properties(spark):
    pick = random.Random(3)
    rows = [(i, "".join(pick.choices(["a", "b", " ", "\n", "é", "#", "日"], k=pick.randint(0, 60)))) for i in range(400)] + [(None, None)]
    expected = []
    for doc, text in rows:
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append((doc, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)))
    found = quality.text_properties(frame(spark, rows)).select("doc_id", *quality.BASE_FIELDS)
    assert in_order(found.collect()) == in_order(expected)
    assert quality.judged(frame(spark, rows)).count() == len(rows)


def test_toxic_sentences_are_found_from_document_labels(spark):
    pick = random.Random(4)
    known = [f"word{i}" for i in range(200)]  # the slur is made up for the test
    rows = []
    for i in range(400):
        parts = [" ".join(pick.choices(known, k=8)) + "." for _ in range(4)]
        if i % 3 == 0:
            parts[pick.randrange(4)] = "you are a grumblot " + pick.choice(known) + "."
        rows.append((i, " ".join(parts), int(i % 3 == 0)))
    model = toxicity.train(spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int"))
    scored = toxicity.with_toxicity(frame(spark, [row[:2] for row in rows[300:]] + [(None, None)]), model).collect()
    for row in scored:
        assert (row.score >= 0.5) == (row.doc_id is not None and row.doc_id % 3 == 0)
        assert all("grumblot" in part for part in row.toxic_sentences)


def test_changed_benchmark_passages_are_found(spark):
    pick = random.Random(6)
    known = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(pick.choices(known, k=30))) for i in range(20)] + [(None, None), (99, "quite short")]
    rows = [(None, None), (-1, ""), (-2, "quite short"), (-3, "short"), (-4, "not quite short")]
    for i in range(60):
        words = pick.choices(known, k=100)
        if i % 2:
            words[40:70] = items[i % 20][1].upper().split()
            words[50] = words[60] = "changed"
        rows.append((i, " ".join(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.contaminated(frame(spark, rows), benchmark).collect():
        leaked = row.doc_id is not None and row.doc_id > 0 and row.doc_id % 2 == 1
        expected = [99] if row.doc_id == -2 else [row.doc_id % 20] if leaked else []
        assert row.contaminated == bool(expected)
        assert [p.item_id for p in row.passages or []] == expected


def test_web_derivatives_link_back_to_their_response(spark):
    pages = [(1, "http://a.example/x", "<title>T &amp; t</title><script>'</p>'</script><p>One<p>Two <a href='/b'>link</a>"), (None, None, None)]
    responses = web_derivatives.page_responses(spark.createDataFrame(pages, "page_id long, url string, html string"))
    source = {row.page_id: web_derivatives.read_record(bytes(row.record))[0] for row in responses.collect()}
    rows = web_derivatives.derivatives(responses).collect()
    assert len(rows) == 4
    for row in rows:
        headers, block = web_derivatives.read_record(bytes(row.record))
        assert headers["WARC-Refers-To"] == source[row.page_id]["WARC-Record-ID"] == row.refers_to
        assert headers["WARC-Payload-Digest"] == source[row.page_id]["WARC-Payload-Digest"]
        assert headers["WARC-Block-Digest"] == web_derivatives.digest(block) and block.decode() == row.block
    text = {row.page_id: row.block for row in rows if row.record_type == "conversion"}
    assert text == {1: "T & t\nOne\nTwo link", None: ""}
