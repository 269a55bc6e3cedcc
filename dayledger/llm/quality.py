"""Document quality from rules that vote, weighted by what their agreement shows of their accuracy.

Each rule looks at one property of a text and says good, bad or nothing.  No rule is trusted as
such: expectation-maximisation over all documents estimates how often every rule says what on good
and on bad documents, taking the rules as independent given the quality, and a document is kept
when its posterior probability of being good reaches one half.  The estimation needs only how
often each combination of votes occurs, at most ``3 ** len(RULES)`` counts for any corpus.

Texts of fewer than ten words, and those where over a fifth of the words stand in repeated
five-word windows, fail outright.  A null or empty text has no words and so fails; repeated rows
are judged alike; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.words import RollingHash, blocks, mix, split_words, windows_inside
from dayledger.session import write_once

WINDOW = 5
SYMBOLS = b"[#*$%&|<>]"
FIELDS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_ended_lines", "n_plain_words",
)
BASE_FIELDS = FIELDS[:5]
ITERATIONS = 200


#: When each rule votes good and when bad; otherwise it abstains.
RULES = {
    "length": ("n_words >= 50", "n_words < 15"),
    "word_length": ("word_chars between 3.5 * n_words and 9 * n_words", "word_chars not between 2.5 * n_words and 13 * n_words"),
    "symbols": ("n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "repeated_lines": ("n_dup_lines < 0.05 * n_lines", "n_dup_lines > 0.3 * n_lines"),
    "repeated_words": ("n_repeat_words < 0.02 * n_words", "n_repeat_words > 0.1 * n_words"),
    "capitals": ("n_upper < 0.12 * n_letters", "n_upper > 0.35 * n_letters"),
    "sentence_ends": ("n_ended_lines > 0.6 * n_lines", "n_ended_lines < 0.2 * n_lines"),
    "plain_words": ("n_plain_words > 0.9 * n_words", "n_plain_words < 0.7 * n_words"),
}


def vote(good: str, bad: str) -> Column:
    return F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end")


def text_properties(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, one row per document."""
    schema = ", ".join(f"{name} long" for name in ("doc_id", *FIELDS))
    return docs.select("doc_id", "text").mapInArrow(_measure, schema)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_measure_block(block) for block in blocks(batch["text"])]
        columns = np.concatenate(found, axis=1) if found else np.zeros((len(FIELDS), 0), np.int64)
        yield pa.record_batch([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *FIELDS])


def _measure_block(block) -> np.ndarray:
    data, bounds = block.data, block.bounds
    words = split_words(block)
    total = len(words.hashes)

    def per_document(marks: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return np.diff(sums[bounds])

    def per_word_sum(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[words.first])

    # a word's characters: its bytes that do not continue a character
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = begins[words.ends] - begins[words.starts]

    repeated = np.zeros(total, bool)
    windows = RollingHash(words.hashes).windows(WINDOW)
    starts = np.flatnonzero(windows_inside(words.first, WINDOW, total)[: len(windows)])
    if len(starts):
        owner = np.repeat(np.arange(len(block)), np.diff(words.first))[starts]
        own = mix(windows[starts] ^ mix(owner.astype(np.uint64) + np.uint64(1)))
        order = np.sort(own)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            again = starts[np.isin(own, twice)]
            for step in range(WINDOW):
                repeated[again + step] = True

    # lines with a word: a hash over the whole line tells equal ones
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    breaks = data == 0x0A
    line_starts = np.flatnonzero(np.concatenate([[True], breaks])[:-1] | edge[:-1]) if len(data) else np.zeros(0, int)
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & breaks[line_ends - 1]) if len(data) else line_ends[:0]
    first_word = np.searchsorted(words.starts, line_starts)
    after_word = np.searchsorted(words.starts, line_ends)
    full = after_word > first_word
    line_starts, line_ends, after_word = line_starts[full], line_ends[full], after_word[full]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    lines = RollingHash(mix(data.astype(np.uint64) + np.uint64(1))).slices(line_starts, line_ends)
    lines = mix(lines ^ mix(line_owner.astype(np.uint64) + np.uint64(1)))
    first_seen = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(line_owner, minlength=len(block))
    ended = np.isin(data[words.ends[after_word - 1] - 1], np.frombuffer(b".!?:;\"'", np.uint8)) if len(lines) else lines

    upper = (data >= 65) & (data <= 90)
    letters = upper | ((data >= 97) & (data <= 122))
    letter_sums = np.concatenate([[0], np.cumsum(letters | (data >= 0x80))])
    plain = letter_sums[words.ends] - letter_sums[words.starts] >= words.ends - words.starts - 1
    return np.stack(
        [
            np.diff(words.first),
            per_word_sum(chars),
            per_document(np.isin(data, np.frombuffer(SYMBOLS[1:-1], np.uint8))),
            n_lines - np.bincount(line_owner[first_seen], minlength=len(block)),
            per_word_sum(repeated),
            n_lines,
            per_document(upper),
            per_document(letters),
            np.bincount(line_owner, weights=ended, minlength=len(block)).astype(np.int64),
            per_word_sum(plain),
        ]
    ).astype(np.int64)


def estimate_quality(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The posterior probability of good quality for every combination of votes.

    ``patterns`` holds a row of votes (-1, 0, 1) per combination and ``counts`` its documents.
    Starts from the majority of the votes, which also fixes which of the two classes is the good one.
    """
    chosen = np.stack([patterns == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    good = 1 / (1 + np.exp(-patterns.sum(axis=1).astype(float)))
    for _ in range(ITERATIONS):
        score = np.zeros((2, len(counts)))
        for k, weight in enumerate((counts * (1 - good), counts * good)):
            said = np.einsum("p,prv->rv", weight, chosen) + 0.5
            said /= said.sum(axis=1, keepdims=True)
            score[k] = np.einsum("prv,rv->p", chosen, np.log(said)) + np.log((weight.sum() + 1) / (counts.sum() + 2))
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-7:
            break
        good = new
    return good


def judged(docs: DataFrame) -> DataFrame:
    """Every document with its counts, votes, ``base_failed``, ``quality`` (posterior) and ``kept``."""
    spark = docs.sparkSession
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = text_properties(docs).withColumns({"base_failed": failed} | {rule: vote(*when) for rule, when in RULES.items()})
    measured = write_once(spark, measured, "votes")
    names = list(RULES)
    combinations = measured.groupBy(*names).count().collect()  # at most 3 ** len(RULES)
    votes_cast = np.array([row[:-1] for row in combinations], int).reshape(-1, len(names))
    quality = estimate_quality(votes_cast, np.array([row[-1] for row in combinations], float))
    rows = [(*map(int, row), float(q)) for row, q in zip(votes_cast, quality, strict=True)]
    table = spark.createDataFrame(rows, ", ".join(f"{name} int" for name in names) + ", quality double")
    return measured.join(F.broadcast(table), names).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every row of the ``documents`` table, with the counts behind it."""
    docs = judged(spark.read.parquet(f"{tables}/documents.parquet"))
    return docs.select("doc_id", *BASE_FIELDS, "base_failed", "kept", "quality", *RULES)
