"""Removing passages of 50 or more words that an earlier document already has.

Segments of documents that may share a window (see ``passages``) meet in shards.  Each shard keeps
the words of its distinct segments in a compressed FM-index, and the same segments are streamed
through it from their last word to their first.  The backward search tells for every word how far
the text from there on is found in the index; where it reaches the window's width, the suffixes with
the same window are looked up, and with them the first document that has it.

A word goes when any window that covers it also starts in a document with a smaller id.  Windows
are compared on the input, so a chain of copies keeps its first document only.  Null ids rank last
and do not count as earlier than each other; null and empty texts have no words; rows with the same
id never remove each other's text; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.fm_index import FMIndex
from dayledger.llm.passages import Unit, merged, repeated_runs, run_columns, with_runs
from dayledger.llm.suffixes import dense
from dayledger.llm.words import Block, RollingHash, split_words

WIDTH = 50


def word_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(block)
    return words.hashes, words.first


def first_seen(shard: pa.Table, width: int) -> pa.RecordBatch:
    """For runs of windows of every segment, the least rank of a document that has them."""
    codes = np.frombuffer(b"".join(shard["codes"].to_pylist()), np.uint64)
    lengths = shard["windows"].to_numpy().astype(np.int64) + width - 1
    n, owner = len(lengths), np.repeat(np.arange(len(lengths)), lengths)
    symbols = np.zeros(len(codes) + n, np.int64)
    symbols[np.arange(len(codes)) + owner] = dense(codes) + 1
    after = np.cumsum(lengths + 1)  # behind the 0 that follows each segment
    index = FMIndex(symbols, np.repeat(after, lengths + 1))

    # suffixes in order, grouped by their first ``width`` words, and the first document of each group
    windows = np.zeros(len(symbols), np.uint64)
    own = RollingHash(symbols.astype(np.uint64)).windows(width)
    windows[: len(own)] = own
    inside = np.repeat(after - 1, lengths + 1) - np.arange(len(symbols)) >= width
    in_order, full = windows[index.suffixes], inside[index.suffixes]
    new = np.concatenate([[True], (in_order[1:] != in_order[:-1]) | ~full[1:] | ~full[:-1]])
    ranks = np.repeat(shard["first_rank"].to_numpy(), lengths + 1)[index.suffixes]
    earliest = np.minimum.reduceat(ranks, np.flatnonzero(new))[np.cumsum(new) - 1]

    # stream every segment backwards; the longest go on alone
    order = np.argsort(-lengths, kind="stable")
    low, high = np.zeros(n, np.int64), np.full(n, len(symbols))
    found = np.zeros(len(symbols), np.int64)
    for step in range(1, int(lengths.max(initial=0)) + 1):
        active = order[: np.searchsorted(-lengths[order], -step, "right")]
        at = after[active] - 1 - step
        low[active], high[active] = index.extend(symbols[at], low[active], high[active])
        if step >= width:
            found[at] = earliest[low[active]]
    starts = after - lengths - 1
    return run_columns(shard, starts, found)


def seen_before(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``row_key`` and the word runs of every document that hold windows of earlier documents."""
    return repeated_runs(docs, Unit(word_codes, width, 8, 64), first_seen, "min(rank) < max(rank)", room=6 << 20)


def without_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``kept_text`` (the words left, one space between them), ``n_words`` and ``n_removed``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, runs in zip(batch["text"], batch["found"], strict=True):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                for start, end in reversed(merged(runs.as_py() or [])):
                    del words[start:end]
                kept.append(b" ".join(words))
                counts.append((total, total - len(words)))
            totals = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals[:, 0]), pa.array(totals[:, 1])],
                ["doc_id", "kept_text", "n_words", "n_removed"],
            )

    marked = with_runs(docs, seen_before(docs, width))
    return marked.mapInArrow(run, "doc_id long, kept_text string, n_words long, n_removed long")


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every row of ``documents``, with a digest of the kept words."""
    kept = without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
