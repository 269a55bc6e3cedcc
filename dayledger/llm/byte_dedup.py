"""Removing long byte strings that occur more than once, ordered by prefix-free parsing.

Segments of documents that may share a window (see ``passages``) meet in shards.  In a shard, a
rolling hash over ``TRIGGER`` bytes picks the places where phrases begin; each phrase reaches over
the trigger that ends it, so no end of a phrase is the beginning of another's.  Highly
repetitive text then is a short dictionary of distinct phrases and a parse that names them in turn.
Suffixes are sorted in these two only.  The order of any position in the shard follows from the rank
of the rest of its phrase in the dictionary and, for equal ones, the rank of the parse behind it.
Positions whose next ``width`` bytes are the same are neighbours in that order.

Every byte covered by a string of ``width`` bytes that also starts anywhere else goes, first
occurrences and overlapping ones included.  Null and empty texts have no bytes; repeated rows are
occurrences of their own, so they lose what they share; null ids are kept; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.passages import LAST_ID, Unit, merged, repeated_runs, run_columns, with_runs
from dayledger.llm.suffixes import dense, order_of, rank_pairs, suffix_ranks
from dayledger.llm.words import Block, RollingHash, ragged

WIDTH = 400
TRIGGER = 8
PHRASE = 16
FIRST_ID = -(1 << 63)


def byte_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.data, block.bounds


class PrefixFreeParse:
    """The phrases of strings stored one after another, with the suffix ranks of dictionary and parse."""

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        rolling = RollingHash(data)
        string_end = np.repeat(edges[1:], np.diff(edges))
        begins = np.zeros(len(data), bool)
        grams = rolling.windows(TRIGGER)
        begins[: len(grams)] = grams % PHRASE == 0
        begins &= np.arange(len(data)) + TRIGGER <= string_end
        begins[edges[:-1]] = True
        self.starts = np.flatnonzero(begins)
        limit = string_end[self.starts]
        following = np.append(self.starts[1:], len(data))
        self.last = following >= limit
        lengths = np.where(self.last, limit, np.minimum(following + TRIGGER, limit)) - self.starts

        _, sample, self.phrase = np.unique(
            rolling.slices(self.starts, self.starts + lengths), return_index=True, return_inverse=True
        )
        size = lengths[sample]
        ends = np.cumsum(size)
        self.entry = ends - size
        self.dictionary = self.sorted_dictionary(data[ragged(self.starts[sample], size)], np.repeat(ends, size))
        names = dense(self.dictionary[self.entry])[self.phrase]
        parse_ends = np.searchsorted(self.starts, limit)
        self.parse = suffix_ranks(names, parse_ends)

    @staticmethod
    def sorted_dictionary(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Suffix ranks of the distinct phrases, from their first four bytes on."""
        n, key = len(data), np.zeros(len(data), np.int64)
        for step in range(4):
            later = np.arange(n) + step
            key = key << 9 | np.where(later < ends, data[np.minimum(later, n - 1)].astype(np.int64) + 1, 0)
        return suffix_ranks(dense(key), ends, known=4)

    def corpus_order(self, at: np.ndarray) -> np.ndarray:
        """The given positions in the order of the suffixes that begin there."""
        own = np.searchsorted(self.starts, at, "right") - 1
        rest = self.dictionary[self.entry[self.phrase[own]] + at - self.starts[own]]
        behind = np.where(self.last[own], 0, self.parse[np.minimum(own + 1, len(self.parse) - 1)] + 1)
        return order_of(rank_pairs(dense(rest), dense(behind)))


def repeated_windows(shard: pa.Table, width: int) -> pa.RecordBatch:
    """For runs of windows of every segment, whether they occur more than once."""
    data = np.frombuffer(b"".join(shard["codes"].to_pylist()), np.uint8)
    windows = shard["windows"].to_numpy().astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(windows + width - 1)])
    at = ragged(edges[:-1], windows)
    order = PrefixFreeParse(data, edges).corpus_order(at)
    strings = RollingHash(data).windows(width)[at[order]]
    same = strings[1:] == strings[:-1]
    again = np.repeat(shard["total"].to_numpy() > 1, windows)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    found = np.full(len(data), LAST_ID)
    found[at[again]] = FIRST_ID
    return run_columns(shard, edges[:-1], found)


def without_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, runs in zip(batch["text"], batch["found"], strict=True):
                data, spans = (text.as_py() or "").encode(), merged(runs.as_py() or [])
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                counts.append((len(data), len(data) - len(kept[-1]), len(spans)))
            totals = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(kept, pa.binary()), *map(pa.array, totals.T)],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    unit = Unit(byte_codes, width, min(48, width // 2), 1024)
    found = repeated_runs(docs, unit, repeated_windows, "count(*) > 1 or max(again)", room=3 << 19)
    return with_runs(docs, found).mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def deduplicated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every row of ``documents``, with a digest of the kept bytes."""
    kept = without_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
