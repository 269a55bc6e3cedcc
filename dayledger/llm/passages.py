"""Shared passages: how equal windows of documents meet in one task without moving whole texts.

Every window of ``width`` elements (words or bytes) has an anchor: the least hash among the short
grams inside it.  Equal windows have equal anchors, and neighbouring windows mostly share theirs, so
a document falls into *segments*, runs of windows with one anchor.  Anchors that occur once cannot
belong to a repeated window; only segments whose anchor returns are sent to the task of that
anchor, one copy of each distinct content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.frames import row_key, whole_groups
from dayledger.llm.words import Block, RollingHash, blocks, ragged, sliding_minimum, windows_inside
from dayledger.session import settled, write_once

LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``codes`` gives the elements of a block, document by document."""

    codes: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    width: int
    gram: int
    max_windows: int


def least_grams(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of every ``width`` consecutive hashes and where it first stands."""
    place = np.uint64((1 << max(22, int(len(grams)).bit_length())) - 1)
    least = sliding_minimum(grams & ~place | np.arange(len(grams), dtype=np.uint64), width) & place
    return grams[least.astype(np.int64)], least


def segments_of(docs: DataFrame, unit: Unit) -> DataFrame:
    """One row per segment; ``rank`` orders documents, null ids last.

    ``again`` marks segments in which the anchor returns, so that their own windows may repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranks = batch["row_key"].to_numpy(), batch["rank"].to_numpy()
            for block in blocks(batch["text"]):
                codes, first = unit.codes(block)
                rolling = RollingHash(codes)
                n = max(len(codes) - unit.width + 1, 0)
                inside = np.flatnonzero(windows_inside(first, unit.width, len(codes))[:n])
                if not len(inside):
                    continue
                anchors, places = least_grams(rolling.windows(unit.gram), unit.width - unit.gram + 1)
                anchors, places = anchors[inside], places[inside]
                new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (np.diff(inside) > 1)])
                run_start = np.maximum.accumulate(np.where(new, np.arange(len(inside)), 0))
                cuts = np.flatnonzero(new | ((np.arange(len(inside)) - run_start) % unit.max_windows == 0))
                starts, windows = inside[cuts], np.diff(np.append(cuts, len(inside)))
                again = places[cuts] != places[np.append(cuts[1:], len(inside)) - 1]
                content = rolling.slices(starts, starts + windows + unit.width - 1)
                document = np.searchsorted(first, starts, "right") - 1
                yield pa.record_batch(
                    [
                        pa.array(keys[block.first + document]),
                        pa.array(ranks[block.first + document]),
                        pa.array(anchors[cuts].view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array((starts - first[document]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(again),
                    ],
                    ["row_key", "rank", "anchor", "content", "start", "windows", "again"],
                )

    texts = docs.select(row_key().alias("row_key"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("rank"), "text")
    return texts.mapInArrow(run, "row_key long, rank long, anchor long, content long, start int, windows int, again boolean")


def codes_of(docs: DataFrame, contents: DataFrame, unit: Unit) -> DataFrame:
    """The elements of every distinct content, read from the document that stands for it.

    ``contents`` has ``anchor, content, row_key, start, windows`` and any columns of longs to carry along.
    """
    extra = [c for c in contents.columns if c not in ("row_key", "start")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"]
            edges, fields = wanted.offsets.to_numpy(), wanted.flatten()
            starts = fields.field("start").to_numpy()
            lengths = fields.field("windows").to_numpy() + unit.width - 1
            edges = edges - edges[0]
            for block in blocks(batch["text"]):
                codes, first = unit.codes(block)
                low, high = edges[block.first], edges[block.first + len(block)]
                if low == high:
                    continue
                document = np.repeat(np.arange(len(block)), np.diff(edges[block.first : block.first + len(block) + 1]))
                begin = starts[low:high] + first[document]
                own = [codes[a : a + n].tobytes() for a, n in zip(begin.tolist(), lengths[low:high].tolist(), strict=True)]
                rows = [fields.field(c)[int(low) : int(high)] for c in extra]
                yield pa.record_batch([*rows, pa.array(own, pa.binary())], [*extra, "codes"])

    wanted = contents.groupBy("row_key").agg(F.collect_list(F.struct("start", *extra)).alias("wanted"))
    texts = docs.select(row_key().alias("row_key"), "text").join(wanted.hint("shuffle_hash"), "row_key")
    schema = ", ".join(f"{name} {kind}" for name, kind in contents.select(*extra).dtypes)
    return texts.select("text", "wanted").mapInArrow(run, f"{schema}, codes binary")


def by_anchor(contents: DataFrame, search: Callable[[pa.Table], pa.RecordBatch], schema: str, room: int) -> DataFrame:
    """Run ``search`` over shards of whole anchors: about ``room`` bytes, or one larger anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(search, whole_groups(batches, "anchor", room))

    return contents.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(run, schema)


def run_columns(shard: pa.Table, starts: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
    """Per segment of ``shard``, its runs of windows with equal ``firsts``; its windows begin at ``starts``."""
    windows = shard["windows"].to_numpy().astype(np.int64)
    at = ragged(starts, windows)
    owner = np.repeat(np.arange(len(windows)), windows)
    values = firsts[at]
    new = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (np.diff(owner) > 0)])[: len(at)])
    begin = at[new] - starts[owner[new]]
    end = np.append(at[new[1:] - 1], at[-1:])[: len(new)] - starts[owner[new]] + 1
    offsets = np.searchsorted(owner[new], np.arange(len(windows) + 1)).astype(np.int32)
    fields = [pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(values[new])]
    runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["begin", "end", "first"]))
    columns = [shard[c].combine_chunks() for c in ("anchor", "content")]
    return pa.record_batch([*columns, runs], ["anchor", "content", "found"])


def repeated_runs(
    docs: DataFrame, unit: Unit, search: Callable[[pa.Table, int], pa.RecordBatch], shared: str, room: int
) -> DataFrame:
    """``row_key`` and ``runs``: where each document repeats what a document of lower rank has.

    ``search`` gets a shard of distinct segments, with ``first_rank`` and ``total`` of the documents that
    have them, and returns ``run_columns``; ``shared`` is the condition, over the segments of an anchor,
    for looking into them.
    """
    return settled(docs.sparkSession, "repeated-runs", partial(_repeated_runs, docs, unit, search, shared, room))


def _repeated_runs(
    docs: DataFrame, unit: Unit, search: Callable[[pa.Table, int], pa.RecordBatch], shared: str, room: int
) -> DataFrame:
    spark = docs.sparkSession
    segments = write_once(spark, segments_of(docs, unit), "segments").repartition("anchor")
    anchors = segments.groupBy("anchor").agg(F.expr(shared).alias("shared")).where("shared")
    segments = write_once(spark, segments.join(anchors, "anchor", "left_semi"), "shared-segments")
    contents = segments.groupBy("anchor", "content").agg(
        F.min("rank").alias("first_rank"),
        F.count("*").alias("total"),
        F.min(F.struct("row_key", "start", "windows")).alias("sample"),
    )
    codes = codes_of(docs, contents.select("anchor", "content", "first_rank", "total", "sample.*"), unit)
    schema = "anchor long, content long, found array<struct<begin: int, end: int, first: long>>"
    found = by_anchor(codes, partial(search, width=unit.width), schema, room)
    seen = segments.join(found, ["anchor", "content"]).select("row_key", "rank", "start", F.explode("found").alias("run"))
    seen = seen.where("run.first < rank").select("row_key", (F.col("start") + F.col("run.begin")).alias("begin"), (F.col("start") + F.col("run.end") + unit.width - 1).alias("end"))
    return seen.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("found"))


def merged(runs: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Sorted runs with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for run in runs:
        begin, end = run["begin"], run["end"]
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``found`` of every document; the texts are hashed into place, not sorted."""
    texts = docs.select("doc_id", "text", row_key().alias("row_key"))
    return texts.join(runs.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "found")
