"""How far the sources of each language differ in their terms, from an index built in a single pass.

Every task reads its texts once and counts terms in memory, by language and source.  When the memory set
aside is full, the counts leave as a run sorted by term.  The shuffle deals the runs to shards by term, where
Spark's sort merges them into one frequency for each term and source.

A source's share of a term is ``1 + floor(SCALE * (count + 2) / (N + 2 * V))`` with its ``N`` occurrences of
the language's ``V`` kept terms.  Two shares p and q differ by ``floor((p - q)**2 / (p + q))``.  The
divergence of two sources is the sum over all kept terms.  Most terms are missing from most sources, so it
starts from the value that two sources without any term would have.  Corrections follow for the terms that
one source has, by their distinct counts, and then for the terms that both have: those are summed up while
the merged index streams by, never emitted pair by pair.

Null texts, languages and sources count as empty texts.  A group without terms still takes part, a language
without kept terms has divergences of 0, repeated rows count each time, and an empty table gives no rows.
Very long texts are counted slice by slice.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayledger.session import settled, write_once

#: Terms are ASCII letters and all characters beyond ASCII; their UTF-8 bytes can be split like text.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BETWEEN = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
SLICE_BYTES = 1 << 20
#: A task's counts leave as a run beyond so many entries, or after so many bytes of text.
RUN_ENTRIES = 1 << 19
RUN_BYTES = 1 << 28
MIN_DOCUMENTS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10
RUN_SCHEMA = "lang string, term binary, source string, count long, documents long"


def term_slices(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lower case, a list for each slice; no term is cut."""
    text, start = text.lower(), 0  # bytes have only A-Z to lower
    while start < len(text):
        gap = BETWEEN.search(text, start + SLICE_BYTES)
        end = gap.start() if gap else len(text)
        yield TERM.findall(text, start, end)
        start = end


def index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ``RUN_SCHEMA`` sorted by term: the counts of as many texts as memory holds."""
    counts: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    entries = size = 0

    def run() -> Iterator[pa.RecordBatch]:
        parts = [
            pa.table(
                {
                    "lang": pa.array([lang] * len(found), pa.string()),
                    "term": pa.array(found.keys(), pa.binary()),
                    "source": pa.array([source] * len(found), pa.string()),
                    "count": pa.array(found.values(), pa.int64()),
                    "documents": pa.array([documents[lang, source][term] for term in found], pa.int64()),
                }
            )
            for (lang, source), found in counts.items()
            if found
        ]
        if parts:
            yield from pa.concat_tables(parts).sort_by([("lang", "ascending"), ("term", "ascending")]).to_batches(1 << 16)
        counts.clear()
        documents.clear()

    for batch in batches:
        for text, lang, source in zip(*(batch[c] for c in ("text", "lang", "source")), strict=True):
            text, group = text.as_py(), (lang.as_py(), source.as_py())
            found, seen = counts[group], set()
            before = len(found)
            for terms in term_slices(text):
                found.update(terms)
                seen.update(terms)
            documents[group].update(seen)
            entries += len(found) - before
            size += len(text)
            if entries >= RUN_ENTRIES or size >= RUN_BYTES:
                yield from run()
                entries = size = 0
    yield from run()


def frequencies(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, source, count, total``: how often each source has each kept term, and its whole language.

    ``first`` marks one row of each term.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"), "lang", "source")
    runs = texts.mapInArrow(index_runs, RUN_SCHEMA).repartition("lang", "term")
    merged = runs.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    merged = merged.withColumns(
        {
            "total": F.sum("count").over(term),
            "known": F.sum("documents").over(term),
            "first": F.row_number().over(term.orderBy("source")) == 1,
        }
    )
    return merged.where(F.col("known") >= min_documents).select("lang", F.col("term").cast("string").alias("term"), "source", "count", "total", "first")


def share(count: str, n: str) -> Column:
    """The share of a term with ``count`` of ``n`` occurrences, in whole numbers; ``v`` terms are kept."""
    return F.expr(f"1 + ({SCALE} * cast({count} + 2 as decimal(28, 0))) div cast({n} + 2 * v as decimal(28, 0))")


def difference(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def sources(docs: DataFrame, index: DataFrame) -> DataFrame:
    """A row for each ``lang`` and ``source``: occurrences ``n``, those of the language, its kept terms ``v``.

    ``none`` is the source's share of a term that it lacks, null where the language has no kept term.
    """
    sizes = index.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    langs = index.groupBy("lang").agg(F.sum("count").alias("lang_n"), F.count_if("first").alias("v"))
    found = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    return found.fillna(0, ["n", "lang_n", "v"]).withColumn("none", F.when(F.col("v") > 0, share("0L", "n")))


def shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms of two sources change in their divergence beyond the terms of each alone.

    A row of the input is a term with the shares of its sources, by source.
    """
    sums: Counter = Counter()
    for batch in batches:
        lists = batch["shares"]
        rows, flat = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy()), lists.flatten()
        p, none = flat.field("p").to_numpy(), flat.field("none").to_numpy()
        names, langs = flat.field("source").dictionary_encode(), batch["lang"].dictionary_encode()
        source, lang = names.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)[rows]
        width = len(names.dictionary)
        for gap in range(1, int(lists.value_lengths().to_numpy().max(initial=0))):
            a = np.flatnonzero(rows[gap:] == rows[:-gap])
            b = a + gap
            change = apart(p[a], p[b]) - apart(p[a], none[b]) - apart(none[a], p[b]) + apart(none[a], none[b])
            pairs, place = np.unique((lang[a] * width + source[a]) * width + source[b], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, place, change)
            for pair, value in zip(pairs.tolist(), total.tolist(), strict=True):
                left, right = divmod(pair, width)
                sums[langs.dictionary[left // width].as_py(), names.dictionary[left % width].as_py(), names.dictionary[right].as_py()] += value
    if sums:
        columns = [pa.array(c) for c in zip(*sums, strict=True)]
        yield pa.record_batch([*columns, pa.array(sums.values(), pa.int64())], ["lang", "source", "item", "value"])


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def source_pairs(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of every two sources of a language, both ways."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    absent = difference("none", "item_none")
    start = groups.join(other, "lang").where("source != item")
    start = start.select("lang", "source", "item", F.expr(f"coalesce(v * {absent}, 0)").alias("value"))
    counts = index.groupBy("lang", "source", "count").agg(F.count("*").alias("terms"))
    known = counts.join(groups, ["lang", "source"]).withColumn("p", share("count", "n"))
    alone = known.join(other, "lang").where("source != item")
    alone = alone.groupBy("lang", "source", "item").agg(F.expr(f"sum(terms * ({difference('p', 'item_none')} - {absent}))").alias("value"))
    shares = index.join(groups.select("lang", "source", "n", "v", "none"), ["lang", "source"]).withColumn("p", share("count", "n"))
    shares = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "none"))).alias("shares"))
    both = shares.select("lang", "shares").mapInArrow(shared_corrections, "lang string, source string, item string, value long")
    changes = alone.unionByName(both)
    swapped = changes.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return start.unionByName(changes).unionByName(swapped).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def marked_terms(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the terms that a source has more often than its language."""
    shares = index.join(groups, ["lang", "source"]).withColumns({"p": share("count", "n"), "q": share("total", "lang_n")})
    return shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(difference("p", "q")).alias("value"))


def ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Each source against every other one of its language (``pair``), and its ``top_terms`` marked terms (``term``)."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return settled(docs.sparkSession, "source-divergence", partial(_divergence, docs, min_documents, top_terms))


def _divergence(docs: DataFrame, min_documents: int, top_terms: int) -> DataFrame:
    spark = docs.sparkSession
    index = write_once(spark, frequencies(docs, min_documents), "index")
    groups = write_once(spark, sources(docs, index), "sources")
    terms = ranked(marked_terms(index, groups), "term").where(F.col("rank") <= top_terms)
    return ranked(source_pairs(index, groups), "pair").unionByName(terms)


def diverging_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The divergence of the sources of ``documents``."""
    return divergence(spark.read.parquet(f"{tables}/documents.parquet"))
