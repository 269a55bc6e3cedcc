"""Finding benchmark passages in documents, changed words included, with spaced-seed hashes.

A seed hashes the words of a window at the positions that a fixed mask keeps, so a changed word at
an ignored position leaves the hash as it is.  The seeds of all benchmark texts are joined with
those of the documents; a Bloom filter of at most ``FILTER_BITS`` bits keeps document seeds that no
benchmark text has from being shuffled.  Around each hit both texts are compared word by word along
the hit's alignment: a passage is found where ``PASSAGE`` words in a row (all of a shorter benchmark
text) agree in at least ``AGREEMENT`` of them.

Words are compared with A-Z in lower case.  Benchmark texts shorter than the masks are only found where they
are a whole document, as such phrases occur in others by chance.  Null and empty texts match nothing; repeated rows are judged
alike, and so are repeated benchmark texts; columns other than the ids and texts are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.frames import row_key
from dayledger.llm.words import blocks, mix, split_words
from dayledger.session import settled, write_once

#: Positions that each mask keeps of ten words.
MASKS = ((0, 1, 2, 4, 7, 9), (0, 2, 3, 5, 6, 9), (0, 1, 4, 5, 8, 9))
SPAN = 10
PASSAGE = 13
AGREEMENT = 0.8
CONTEXT = 256
FILTER_BITS = 1 << 27
#: With 32 bits and 8 probes a seed, about one foreign seed in 100,000 passes: few documents hold one.
BITS_PER_SEED = 32
PROBES = 8
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, (len(MASKS), SPAN), np.int64).astype(np.uint64) | np.uint64(1)


def seeds(hashes: np.ndarray) -> np.ndarray:
    """One row per mask: the seed of the window that begins at each word."""
    n = max(len(hashes) - SPAN + 1, 0)
    found = np.zeros((len(MASKS), n), np.uint64)
    for row, (mask, factors) in enumerate(zip(MASKS, MULTIPLIERS, strict=True)):
        for position in mask:
            found[row] += hashes[position : position + n] * factors[position]
    return mix(found)


def whole_text_seeds(hashes: np.ndarray) -> np.ndarray:
    """The seeds of a text as ``seeds`` gives them; one shorter than the masks counts as if filled up to their span."""
    return seeds(np.pad(hashes, (0, max(SPAN - len(hashes), 0))) if len(hashes) else hashes)


def filter_bit(seed: np.ndarray, probe: int, size: int) -> np.ndarray:
    """One of the bits that a seed sets in a Bloom filter of ``size`` bits (a power of two)."""
    return (seed + np.uint64(probe) * (seed >> np.uint64(32) | np.uint64(1))) & np.uint64(size - 1)


def _benchmark_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = []
        for block in blocks(batch["text"]):
            own = split_words(block, lower=True)
            words += [own.hashes[a:b].tobytes() for a, b in zip(own.first, own.first[1:], strict=False)]
        yield pa.record_batch([batch["item_id"], pa.array(words, pa.binary())], ["item_id", "item_words"])


def _benchmark_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, words in zip(batch["item"], batch["item_words"], strict=True):
            found = whole_text_seeds(np.frombuffer(words.as_py(), np.uint64))
            n = found.shape[1]
            columns = np.full(found.size, item.as_py()), np.tile(np.arange(n), len(MASKS)), found.ravel().view(np.int64)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["item", "item_at", "seed"])


def seed_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """The Bloom filter of the benchmark's seeds as a packed bit array."""
    total = benchmark_seeds.count()
    size = min(max(1 << (BITS_PER_SEED * total).bit_length(), 1 << 16), FILTER_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["seed"].to_numpy().view(np.uint64)
            bits = np.unique(np.concatenate([filter_bit(own, probe, size) for probe in range(PROBES)]))
            yield pa.record_batch([pa.array(bits.view(np.int64))], ["bit"])

    words = benchmark_seeds.select("seed").mapInArrow(run, "bit long").groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("set")
    )
    packed = np.zeros(size // 8, np.uint8)
    for row in words.toLocalIterator():  # at most FILTER_BITS / 8 rows
        packed[row.byte] = row.set
    return packed


def _hits(packed: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each stretch of a document around seeds that pass the filter: its words and those seeds."""

    def passing(found: np.ndarray) -> np.ndarray:
        hit = np.arange(found.size)
        for probe in range(PROBES):
            bit = filter_bit(found.ravel()[hit], probe, len(packed) * 8)
            hit = hit[packed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0]
        return np.stack(np.unravel_index(hit, found.shape)) if found.size else np.zeros((2, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch["row_key"].to_numpy(), []
            for block in blocks(batch["text"]):
                words = split_words(block, lower=True)
                found = seeds(words.hashes)
                lengths = np.diff(words.first)
                for short in np.flatnonzero((lengths > 0) & (lengths < SPAN)):
                    text = words.hashes[words.first[short] : words.first[short + 1]]
                    own = whole_text_seeds(text)
                    own = own[passing(own)[0], 0]
                    if len(own):
                        rows.append((keys[block.first + short], 0, text.tobytes(), own.view(np.int64), np.zeros(len(own), np.int64)))
                mask, at = passing(found)
                document = np.searchsorted(words.first, at, "right") - 1
                inside = at + SPAN <= words.first[document + 1]
                order = np.argsort(at[inside], kind="stable")
                at, mask, document = at[inside][order], mask[inside][order], document[inside][order]
                far = (np.diff(at) > CONTEXT) | (np.diff(document) > 0)
                ends = np.append(np.flatnonzero(far) + 1, len(at)) if len(at) else []
                low = 0
                for high in ends:
                    first, last = words.first[document[low] : document[low] + 2]
                    start = max(at[low] - CONTEXT, first)
                    stretch = words.hashes[start : min(at[high - 1] + SPAN + CONTEXT, last)]
                    own = found[mask[low:high], at[low:high]].view(np.int64)
                    rows.append((keys[block.first + document[low]], int(start - first), stretch.tobytes(), own, at[low:high] - start))
                    low = high
            names = ("row_key", "stretch_at", "stretch", "seeds", "seeds_at")
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which words of a stretch belong to a passage of the benchmark text it is aligned with."""
    for batch in batches:
        keep, first, last = [], [], []
        for i, (text, item, shift) in enumerate(zip(batch["stretch"], batch["item_words"], batch["shift"].to_numpy(), strict=True)):
            text, item = np.frombuffer(text.as_py(), np.uint64), np.frombuffer(item.as_py(), np.uint64)
            low, high = max(shift, 0), min(shift + len(item), len(text))
            width = min(PASSAGE, len(item))
            if high - low < width:
                continue
            same = np.concatenate([[0], np.cumsum(text[low:high] == item[low - shift : high - shift])])
            good = np.flatnonzero(same[width:] - same[:-width] >= AGREEMENT * width)
            if len(good):
                keep.append(i)
                first.append(low + good[0])
                last.append(low + good[-1] + width)
        kept = batch.select(["row_key", "item", "stretch_at"]).take(pa.array(keep, pa.int64()))
        start = pa.array(np.array(first, np.int64) + kept["stretch_at"].to_numpy())
        end = pa.array(np.array(last, np.int64) + kept["stretch_at"].to_numpy())
        yield pa.record_batch([kept["row_key"], kept["item"], start, end], ["row_key", "item", "first_word", "after_word"])


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row_key``, ``item_id`` and the words ``first_word``..``after_word - 1`` of every benchmark passage found."""
    return settled(docs.sparkSession, "leaked-passages", partial(_leaked_passages, docs, benchmark))


def _leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").mapInArrow(_benchmark_words, "item_id long, item_words binary")
    items = items.groupBy("item_words").agg(F.min("item_id").alias("item_id"), F.xxhash64("item_words").alias("item"))
    items = write_once(spark, items, "benchmark-words")
    known = items.select("item", "item_words").mapInArrow(_benchmark_seeds, "item long, item_at long, seed long")
    known = write_once(spark, known, "benchmark-seeds")
    texts = docs.select(row_key().alias("row_key"), "text")
    schema = "row_key long, stretch_at long, stretch binary, seeds array<long>, seeds_at array<long>"
    stretches = write_once(spark, texts.mapInArrow(_hits(seed_filter(known)), schema).distinct(), "seed-hits")
    hits = stretches.select("row_key", "stretch_at", F.explode(F.arrays_zip("seeds", "seeds_at")).alias("hit"))
    hits = hits.select("row_key", "stretch_at", "hit.*").withColumnRenamed("seeds", "seed")
    aligned = hits.join(known, "seed").select("row_key", "stretch_at", "item", (F.col("seeds_at") - F.col("item_at")).alias("shift"))
    pairs = aligned.distinct().join(stretches.drop("seeds", "seeds_at"), ["row_key", "stretch_at"])
    pairs = pairs.join(items.select("item", "item_words"), "item")
    found = pairs.mapInArrow(_verified, "row_key long, item long, first_word long, after_word long")
    return found.join(items.select("item", "item_id"), "item").drop("item")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with ``contaminated`` and the ``passages`` (item id and word range) found in each."""
    passages = F.sort_array(F.collect_set(F.struct("item_id", "first_word", "after_word"))).alias("passages")
    found = leaked_passages(docs, benchmark).groupBy("row_key").agg(passages)
    kept = [c for c in docs.columns if c not in ("row_key", "contaminated", "passages")]
    keyed = docs.select(*kept, row_key().alias("row_key"))
    marked = keyed.join(found.withColumn("contaminated", F.lit(True)), "row_key", "left").drop("row_key")
    return marked.withColumn("contaminated", F.coalesce("contaminated", F.lit(False)))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    found = leaked_passages(docs, benchmark).select(F.col("row_key").alias("_row_key")).distinct()
    clean = docs.withColumn("_row_key", row_key()).join(found.hint("shuffle_hash"), "_row_key", "left_anti")
    return clean.select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of ``documents``, marked by whether it holds a passage of ``benchmark``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    marked = contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return marked.select("doc_id", "contaminated", "passages")
