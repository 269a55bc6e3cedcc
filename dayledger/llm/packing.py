"""Best-fit packing of tokenised documents into training sequences.

Documents are encoded once, where they lie, and cut into pieces of at most ``capacity`` tokens.
Packing then proceeds in bulk supersteps, longest pieces first.  Pieces of one length are
interchangeable, and so are sequences with the same gap, so a superstep handles a whole length at
once: its pieces go to the smallest gap that holds them (the successor in the sorted gaps), pieces
competing for gaps are served by rank, the gaps shrink, and the sweep repeats until the length is
placed.  The plan for a superstep needs counts per length only - at most ``capacity`` numbers,
however many documents there are.  Every piece then finds its sequence from its distributed
rank among the pieces of its length.

A null or empty text is a document of one end token.  Repeated rows are packed one by one; a null
``doc_id`` is kept; columns other than ``doc_id`` and ``text`` are ignored; no documents give no
pieces.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dayledger.llm.vocabulary import tokenizer_file
from dayledger.session import settled, write_once

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END_TOKEN = 1
REMEMBERED_WORDS = 600_000
LATIN_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
LATIN_WORD = re.compile(f"[A-Za-z{LATIN_LETTERS}{LATIN_LETTERS[:-2].upper()}]+")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
RUNS = "length long, first long, n long, first_sequence long, offset long"


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, remembered by the word's bytes.

    The vocabulary's pattern drops white space and never joins words across it, so a text's ids
    are those of its words.  A full stop or comma behind a letter is a token of its own, and words
    of Latin letters need none of the tokenizer's splitting rules, only its merges.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
        self.merges = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in LATIN_LETTERS}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(word) > 1 and word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif LATIN_WORD.fullmatch(text := word.decode()):
            tokens = self.merges.tokenize(text.lower().translate(self.spelling))
            ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        else:
            encoded = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" not in data:  # marks of special tokens are matched in their own case
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


def token_pieces(docs: DataFrame, vocabulary: str = VOCABULARY, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, with the task that made them and their place among its own of that length."""
    return docs.select("doc_id", "text").mapInArrow(_encoding(vocabulary, capacity), PIECES)


def _encoding(vocabulary: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = END_TOKEN.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = WordIds(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = words.of_text(text.as_py()) + end
                for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[low : low + 4 * capacity]
                    n = len(own) // 4
                    rows.append((doc_id, piece, low // 4, n, zlib.crc32(own), part, int(seen[n])))
                    seen[n] += 1
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "place")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length, longest first, each in the smallest gap that holds it.

    Returns runs ``(length, first, n, first_sequence, offset)``: the pieces of that length with
    ranks first .. first + n - 1 stand at ``offset`` of sequences first_sequence, first_sequence + 1, ...
    """
    runs, gaps, opened = [], [], 0  # gaps: (gap, first sequence, sequences), sorted
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, free = gaps.pop(at)
            else:
                gap, first, free = capacity, opened, -(-left // (capacity // length))
                opened += free
            each = min(gap // length, left)
            whole = min(free, left // each)  # sequences that take ``each`` pieces
            for layer in range(each):
                runs.append((length, rank, whole, first, capacity - gap + layer * length))
                rank += whole
            left -= each * whole
            if gap > each * length:
                insort(gaps, (gap - each * length, first, whole))
            if free > whole:
                insort(gaps, (gap, first + whole, free - whole))
    return runs


def pack(docs: DataFrame, vocabulary: str = VOCABULARY, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; sequences are filled without holes."""
    return settled(docs.sparkSession, "packed", partial(_packed, docs, vocabulary, capacity))


def _packed(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    spark = docs.sparkSession
    pieces = write_once(spark, token_pieces(docs, vocabulary, capacity), "pieces")
    per_part = pieces.groupBy("length", "part").count()
    counts = {row.length: row.n for row in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    runs = spark.createDataFrame(best_fit(counts, capacity), RUNS)  # bounded by the capacity
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("place") + F.col("before"))
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n"))
    placed = ranked.join(F.broadcast(runs.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & inside)
    sequence = (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence, "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 4,096 tokens."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"))
