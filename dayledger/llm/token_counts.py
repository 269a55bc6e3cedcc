"""Exact token counts of whole documents, with huge texts spliced from overlapping chunks.

The vocabulary shows where encodings can be cut: when no piece holds a space mark behind another
character, no token spans the step from a word to the space behind it, whatever stands before.
Texts of up to about ``chunk_chars`` characters are therefore counted word by word with remembered counts.

A longer text is encoded in chunks of that size, each reaching ``overlap`` characters into the next one.  Where
two chunks overlap, they are spliced at the first token boundary that both encodings share and the vocabulary
proves stable: tokens before it are counted in the left chunk and the others in the right one.  When the overlap
holds none, it is doubled and both chunks are encoded again, up to the end of the text.  So a very long text
takes memory for two chunks, unless it has no words to part.

A null text counts as empty (0 tokens); a model whose pieces do span such steps is given every text
whole.  Repeated rows are counted one by one; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.vocabulary import tokenizer_file

MARK = "▁"
MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 64
REMEMBERED_WORDS = 400_000
UNIT = re.compile(" ( *[^ ]*)")


class TokenCounter(dict):
    """Tokens of texts; as a dict, the remembered counts of words and the spaces before them."""

    def __init__(self, model: str, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        super().__init__({"": 1})
        self.model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(model))
        self.chunk_chars, self.overlap = chunk_chars, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.cuts_are_stable = not any(MARK in piece.lstrip(MARK) for piece in pieces)

    def __missing__(self, unit: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self[""] = 1
        n = self[unit] = len(self.model.encode(unit))
        return n

    def count(self, text: str) -> int:
        if not self.cuts_are_stable:
            return len(self.model.encode(text))
        text = text.replace(MARK, " ")
        return self.count_words(text) if len(text) <= self.chunk_chars + self.overlap else self.count_spliced(text)

    def count_words(self, text: str) -> int:
        """Tokens of a text, from the remembered counts of its words."""
        if not text:
            return 0
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(map(self.__getitem__, UNIT.findall(" " + text)))
        return sum(map(self.__getitem__, text.split(" ")))

    def count_spliced(self, text: str) -> int:
        """Tokens of a long text, from the encodings of overlapping chunks."""
        total = splice = low = 0
        near = self.chunk_chars
        left = self.encoded(text, low, near + self.overlap)
        while near + self.overlap < len(text):
            reach = self.overlap
            right = self.encoded(text, near, near + self.chunk_chars + reach)
            while (cut := common_boundary(text, left, right, near + reach)) is None:
                if near + reach >= len(text):
                    return total + len(left) - bisect_left(left, splice)
                reach *= 2
                left = self.encoded(text, low, near + reach)
                right = self.encoded(text, near, near + self.chunk_chars + reach)
            total += bisect_left(left, cut) - bisect_left(left, splice)
            splice, low, near, left = cut, near, max(near + self.chunk_chars, cut), right
        return total + len(left) - bisect_left(left, splice)

    def encoded(self, text: str, low: int, high: int) -> list[int]:
        """Where in ``text`` each token of ``text[low:high]`` begins when that part is encoded on its own."""
        return [low + begin for begin, _ in self.model.encode(text[low:high], return_type="offset_mapping")["offsets"]]


def common_boundary(text: str, left: list[int], right: list[int], high: int) -> int | None:
    """The first place before ``high`` where a token begins in both encodings and a word ends."""
    shared = set(right[: bisect_left(right, high)]).intersection(left[bisect_left(left, right[0]) :])
    return min((p for p in shared if p > right[0] and text[p] == " " != text[p - 1]), default=None)


def token_counts(docs: DataFrame, model: str = MODEL, limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``."""
    counted = docs.select("doc_id", "text").mapInArrow(_counting(model), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _counting(model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                    "n_tokens": pa.array(map(counter.count, texts), pa.int64()),
                }
            )

    return run


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"))
