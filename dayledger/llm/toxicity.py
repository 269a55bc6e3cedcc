"""Toxicity of documents and the sentences that cause it, learnt from document labels alone.

A document is a bag of sentences and counts as toxic when at least one of them is.  Each sentence
gets a probability from its words and word beginnings; a document's is their noisy-or,
``1 - product(1 - p)``.  Training maximises the likelihood of the document labels through that
combination, so the blame settles on the sentences that toxic documents have and clean ones lack.

The features are the ``FEATURES`` words and word beginnings whose document counts tell the classes
apart best.  Features and weights are learnt from at most ``TRAINING_ROWS`` labelled documents, half
from either class if there are enough, taken in the order of a hash of their ids.

A null or empty text has no sentence; its score is the base rate of a sentence without known words.
Rows without a label, or with a null one, teach nothing.  Without any labelled row every score is
the same small probability.  Repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.session import intermediate_tables, write_once

FEATURES = 4096
TRAINING_ROWS = 12_000
BEGINNING = 5
STEPS = 300
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"\w+")


def sentences(text: str) -> list[str]:
    return [part for part in SENTENCE_END.split(text) if part and not part.isspace()]


def features(text: str) -> set[str]:
    """The lower-case words of a sentence or document, and the beginnings of its longer ones."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:BEGINNING] + "*" for word in words if len(word) >= BEGINNING}


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of the features it has."""

    weights: dict[str, float]
    bias: float

    def sentence_scores(self, parts: list[str]) -> list[float]:
        known = self.weights.keys()
        odds = [self.bias + sum(self.weights[f] for f in features(part) & known) for part in parts]
        return [1 / (1 + float(np.exp(-min(max(x, -30), 30)))) for x in odds]

    def document_score(self, scores: list[float]) -> float:
        clean = 1.0
        for score in scores or self.sentence_scores([""]):
            clean *= 1 - score
        return 1 - clean


def fit(documents: pa.ListArray, labels: np.ndarray, known: list[str]) -> ToxicityModel:
    """Fit weights by gradient steps on the noisy-or likelihood of the labels.

    ``documents`` holds, for every document and sentence, the positions in ``known`` of its features.
    """
    parts = documents.flatten()
    n, y = len(parts), labels.astype(float)
    bias, bias_speed = -5.0, 1e-8
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, bias)
    document_of = np.repeat(np.arange(len(y)), documents.value_lengths())
    sentence_of = np.repeat(np.arange(n), parts.value_lengths())
    columns = parts.flatten().to_numpy().astype(np.int64)
    weights, speed = np.zeros(len(known)), np.full(len(known), 1e-8)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    for _ in range(STEPS):
        odds = np.clip(bias + np.bincount(sentence_of, weights[columns], n), -30, 30)
        p = 1 / (1 + np.exp(-odds))
        log_clean = np.bincount(document_of, -np.logaddexp(0, odds), len(y))
        toxic = -np.expm1(log_clean)
        # d log-likelihood / d odds of a sentence: -p in a clean document, p * clean / toxic in a toxic one
        pull = np.where(y == 1, np.exp(log_clean) / np.maximum(toxic, 1e-12), -1.0) * balance
        gradient = pull[document_of] * p
        slope = np.bincount(columns, gradient[sentence_of], len(known)) - 1e-6 * weights
        speed += slope**2
        bias_speed += gradient.sum() ** 2
        weights += 0.3 * slope / np.sqrt(speed)
        bias += 0.3 * gradient.sum() / np.sqrt(bias_speed)
    used = np.flatnonzero(np.abs(weights) > 1e-3)
    return ToxicityModel({known[i]: float(weights[i]) for i in used}, float(bias))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents outside the held-out fifth, half from each class."""
    marks = labels.where(~held_out()).groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    halves = [marks.where(F.col("toxic") == label).orderBy(*order).limit(rows // 2) for label in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # at most ``rows`` ids
    return docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")


def train(rows: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of a bounded training set."""
    with intermediate_tables(rows.sparkSession, "toxicity"):
        return _trained(rows)


def _trained(rows: DataFrame) -> ToxicityModel:
    rows = write_once(rows.sparkSession, rows, "toxicity-training")
    totals = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    counts = rows.mapInArrow(_feature_counts, "feature string, clean long, toxic long").groupBy("feature")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 3")
    rates = [F.sqrt(F.col(name) / (totals.get(label, 0) + 1)) for label, name in enumerate(("clean", "toxic"))]
    best = counts.orderBy(F.abs(rates[1] - rates[0]).desc(), "feature").limit(FEATURES)
    known = [row.feature for row in best.select("feature").collect()]
    encoded = rows.mapInArrow(_encoding(known), "toxic int, parts array<array<int>>").toArrow()
    return fit(pa.concat_arrays(encoded["parts"].chunks or [pa.array([], pa.list_(pa.list_(pa.int32())))]), encoded["toxic"].to_numpy(), known)


def _encoding(known: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {feature: i for i, feature in enumerate(known)}
        for batch in batches:
            parts = [
                [[index[f] for f in features(part) if f in index] for part in sentences(text.as_py()) or [""]]
                for text in batch["text"]
            ]
            yield pa.record_batch([batch["toxic"], pa.array(parts, pa.list_(pa.list_(pa.int32())))], ["toxic", "parts"])

    return run


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            for feature in features(text.as_py()):
                counts.setdefault(feature, [0, 0])[toxic] += 1
        both = np.array(list(counts.values()), np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(counts, pa.string()), pa.array(both[:, 0]), pa.array(both[:, 1])], ["feature", "clean", "toxic"])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``toxic_sentences``: those that alone would make a document toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [], []
            for text in batch["text"]:
                parts = sentences(text.as_py() or "")
                own = model.sentence_scores(parts)
                scores.append(model.document_score(own))
                found.append([part for part, score in zip(parts, own, strict=True) if score >= 0.5])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "score", "toxic_sentences"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, toxic_sentences array<string>")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below one half, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (sentences(text.as_py() or "") for text in batch["text"])
            scores = [model.document_score(model.sentence_scores(own)) for own in parts]
            yield batch.filter(pa.array([score < 0.5 for score in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Every fifth document by the checksum of its id, never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every row of ``documents``, from a model of the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(training_rows(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    scored = with_toxicity(docs, model).withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
