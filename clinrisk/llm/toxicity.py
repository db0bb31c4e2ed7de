"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a small vector; the product of two vectors is the weight of the pair. So the machine learns
that an insult next to the mention of a group counts for more than both apart.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import training_sample
from .rows import CACHE_ENTRIES, kept_in_process

#: Hash buckets for terms, and how many of them the machine keeps.
BUCKETS, KEPT = 1 << 18, 4096
#: How far, in standard deviations, a term's positive documents must depart from their expected number.
DEPARTURE = 4.0
FACTORS, ROUNDS, RATE, DECAY = 8, 150, 0.05, 1e-4
#: Labelled documents that a model is fitted on.
TRAINING_DOCUMENTS = 20_000
_words = re.compile(r"\w+").findall


def word_terms(word: str) -> tuple[int, ...]:
    """Buckets of a word and of its first four and five letters, which inflected forms share."""
    return tuple(zlib.crc32(term.encode()) % BUCKETS for term in (word, f"{word[:5]}+", f"{word[:4]}++"))


class DocumentTerms(dict):
    """Positions of a word's terms among those that ``place`` keeps (-1: dropped), remembered for each word."""

    def __init__(self, place: np.ndarray):
        super().__init__()
        self._place = place

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        found = self[word] = tuple(p for p in map(int, self._place[list(word_terms(word))]) if p >= 0)
        return found

    def of(self, text: str | None) -> np.ndarray:
        found = set().union(*map(self.__getitem__, set(_words((text or "").lower()))))
        return np.fromiter(found, "int32", len(found))


@dataclass
class FactorizationMachine:
    """``place`` maps a bucket to its row in ``weights`` and ``vectors``."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, terms: np.ndarray) -> float:
        vectors = self.vectors[terms]
        pairs = (vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum() / 2
        return float(self.bias + self.weights[terms].sum() + pairs)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and positive documents of each bucket, summed within the task."""
    terms, counts = DocumentTerms(np.arange(BUCKETS)), np.zeros((2, BUCKETS), "int64")
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            own = terms.of(text)
            counts[0, own] += 1
            counts[1, own] += label
    used = np.nonzero(counts[0])[0]
    yield pa.record_batch([pa.array(used.astype("int32")), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["term", "documents", "positives"])


def fit_factors(rows: list[np.ndarray], labels: np.ndarray, terms: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors that minimize the log loss, by Adam over all rows at once."""
    weights = np.zeros((terms, 1 + FACTORS))
    weights[:, 1:] = np.random.default_rng(7).normal(0, 0.02, (terms, FACTORS))
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    bias, n = float(np.log(share / (1 - share))), max(1, len(rows))
    term = np.concatenate([*rows, np.zeros(0, "int32")]).astype("int64")
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    by = lambda index, size, values: np.stack([np.bincount(index, v, size) for v in values.T], 1)
    for step in range(1, ROUNDS + 1):
        active = weights[term]
        sums = by(row, len(rows), active)
        squares = np.bincount(row, (active[:, 1:] ** 2).sum(1), len(rows))
        margin = bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.ones_like(active)
        slope[:, 1:] = sums[row, 1:] - active[:, 1:]
        gradient = by(term, terms, slope * error[row, None]) / n + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        bias -= RATE * float(error.mean()) if len(rows) else 0
    return bias, weights[:, 0], weights[:, 1:]


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", limit: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Fit on at most ``limit`` labelled documents for which ``learn`` holds.

    Counts choose at most ``KEPT`` buckets whose positive documents depart most from the overall share; only those of the
    sample reach the place where the machine is trained. Without labels every score is one half.
    """
    sample = training_sample(docs, labels, label, learn, limit)
    counts = sample.mapInArrow(_term_counts, "term int, documents long, positives long").groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("positives").alias("positives"))
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    expected = F.col("documents") * share
    departure = F.abs(F.col("positives") - expected) / F.sqrt(expected + 0.5)
    chosen = counts.where(departure >= DEPARTURE).orderBy(F.desc(departure), "term").limit(KEPT).toPandas()["term"].to_numpy()
    place = np.full(BUCKETS, -1, "int32")
    place[chosen] = np.arange(len(chosen))

    def active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = DocumentTerms(place)
        for batch in batches:
            found = [np.sort(terms.of(t)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("label"), pa.array(found, pa.binary())], names=["label", "terms"])

    rows = sample.mapInArrow(active, "label int, terms binary").toPandas().sort_values(["label", "terms"])
    bias, weights, vectors = fit_factors([np.frombuffer(t, "int32") for t in rows["terms"]], rows["label"].to_numpy(dtype="float64"), len(chosen))
    return FactorizationMachine(place, bias, weights, vectors)


def scorer(spark: SparkSession, model: FactorizationMachine) -> Callable[[Column], Column]:
    """A column function from text to a score between 0 and 1. Null and empty texts get the score of no terms."""
    shared, version = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = kept_in_process("scored terms", version, lambda: DocumentTerms(shared.value.place))
        for batch in texts:
            margins = np.array([shared.value.margin(terms.of(t)) for t in batch], "float64")
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return toxicity
