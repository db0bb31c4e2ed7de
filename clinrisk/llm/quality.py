"""Quality scores from supervised subword embeddings.

Words, pairs of neighbouring words and the character n-grams inside words are hashed to learned vectors. Their average over a document goes through a
softmax layer; both are trained together by stochastic gradient descent.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import training_sample
from .rows import CACHE_ENTRIES, kept_in_process

#: Hash buckets of words and their character n-grams, and of word pairs; a bucket's number fits in 16 bits.
WORD_BUCKETS, PAIR_BUCKETS = 1 << 15, 1 << 15
BUCKETS, WIDTH, SHORTEST, LONGEST = WORD_BUCKETS + PAIR_BUCKETS, 8, 3, 4
STEPS, BATCH, RATE = 1000, 32, 40.0
#: Labelled documents that a model is fitted on.
TRAINING_DOCUMENTS = 4_000
#: The pair of a word and itself is one more feature, whatever the word.
REPEATED = "= ="
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_buckets(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams, with marks for its ends."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(x.encode()) % WORD_BUCKETS for x in (word, *grams)]


def pair_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of the pairs of neighbours, from the hashes of a text's words."""
    pairs = (hashes[:-1] * _MULTIPLIER + hashes[1:]) * _MULTIPLIER
    return WORD_BUCKETS + (pairs >> np.uint64(40)).astype("int64") % PAIR_BUCKETS


def _repeats(words: list[str]) -> list[str]:
    return [REPEATED] * sum(map(eq, words, words[1:]))


@dataclass
class SubwordModel:
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def bucket_margins(self) -> np.ndarray:
        """What one occurrence of each bucket adds to the margin of class 1 before averaging; the layers are linear."""
        return (self.vectors * (self.output[:, 1] - self.output[:, 0])).sum(1)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document as its distinct buckets and their shares."""
    for batch in batches:
        buckets, shares = [], []
        for text in batch.column("text").to_pylist():
            words = (text or "").split()
            found = np.array([b for w in words + _repeats(words) for b in word_buckets(w)], "int64")
            hashes = np.array([zlib.crc32(w.encode()) for w in words], "uint64")
            counts = np.bincount(np.concatenate([found, pair_buckets(hashes)]), minlength=1)
            used = np.nonzero(counts)[0]
            buckets.append(used.astype("uint16").tobytes())
            shares.append((counts[used] / max(1, counts.sum())).astype("float32").tobytes())
        yield pa.record_batch([batch.column("label"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], names=["label", "buckets", "shares"])


def train(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray) -> SubwordModel:
    """Stochastic gradient descent on the softmax loss, in small batches and with a falling rate."""
    random = np.random.default_rng(11)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    output, bias = random.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)
    for step in range(STEPS if len(labels) else 0):
        at = step * BATCH % len(labels)
        if at < BATCH:
            order = random.permutation(len(labels))
        rows = order[at : at + BATCH]
        bucket = np.concatenate([buckets[i] for i in rows]).astype("int64")
        share = np.concatenate([shares[i] for i in rows]).astype("float64")
        row = np.repeat(np.arange(len(rows)), [len(buckets[i]) for i in rows])
        active = vectors[bucket]
        means = np.stack([np.bincount(row, share * v, len(rows)) for v in active.T], 1)
        margin = (means[:, :, None] * output).sum(1) + bias
        chance = np.exp(margin - margin.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[np.arange(len(rows)), labels[rows]] -= 1
        rate = RATE * (1 - step / STEPS) / len(rows)
        back = (chance[:, None, :] * output).sum(2)
        change = share[:, None] * back[row]
        for i in range(WIDTH):
            vectors[:, i] -= rate * np.bincount(bucket, change[:, i], BUCKETS)
        output -= rate / 40 * (means[:, :, None] * chance[:, None, :]).sum(0)
        bias -= rate / 40 * chance.sum(0)
    return SubwordModel(vectors, output, bias)


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", limit: int = TRAINING_DOCUMENTS) -> SubwordModel:
    """Fit on at most ``limit`` labelled documents for which ``learn`` holds. Without labels every score is near one half."""
    rows = training_sample(docs, labels, label, learn, limit).mapInArrow(_bags, "label int, buckets binary, shares binary").toPandas()
    rows = rows.sort_values(["label", "buckets"])
    unpack = lambda column, kind: [np.frombuffer(x, kind) for x in rows[column]]
    return train(unpack("buckets", "uint16"), unpack("shares", "float32"), rows["label"].to_numpy(dtype="int64"))


class _WordMargins(dict):
    """Position of each word in growing tables of (sum of margins, number of features) and of hashes."""

    def __init__(self, margins: np.ndarray):
        super().__init__()
        self._margins, self.table, self.hashes = margins, np.zeros((CACHE_ENTRIES, 2)), np.zeros(CACHE_ENTRIES, "uint64")

    def __missing__(self, word: str) -> int:
        buckets, at = word_buckets(word), len(self)
        self.table[at] = self._margins[buckets].sum(), len(buckets)
        self.hashes[at] = zlib.crc32(word.encode())
        self[word] = at
        return at

    def of(self, text: str | None) -> float:
        words, total, last = (text or "").split(), np.zeros(2), np.zeros(0, "uint64")
        repeats = _repeats(words)
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            if len(self) + len(part) + 1 > CACHE_ENTRIES:
                self.clear()
            at = np.fromiter(map(self.__getitem__, part), "int64", len(part))
            hashes = np.concatenate([last, self.hashes[at]])
            total += self.table[at].sum(0) + (self._margins[pair_buckets(hashes)].sum(), len(hashes) - 1)
            last = hashes[-1:]
        if repeats:
            total += len(repeats) * self.table[self[REPEATED]]
        return total[0] / max(1.0, total[1])


def scorer(spark: SparkSession, model: SubwordModel) -> Callable[[Column], Column]:
    """A column function from text to the chance of class 1. Null and empty texts get the chance that the bias gives."""
    version = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast((model.bucket_margins(), float(model.bias[1] - model.bias[0])))

    @F.pandas_udf("double")
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        margins, bias = shared.value
        words = kept_in_process("word margins", version, lambda: _WordMargins(margins))
        for batch in texts:
            yield pd.Series(1 / (1 + np.exp(-np.clip([words.of(t) + bias for t in batch], -30, 30))))

    return quality
