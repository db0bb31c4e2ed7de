"""Stupid-backoff scores of documents under an n-gram model of the whole corpus.

Documents are dealt to chunks of bounded size, and each chunk counts its n-grams. Summed by n-gram, these rows are the count
tables, partitioned by hash. Joined back to the n-grams of the chunks, they give one log score per word, summed per document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import WordHashes, word_hashes

BACKOFF = 0.4
#: Words of the documents that share a chunk, on average. More of them repeat fewer n-grams, and need more memory.
CHUNK_WORDS = 500_000
#: What separates words: Unicode white space and the ASCII separators.
_BLANKS = r"(?U)[\s\x1c-\x1f]+"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _followed(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of n-grams that are each one word longer."""
    longer = (keys ^ (keys >> np.uint64(30))) * _MULTIPLIER + words
    return (longer ^ (longer >> np.uint64(31))) * _MULTIPLIER


def _ngrams(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words, of the pairs of neighbours and of the triples."""
    words = (text or "").lower().split()
    single = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    pair = _followed(single[:-1], single[1:])
    return single, pair, _followed(pair[:-1], single[2:])


def _distinct(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([*keys, np.zeros(0, "uint64")]), return_counts=True)


def _chunk_counts(docs: pa.Table) -> pa.Table:
    """Every n-gram of one chunk with its count there."""
    hashes = word_hashes()
    keys, counts = _distinct([k for text in docs["text"].to_pylist() for k in _ngrams(text, hashes)])
    return pa.table({"chunk": pa.repeat(docs["chunk"][0], len(keys)), "gram": keys.view("int64"), "n": counts})


def _document_sums(corpus_words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sum the scores of each document of a chunk, given the corpus counts of the n-grams that the chunk shares with others."""

    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        hashes = word_hashes()
        grams = [_ngrams(text, hashes) for text in docs["text"].to_pylist()]
        seen, counts = _distinct([k for own in grams for k in own])
        counts[np.searchsorted(seen, shared["gram"].to_numpy().view("uint64"))] = shared["total"].to_numpy()
        out = []
        for own_grams in grams:
            elsewhere = []
            for own in own_grams:  # what the document itself adds to the counts is taken off
                _, place, times = np.unique(own, return_inverse=True, return_counts=True)
                elsewhere.append((counts[np.searchsorted(seen, own)] - times[place]).astype("float64"))
            score = np.log10(np.maximum(elsewhere[0], 0.5) / max(1, corpus_words - len(elsewhere[0])))
            n_found = []
            for length, (shorter, longer) in enumerate(zip(elsewhere, elsewhere[1:], strict=False), 1):
                score[length:] += np.log10(BACKOFF)
                found = np.nonzero(longer > 0)[0]
                score[found + length] = np.log10(longer[found] / shorter[found])
                n_found.append(len(found))
            out.append((len(score), *n_found, float(score.sum()), float(score.mean()) if len(score) else None))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.float64()] * 2, strict=True)] if out else []
        return pa.table([docs["doc_id"], *columns], names=_COLUMNS) if out else _NO_ROWS
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every document by the counts of words, pairs and triples in all other documents.

    Returns doc_id, n_words, n_pairs_found and n_triples_found (those that occur elsewhere), log10_score (sum over the words)
    and mean_log10. A word whose triple occurs elsewhere scores count(triple) / count(its first two words). Otherwise it
    scores 0.4 times count(pair) / count(first word), or, if the pair is new too, 0.4 times 0.4 times its share of the corpus;
    the first words of a text have fewer steps. A word seen nowhere else counts as half an occurrence. A text without words, or null, has score 0 and a null mean. Repeated rows are
    documents of their own; an empty table gives no rows.
    """
    size = docs.agg(F.sum(F.size(F.array_remove(F.split("text", _BLANKS), ""))).alias("words")).first()
    words = size["words"] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(words // CHUNK_WORDS + 1))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", chunk.alias("chunk"))
    grams = rows.groupBy("chunk").applyInArrow(_chunk_counts, "chunk long, gram long, n long")
    # the corpus count joins the n-gram's rows, one per chunk at most, where the shuffle by n-gram has brought them together
    shared = grams.withColumn("total", F.sum("n").over(Window.partitionBy("gram"))).where("n < total").select("chunk", "gram", "total")
    return rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(_document_sums(words), _SCHEMA)


_COLUMNS = ["doc_id", "n_words", "n_pairs_found", "n_triples_found", "log10_score", "mean_log10"]
_SCHEMA = "doc_id long, n_words long, n_pairs_found long, n_triples_found long, log10_score double, mean_log10 double"
_NO_ROWS = pa.table([pa.array([], pa.int64())] * 4 + [pa.array([], pa.float64())] * 2, names=_COLUMNS)
