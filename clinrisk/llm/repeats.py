"""Removal of long passages that occur more than once, by run-length indexes of the text.

A passage of ``LENGTH`` bytes can only recur where its smallest inner k-mer recurs too. Texts are cut into stretches whose
passages share that k-mer, their anchor; stretches with a recurring anchor meet in one of many indexes. An index sorts the
suffixes of its stretches, keeps the Burrows-Wheeler transform as runs of equal bytes, and samples matches at the run ends
only: inside a run, the match of a suffix is that of the one a byte earlier, less one. Streaming over the text, these
matching statistics mark every passage that occurs elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import discard, saved, slices

LENGTH, KMER = 200, 32
_SPAN = LENGTH - KMER
#: Different stretches with one anchor that an index takes; beyond, their passages are counted one by one.
STRETCHES = 4096
#: Stretches that share an index, roughly; small ones are sorted within the processor's cache.
INDEXED = 500
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: Bytes of one text that are anchored at once; places fit the low bits of a hash.
PART, _PLACE_BITS = 8 << 20, 24


def _words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number, big-endian, so that numbers sort as the bytes do."""
    word = data.astype("uint64")
    for step in (1, 2, 4):
        word = (word[:-step] << np.uint64(8 * step)) | word[step:]
    return word


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the same anchor: first passage, number of passages, and the anchor's hash."""
    if len(data) < LENGTH:
        return (np.zeros(0, "int64"),) * 3
    word = _words_at(data)
    count = len(data) - KMER + 1
    kmer = sum((word[8 * i : 8 * i + count] * odd for i, odd in enumerate(_ODD)), np.zeros(count, "uint64"))
    kmer = (kmer ^ (kmer >> np.uint64(32))) * _ODD[0]
    kmer ^= kmer >> np.uint64(29)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least, width = (kmer & ~low) | np.arange(count, dtype="uint64"), 1
    while width <= _SPAN:
        step = min(width, _SPAN + 1 - width)
        least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
    anchor = (least & low).astype("int64")
    first = np.concatenate([[0], np.nonzero(anchor[1:] != anchor[:-1])[0] + 1])
    return first, np.diff(np.append(first, len(anchor))), kmer[anchor[first]].view("int64")


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = []
        for row, text in enumerate(batch.column("text").to_pylist()):
            data = np.frombuffer((text or "").encode(), "uint8")
            for start in range(0, max(1, len(data) - LENGTH + 1), PART):
                first, passages, anchor = stretches(data[start : start + PART + LENGTH - 1])
                found.append((np.full(len(first), row), first + start, passages, anchor))
        row, first, passages, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), batch.column("text_id").take(pa.array(row)), pa.array(first.astype("int64")), pa.array(passages.astype("int32")), pa.array(anchor)],
                              names=["doc_id", "text_id", "first", "passages", "anchor"])


def _suffix_ranks(data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes within their stretches, and their ranks by the first 8, 16, ... bytes. ``left``: bytes up to the stretch's end."""
    word = _words_at(np.concatenate([data, np.zeros(7, "uint8")]))
    short = left < 8
    word[short] &= ~((np.uint64(1) << (np.uint64(8) * (8 - left[short]).astype("uint64"))) - np.uint64(1))
    ranks, length = [], 8
    while True:
        whole = length >= left.max()
        order = np.argsort(word, kind="stable" if whole else None)  # in the end, equal suffixes stand in the order of their texts
        ordered = word[order]
        new = np.concatenate([[0], ordered[1:] != ordered[:-1]]).cumsum()
        rank = np.empty(len(data), "uint64")
        rank[order] = new + 1
        ranks.append(rank)
        if whole:
            return order, ranks
        after = np.zeros(len(data), "uint64")
        inside = np.nonzero(left > length)[0]
        after[inside] = rank[inside + length]
        word, length = (rank << np.uint64(32)) | after, 2 * length


def _common(a: np.ndarray, b: np.ndarray, data: np.ndarray, left: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Length of the common start of each two suffixes."""
    total = np.zeros(len(a), "int64")
    bound = np.minimum(left[a], left[b])
    for level in range(len(ranks) - 1, -1, -1):
        length, rank = 8 << level, ranks[level]
        fits = np.nonzero(total + length <= bound)[0]
        same = fits[rank[a[fits] + total[fits]] == rank[b[fits] + total[fits]]]
        total[same] += length
    for _ in range(7):
        fits = np.nonzero(total < bound)[0]
        same = fits[data[a[fits] + total[fits]] == data[b[fits] + total[fits]]]
        if not len(same):
            break
        total[same] += 1
    return total


def matching_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined texts, the longest match of what follows it (within its text) with any other place; and where the texts start.

    ``runs`` holds the ends of the runs of the Burrows-Wheeler transform. Only there are matches measured.
    """
    data = np.frombuffer(b"".join(texts), "uint8") + np.uint8(1)  # UTF-8 never uses 255; 0 ends a text
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    left = np.repeat(starts + sizes, sizes) - np.arange(len(data))
    order, ranks = _suffix_ranks(data, left)
    before = np.where(left[order] == sizes[np.repeat(np.arange(len(sizes)), sizes)[order]], 0, data[order - 1])
    runs = np.nonzero((before[1:] != before[:-1]) | (before[1:] == 0))[0]
    upper, lower = order[runs], order[runs + 1]
    common = _common(upper, lower, data, left, ranks)
    best = np.zeros(len(data), "int64")
    for side in (upper, lower):  # a match reaches as far as it did one byte earlier, unless a run ends here
        reach = np.arange(len(data))
        reach[side] += common
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(len(data)))
    return np.minimum(best, left), starts


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark the recurring passages of each stretch, as pairs of first and last passage."""
    texts = rows["stretch"].tolist()
    match, starts = matching_statistics(texts)
    marks = []
    for text, start, copies in zip(texts, starts, rows["copies"], strict=True):
        recurs = match[start : start + len(text) - LENGTH + 1] >= LENGTH
        marks.append(_pairs(recurs | (copies > 1)))
    return pd.DataFrame({"stretch_id": rows["stretch_id"], "marks": marks})


def _pairs(flags: np.ndarray) -> bytes:
    edges = np.diff(np.concatenate([[0], flags.astype("int8"), [0]]))
    return np.stack([np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0] - 1], 1).astype("<i4").tobytes()


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches whose anchors recur."""
    for batch in slices(batches, limit=1 << 18):
        rows = []
        for doc_id, text_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_id", "text", "places")), strict=True):
            data = text.encode()
            for place in places:
                own = data[place["first"] : place["first"] + place["passages"] + LENGTH - 1]
                rows.append((doc_id, text_id, place["first"], place["anchor"], xxhash.xxh3_128_digest(own), own))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "text_id", "first", "anchor", "stretch_id", "stretch"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each passage of a stretch by its digest."""
    for batch in batches:
        for stretch_id, stretch, copies in zip(*(batch.column(c).to_pylist() for c in ("stretch_id", "stretch", "copies")), strict=True):
            digests = [xxhash.xxh3_128_digest(stretch[i : i + LENGTH]) for i in range(len(stretch) - LENGTH + 1)]
            yield pa.record_batch([pa.array([stretch_id] * len(digests), pa.binary()), pa.array(range(len(digests)), pa.int32()), pa.array(digests, pa.binary()), pa.array([copies] * len(digests), pa.int64())],
                                  names=["stretch_id", "place", "passage", "copies"])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_id"] == b["text_id"])


def recurring_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, spans) of the documents that hold recurring passages; ``spans``: (first byte of a stretch, marks within it)."""
    rows = _keyed(docs)
    found = saved(rows.mapInArrow(_stretch_rows, "doc_id long, text_id long, first long, passages int, anchor long"), "stretches")
    recurring = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    recurring = saved(recurring, "anchors")  # as a plain table, its join can split an anchor that a great many rows share
    places = found.join(recurring, "anchor").groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("first", "passages", "anchor")).alias("places"))
    with_text = rows.join(places, _same_row(rows, places)).select(rows["doc_id"], rows["text_id"], "text", "places")
    cut = saved(with_text.mapInArrow(_cut_stretches, "doc_id long, text_id long, first long, anchor long, stretch_id binary, stretch binary"), "cut")
    discard(found, recurring)

    different = saved(cut.groupBy("anchor", "stretch_id").agg(F.first("stretch").alias("stretch"), F.count("*").alias("copies")), "different")
    crowded = different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > STRETCHES).select("anchor")
    crowded = saved(crowded, "crowded")  # most often empty, and then known to be small when the stretches are joined
    indexes = max(1, different.count() // INDEXED)
    few = different.join(crowded, "anchor", "left_anti").withColumn("index", F.pmod(F.xxhash64("anchor"), F.lit(indexes)))
    marks = few.groupBy("index").applyInPandas(_index, "stretch_id binary, marks binary")

    many = different.join(crowded, "anchor").select("stretch_id", "stretch", "copies").mapInArrow(_passages, "stretch_id binary, place int, passage binary, copies long")
    again = many.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1").select("passage")
    single = many.join(again, "passage").groupBy("stretch_id").agg(F.sort_array(F.collect_set("place")).alias("at"))
    pairs = F.pandas_udf(lambda at: at.map(lambda x: np.repeat(x, 2).astype("<i4").tobytes()), "binary")
    marks = marks.unionByName(single.select("stretch_id", pairs("at").alias("marks"))).where(F.length("marks") > 0)
    spans = cut.select("doc_id", "text_id", "first", "stretch_id").join(marks, "stretch_id").groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("first", "marks")).alias("spans"))
    spans = saved(spans, "spans")
    discard(cut, different, crowded)
    return spans


def _without(text: str, spans: list | None) -> tuple[bytes, int, int, int]:
    """What stays of a text, its bytes, the removed bytes and their runs."""
    data = text.encode()
    if not spans:
        return data, len(data), 0, 0
    edges = np.zeros(len(data) + 1, "int32")
    for span in spans:
        pairs = np.frombuffer(span["marks"], "<i4").reshape(-1, 2) + span["first"]
        np.add.at(edges, pairs[:, 0], 1)
        np.add.at(edges, pairs[:, 1] + LENGTH, -1)
    gone = edges.cumsum()[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, "uint8")[~gone].tobytes(), len(data), int(gone.sum()), runs


def remove_recurring_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a passage of ``LENGTH`` bytes that also starts anywhere else, in the same text or another.

    Returns all rows and columns of ``docs`` with what stays as ``text`` (a character that was cut through is dropped), and
    n_bytes, n_removed, n_spans and kept_sha256 of the bytes; existing columns of these names are replaced. Passages are
    judged on the input and never cross documents. A null text counts as empty and stays null; texts under ``LENGTH`` bytes
    stay whole; repeated rows remove each other's long passages. An empty table gives no rows.
    """
    found = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
    rows = docs.drop(*found).withColumn("_text_id", F.xxhash64("text"))
    spans = recurring_passages(docs).withColumnsRenamed({"doc_id": "_of_doc", "text_id": "_of_text", "spans": "_spans"})
    joined = rows.join(spans, F.col("doc_id").cast("long").eqNullSafe(F.col("_of_doc")) & (F.col("_text_id") == F.col("_of_text")), "left")
    columns = docs.drop(*found).columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            kept, *counts = zip(*(_without(t or "", s) for t, s in zip(texts, batch.column("_spans").to_pylist(), strict=True)), strict=True)
            text = pa.array([None if t is None else k.decode(errors="ignore") for t, k in zip(texts, kept, strict=True)], pa.string())
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.record_batch([text if c == "text" else batch.column(c) for c in columns] + [pa.array(v, t) for v, t in zip([*counts, digests], found.values(), strict=True)],
                                  names=[*columns, *found])

    schema = docs.drop(*found).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    return joined.select(*columns, "_spans").mapInArrow(run, schema)
