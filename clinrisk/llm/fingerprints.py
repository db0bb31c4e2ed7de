"""Document fingerprints from closed syncmers.

A k-mer is chosen if the smallest of its inner substrings lies at its start or end. That depends on the k-mer alone, so an
edit elsewhere never changes which anchors a passage has. The anchors whose hash lies under a fixed bound, with their places,
make the fingerprint, so it grows with the text; short texts keep more. Two texts are alike as far as they share anchors in
the same order.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, INNER = 16, 6
#: Anchors with a hash up to BOUND (an eighth of all) are kept, and the FEWEST smallest in any case.
BOUND, FEWEST = (1 << 29) - 1, 128
#: Code points hashed at once.
BLOCK = 1 << 20
_ANCHOR = np.dtype([("hash", "<u4"), ("place", "<u2")])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` values."""
    total = np.zeros(len(codes) - length + 1, "uint64")
    for i in range(length):
        total = total * _MULTIPLIER + codes[i : i + len(total)]
    return _mixed(total)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` successive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[: len(values) - step], values[step:]), done + step
    return values


def syncmers(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of all closed syncmers."""
    inner = _gram_hashes(codes, INNER)
    span = LENGTH - INNER
    smallest = _window_minimum(inner, span + 1)
    at = np.nonzero((inner[: len(smallest)] == smallest) | (inner[span:] == smallest))[0]
    hashes = inner[at] * _MULTIPLIER ^ inner[at + INNER] ^ (inner[at + span] << np.uint64(1))
    return (_mixed(hashes) >> np.uint64(32)).astype("uint32"), at


def _n_kept(hashes: np.ndarray) -> int:
    """How many of a text's sorted hashes its fingerprint keeps."""
    return max(min(FEWEST, len(hashes)), int(np.searchsorted(hashes, BOUND, "right")))


def _complete_to(found: np.ndarray) -> int:
    """The hash up to which a fingerprint holds all anchors of its text."""
    return max(BOUND, int(found["hash"][-1])) if len(found) >= FEWEST else 1 << 32


def anchors(text: str) -> np.ndarray:
    """The syncmers of small hash, each where it first occurs, places scaled to the text; a text without any gets one anchor for itself."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64")
    if not len(codes):
        return np.zeros(0, _ANCHOR)
    hashes, places = [np.zeros(0, "uint32")], [np.zeros(0, "int64")]
    for start in range(0, max(0, len(codes) - LENGTH + 1), BLOCK):
        found, at = syncmers(codes[start : start + BLOCK + LENGTH - 1])
        found, first = np.unique(found, return_index=True)
        kept = _n_kept(found)
        hashes.append(found[:kept])
        places.append(at[first[:kept]] + start)
    found, first = np.unique(np.concatenate(hashes), return_index=True)
    if not len(found):
        found, first, places = np.array([int.from_bytes(hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()[:4], "little")]), np.array([0]), [np.array([0])]
    out = np.zeros(_n_kept(found), _ANCHOR)
    out["hash"] = found[: len(out)]
    out["place"] = np.concatenate(places)[first[: len(out)]] * 65535 // len(codes)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Of the anchors of both, up to the hash where both are complete, the share that both have in the same order; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    complete = min(_complete_to(a), _complete_to(b))
    a, b = a[a["hash"] <= complete], b[b["hash"] <= complete]
    _, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    chain: list[int] = []
    for place in b["place"][j[np.lexsort((b["place"][j], a["place"][i]))]].tolist():
        at = bisect_left(chain, place + 1)  # equal places may follow each other
        chain[at : at + 1] = [place]
    return len(chain) / max(1, len(a) + len(b) - len(i))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows in partitions sorted by descending id, each partition closed by a copy of the row that comes next elsewhere.

    Ids are cut into ranges; only the first row of each range, as many as there are ranges, travels to another range.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"), F.xxhash64("text").alias("tie"))
    cuts = sorted(set(docs.select(key.cast("double").alias("key")).approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>")
    below = F.aggregate(bounds, F.lit(0), lambda n, cut: n + (F.col("key").cast("double") >= cut).cast("int"))
    rows = rows.withColumn("range", below)
    firsts = rows.groupBy("range").agg(F.max(F.struct("key", "tie")).alias("first"))
    tops = sorted(firsts.collect(), key=lambda r: r["range"])  # one small row per range
    before = {r["range"]: tops[(i + 1) % len(tops)]["range"] for i, r in enumerate(tops)}
    guests = spark.createDataFrame([(r["range"], before[r["range"]], *r["first"]) for r in tops], "range int, to int, key long, tie long")
    rows = rows.join(F.broadcast(guests), ["range", "key", "tie"], "left")
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("to").alias("range"), F.lit(True).alias("guest"))
    placed = rows.select("doc_id", "text", "key", "tie", F.explode(F.when(F.col("to").isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("at"))
    placed = placed.select("doc_id", "text", "key", "tie", "at.range", "at.guest")
    return placed.repartition(ranges, "range").sortWithinPartitions("range", "guest", F.desc("key"), F.desc("tie"))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited copy whose last third is the start of the next text by descending id.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next. After the smallest id
    comes the largest. Null texts count as empty, null ids come last, rows with equal ids follow each other by a hash of
    their text, and a single row is its own next. An empty table gives no rows.
    """
    written = lambda found: base64.b64encode(found.tobytes()).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its next one
        for batch in batches:
            rows = []
            for doc_id, text, block, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "guest")), strict=True):
                text = text or ""
                own = anchors(text)
                if held and held[2] == block:
                    last_id, last, _, last_own = held
                    cut = len(last) // 3
                    edited = last[: len(last) - cut] + text[:cut]
                    edited_own = anchors(edited)
                    rows.append((last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), written(last_own), written(edited_own), likeness(last_own, edited_own), likeness(last_own, own)))
                held = None if guest else (doc_id, text, block, own)
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=_COLUMNS)

    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], _SCHEMA)
    return _with_next(docs).mapInArrow(run, _SCHEMA)


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
