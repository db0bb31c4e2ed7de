"""Similarity join of documents on sets of word n-grams, by MinHash prefixes and exact verification.

Each document has a sequence of minimum hashes in every one of several trees. Documents that share a tree's prefix are
candidates. All documents use the same prefix length, the longest that finds pairs at the threshold with the wanted recall.
Candidates are gathered in components, and within these all pairs are verified on the full n-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .rows import WordHashes, discard, saved, slices, word_hashes

WORDS, THRESHOLD = 5, 0.8
TREES, LONGEST_PREFIX, RECALL = 16, 8, 0.998
#: Documents of one component that are verified against each other in one step; larger components are cut into blocks.
BLOCK = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, trees: int, longest: int, recall: float) -> int:
    """The longest prefix by which ``trees`` trees find a pair at the threshold with the wanted chance."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(text: str | None, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, in lower case; a shorter text is one run."""
    found = (text or "").lower().split()
    if not found:
        return np.zeros(0, "uint64")
    codes = np.fromiter(map(hashes.__getitem__, found), "uint64", len(found))
    width = min(words, len(codes))
    total = np.zeros(len(codes) - width + 1, "uint64")
    for i in range(width):
        total = (total ^ (total >> np.uint64(31))) * _MULTIPLIER + codes[i : i + len(total)]
    return np.unique(total)


def _forest(batches: Iterator[pa.RecordBatch], length: int, words: int) -> Iterator[pa.RecordBatch]:
    """The set's digest, its size and its prefix in every tree."""
    random = np.random.default_rng(3)
    factors = random.integers(1, 1 << 63, TREES * length, dtype="uint64") * np.uint64(2) + np.uint64(1)
    hashes, tree = word_hashes(), np.arange(TREES, dtype="uint64")
    for batch in slices(batches):
        nodes, prefixes = [], []
        for text in batch.column("text").to_pylist():
            own = shingles(text, hashes, words)
            nodes.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            least = np.full(len(factors), np.iinfo("uint64").max)
            for start in range(0, len(own), 2048):
                part = own[start : start + 2048]
                part = part ^ (part >> np.uint64(32))
                least = np.minimum(least, np.array([(part * f).min() for f in factors]))
            code = tree + np.uint64(1)
            for hashed in least.reshape(TREES, length).T:
                code = (code ^ (code >> np.uint64(29))) * _MULTIPLIER + hashed
            prefixes.append(code.view("int64"))
        flat = pa.array(np.concatenate(prefixes))
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_id"), pa.array(nodes, pa.binary()),
                               pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, TREES, dtype="int32"), flat)], names=["doc_id", "text_id", "node", "prefixes"])


def _verified(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each place in ``left``, the places in ``right`` (later ones only, where both hold it) that are similar enough."""
    _, code = np.unique(np.concatenate([sets[i] for i in right]), return_inverse=True)
    values = np.unique(np.concatenate([sets[i] for i in right]))
    sizes = np.array([len(sets[i]) for i in right])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marks = np.zeros(len(values) + 1, "int32")
    for i in left:
        own = np.searchsorted(values, sets[i])
        own = own[values[np.minimum(own, len(values) - 1)] == sets[i]]
        marks[own] = 1
        shared = np.add.reduceat(marks[code], starts)
        marks[own] = 0
        similar = shared >= threshold * (sizes + len(sets[i]) - shared) - 1e-9
        yield i, right[similar]


def _verify(threshold: float, words: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, out = word_hashes(), []
        for _, group in rows.groupby(["component", "low", "high"], sort=False):
            sets = [shingles(text, hashes, words) for text in group["text"]]
            links, root = np.zeros(len(group), "int64"), np.arange(len(group))
            filled = np.array([len(s) > 0 for s in sets])
            low = np.nonzero((group["block"] == group["low"]).to_numpy() & filled)[0]
            high = np.nonzero((group["block"] == group["high"]).to_numpy() & filled)[0]
            same = group["low"].iloc[0] == group["high"].iloc[0]
            for i, found in _verified(sets, low, high, threshold) if len(low) and len(high) else ():
                found = found[found > i] if same else found
                links[i] += len(found)
                links[found] += 1
                joined = np.unique(root[np.append(found, i)])
                root[np.isin(root, joined)] = joined[0]
            out.append(pd.DataFrame({"node": group["node"], "root": group["node"].to_numpy()[root], "links": links}))
        return pd.concat(out)
    return run


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """Classes of documents that similar pairs connect, and the links of each.

    Returns doc_id, text_id (a hash of the text), class_id (the smallest id in the class), keeps (true for one document of
    each class), n_links (different n-gram sets with a Jaccard similarity of at least ``threshold``) and n_equal (documents
    with the same set, itself included). Copies are one node of the graph and are never paired. Documents without words
    form one class. Null ids come last in a class; repeated rows are equal documents. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    length = prefix_length(threshold, TREES, LONGEST_PREFIX, RECALL)
    forest = saved(rows.mapInArrow(lambda b: _forest(b, length, words), "doc_id long, text_id long, node binary, prefixes array<long>"), "forest")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id"))
    nodes = saved(forest.groupBy("node").agg(first.alias("first"), F.count("*").alias("n_equal"), F.min("prefixes").alias("prefixes")), "nodes")

    prefixes = nodes.select("node", F.explode("prefixes").alias("prefix"))
    shared = prefixes.groupBy("prefix").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    # The first nodes that a node meets in its trees are joined to the least of them, so that each node brings one edge, not one a tree.
    met = prefixes.join(shared, "prefix").groupBy("node").agg(F.min("b").alias("b"), F.collect_set("b").alias("others"))
    candidates = components(met.select(F.explode(F.array_union(F.array("node"), "others")).alias("a"), "b"))

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = candidates.join(sizes, "component").join(nodes.select("node", "first.doc_id", "first.text_id"), "node").dropDuplicates(["node"])
    texts = rows.dropDuplicates(["doc_id", "text_id"]).withColumnsRenamed({"doc_id": "of_doc", "text_id": "of_text"})
    members = members.join(texts, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_id") == F.col("of_text")))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("node", "component", "text", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    task = F.when(F.col("low") == F.col("high"), F.pmod(F.xxhash64("component", "low"), F.lit(groups))).otherwise(F.xxhash64("component", "low", "high"))
    verified = saved(members.groupBy(task.alias("task")).applyInPandas(_verify(threshold, words), "node binary, root binary, links long"), "verified")
    discard(candidates)

    links = verified.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.join(classes, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    named = named.join(heads, "component").select("node", "head", "n_equal", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    keeps = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_id") == F.col("head.text_id"))
    return forest.join(named, "node").select("doc_id", "text_id", F.col("head.doc_id").alias("class_id"), keeps.alias("keeps"), "n_links", "n_equal")


def one_of_each(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """The rows of ``docs``, one of each class of similar documents; of repeated rows one stays."""
    kept = similar_documents(docs, threshold, words).where("keeps").select(F.col("doc_id").alias("_kept_id"), F.col("text_id").alias("_kept_text"))
    rows = docs.withColumn("_text_id", F.xxhash64("text")).join(kept.distinct(), F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_id") == F.col("_kept_text")))
    return rows.dropDuplicates(["_kept_id", "_kept_text"]).drop("_text_id", "_kept_id", "_kept_text")
