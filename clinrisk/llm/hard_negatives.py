"""Hard-negative mining with score bounds from spanning trees of anchors.

The anchors travel to the vectors, a bounded number at a time; vectors are never copied or shuffled for the search. Anchors
are joined to trees by their shortest edges. An anchor's score with a vector differs from its parent's by at most the
edge's length times the vector's norm, so only vectors whose bounds overlap the scores in demand are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rows import discard, saved
from .top_k import quantized

#: Anchors in one tree, trees that travel together, and vectors that meet a tree at once.
TREE, TOGETHER, VECTORS = 4096, 8, 1024
_FOUND = "anchor_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _spanning_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """Prim's algorithm: ``place`` is the order of joining, ``parent`` the place of the nearest anchor before, ``edge`` its distance."""
    vectors, n = _matrix(anchors["vector"], int(anchors["vector"].str.len().max())), len(anchors)
    place, parent, edge = np.zeros(n, int), np.full(n, -1), np.full(n, np.inf)
    waiting, at = np.ones(n, bool), 0
    for joined in range(n):
        place[at], waiting[at] = joined, False
        distance = np.linalg.norm(vectors - vectors[at], axis=1)
        nearer = waiting & (distance < edge)
        edge[nearer], parent[nearer] = distance[nearer], joined
        at = int(np.where(waiting, edge, np.inf).argmin())
    return anchors.assign(place=place, parent=parent, edge=edge)


@dataclass
class _Tree:
    """Anchors in tree order. ``windows`` holds, per anchor, (lowest, highest) score of each list in demand."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    windows: list[list[tuple[float, float]]]


def _first(ids: np.ndarray, scores: np.ndarray, windows: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The first ``k`` of each window, highest scores and then smallest ids first, and the least score that could still enter."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    take, least = np.zeros(len(ids), bool), np.inf
    for low, high in windows:
        start, end = np.searchsorted(-scores, -high), np.searchsorted(-scores, -low, side="right")
        take[start : min(end, start + k)] = True
        least = min(least, scores[start + k - 1] if end - start >= k else low)
    return ids[take], scores[take], least


class _Search:
    """The best vectors for each anchor of a tree among those seen so far."""

    def __init__(self, tree: _Tree, k: int, same_label: bool):
        self.tree, self.k, self.same_label = tree, k, same_label
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(tree.ids)
        self.least = [min((low for low, _ in own), default=np.inf) for own in tree.windows]
        self.most = [max((high for _, high in own), default=-np.inf) for own in tree.windows]

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree, norms = self.tree, np.linalg.norm(vectors, axis=1)
        low, high = np.empty((len(tree.ids), len(ids))), np.empty((len(tree.ids), len(ids)))
        for i, (parent, edge) in enumerate(zip(tree.parents, tree.edges, strict=True)):
            wanted = ((labels == tree.labels[i]) == self.same_label) & (ids != tree.ids[i])
            if parent < 0:
                low[i] = high[i] = vectors @ tree.vectors[i]
            else:
                reach = edge * norms + 1  # one more than needed, for rounding
                low[i], high[i] = low[parent] - reach, high[parent] + reach
                wanted &= (high[i] >= self.least[i]) & (low[i] <= self.most[i])
                low[i, wanted] = high[i, wanted] = vectors[wanted] @ tree.vectors[i]
            wanted &= (low[i] >= self.least[i]) & (low[i] <= self.most[i])
            if wanted.any():
                known_ids, known_scores = self.found[i]
                best_ids, best_scores, self.least[i] = _first(np.append(known_ids, ids[wanted]), np.append(known_scores, low[i, wanted]), tree.windows[i], self.k)
                self.found[i] = best_ids, best_scores

    def rows(self) -> pd.DataFrame:
        ids, scores = (np.concatenate([own[side] for own in self.found]).astype(np.int64) for side in (0, 1))
        return pd.DataFrame({"anchor_id": np.repeat(self.tree.ids, [len(own) for own, _ in self.found]), "vec_id": ids, "score": scores})


def _forest(anchors: pd.DataFrame, width: int) -> list[_Tree]:
    trees = []
    for _, rows in anchors.sort_values("place").groupby("tree"):
        windows = [[tuple(window) for window in own] for own in rows["windows"]]
        trees.append(_Tree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width), rows["parent"].to_numpy(), rows["edge"].to_numpy(), windows))
    return trees


def _search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, vec_id, score): all that can be among the first ``k`` of a window of an anchor; each task gives its own best."""
    spark, found = rows.sparkSession, []
    n_trees = (anchors.agg(F.max("tree")).first()[0] or 0) + 1
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    for first in range(0, n_trees, TOGETHER):
        forest = spark.sparkContext.broadcast(_forest(anchors.where(F.col("tree").between(first, first + TOGETHER - 1)).toPandas(), width))

        def run(frames: Iterator[pd.DataFrame], forest=forest) -> Iterator[pd.DataFrame]:
            searches = [_Search(tree, k, same_label) for tree in forest.value]
            for frame in frames:
                for start in range(0, len(frame), VECTORS):
                    part = frame.iloc[start : start + VECTORS]
                    vectors = _matrix(part["vector"], width)
                    for search in searches:
                        search.see(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors)
            yield from (search.rows() for search in searches)

        found.append(saved(rows.mapInPandas(run, _FOUND), "scores"))
    return reduce(DataFrame.unionByName, found)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80,
         vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score almost as high with the anchor.

    Scores are inner products of floor(256 * x) of the components, exact below 2**53. Positives are the anchor's best rows
    of its own label; negatives score at most as high as the positive and at least ``lowest_percent`` of it. Both are taken
    from the highest score down, equal ones by smaller id, and fewer if there are fewer. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id or label, or whose vector is null or holds a null or non-finite component, take no part. Of rows
    with the same id, the one with the smallest label and vector counts. Shorter vectors count as padded with zeros. An
    anchor without positives or negatives, and an empty table, give no rows; other columns are not read.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                          quantized(F.col(vector)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    rows = saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    n_trees = max(1, -(-anchors.count() // TREE))
    anchors = anchors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(n_trees)).cast("int"))
    trees = saved(anchors.groupBy("tree").applyInPandas(_spanning_tree, "vec_id long, label long, vector array<long>, tree int, place int, parent int, edge double"), "trees")

    best = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    alike = _search(trees.withColumn("windows", everything), rows, positives, True)
    chosen = saved(alike.withColumn("place", F.row_number().over(best("anchor_id"))).where(F.col("place") <= positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).where("positive_score >= 0"), "positives")
    window = F.array(F.floor(F.col("positive_score") * lowest_percent / 100).cast("double"), F.col("positive_score").cast("double"))
    windows = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    others = _search(trees.join(windows, "vec_id", "left").withColumn("windows", F.coalesce("windows", F.array())), rows, negatives, False)
    fits = (F.col("score") <= F.col("positive_score")) & (F.col("score") * 100 >= F.col("positive_score") * lowest_percent)
    result = (others.join(chosen, "anchor_id").where(fits)
              .withColumn("rank", F.row_number().over(best("anchor_id", "positive_id"))).where(F.col("rank") <= negatives)
              .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    discard(rows, trees, alike)
    return result
