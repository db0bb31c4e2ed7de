"""Exact top-k inner-product search with a uniform threshold, in three phases.

Every vector is cut into a few segments; a segment's products with a query form one score list. A candidate whose
total reaches a cutoff must reach at least cutoff / segments in one list, whatever the signs, so:

1. each block of candidates names the leaders of every list, and their full scores give a safe cutoff per query;
2. the cutoff goes back to all blocks, which keep the entries that reach the uniform threshold in some list;
3. only these are scored in full, and the best k of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 4
#: Vectors in one block of candidates, and queries in one block.
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 1024
_SCORES = "query_id long, vec_id long, score long"


def quantized(vector: Column) -> Column:
    """floor(256 * x) of each component; null if the vector is null or holds a null, NaN or infinite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros to a width that the segments divide."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _products(queries: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Segment products as (segment, query, candidate); whole numbers below 2**53 are exact as doubles."""
    longest = max(queries["vector"].str.len().max(), rows["vector"].str.len().max(), 1)
    width = -(-int(longest) // SEGMENTS) * SEGMENTS
    q, c = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    return np.stack([a @ b.T for a, b in zip(np.split(q, SEGMENTS, 1), np.split(c, SEGMENTS, 1), strict=True)])


def _leaders(k: int):
    """Phase 1: full scores of the candidates that lead a list of this block."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        lists = _products(queries, rows)
        own = queries["vec_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()[None, :]
        lists[:, own] = -np.inf
        take = min(k, len(rows))
        lead = np.concatenate(list(np.argpartition(-lists, take - 1, axis=2)[:, :, :take]), axis=1)
        leading = np.zeros(own.shape, bool)
        np.put_along_axis(leading, lead, True, axis=1)
        return _best(queries, rows, lists, *np.nonzero(leading & ~own), k)
    return run


def _best(queries: pd.DataFrame, rows: pd.DataFrame, lists: np.ndarray, at: np.ndarray, row: np.ndarray, k: int) -> pd.DataFrame:
    """Full scores of the given (query, candidate) places; the best ``k`` of each query."""
    found = pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[at], "vec_id": rows["vec_id"].to_numpy()[row],
                          "score": lists[:, at, row].sum(0).astype("int64")})
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def _resolved(k: int):
    """Phases 2 and 3: entries that reach the uniform threshold in a list, scored in full."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        lists = _products(queries, rows)
        cutoff = queries["cutoff"].fillna(-np.inf).to_numpy(dtype="float64")[:, None]
        enough = (lists >= cutoff / SEGMENTS).any(axis=0)
        enough &= queries["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()[None, :]
        return _best(queries, rows, lists, *np.nonzero(enough), k)
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of highest inner product for each query row, the query's own id left out.

    Returns query_id, rank (from 1), vec_id, score; equal scores go to the smaller vec_id. Rows whose id is null or whose
    vector is null or not finite take no part; shorter vectors count as padded with zeros; fewer than ``k`` candidates give
    fewer rows; an empty table gives none. Queries meet candidates block by block, so no task holds all of either.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), quantized(F.col(vector)).alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    counts = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    blocks, query_blocks = max(1, -(-counts["n"] // CANDIDATE_BLOCK)), max(1, -(-counts["q"] // QUERY_BLOCK))
    part = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    queries = rows.where("is_query").dropDuplicates(["vec_id"]).select("vec_id", "vector", part(query_blocks, 1).alias("query_block"))
    spread = lambda df: df.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    against = rows.select("vec_id", "vector", part(blocks, 2).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    keys = ["query_block", "block"]
    def meet(asking: DataFrame, run: Callable) -> DataFrame:
        both = spread(asking).withColumn("asks", F.lit(True)).unionByName(against.withColumn("asks", F.lit(False)), allowMissingColumns=True)
        return both.groupBy(*keys).applyInPandas(lambda rows: run(rows[rows["asks"]], rows[~rows["asks"]]), _SCORES)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    leaders = meet(queries.withColumn("cutoff", F.lit(None).cast("long")), _leaders(k))
    cutoffs = (leaders.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    found = meet(queries.join(cutoffs, "vec_id", "left"), _resolved(k))
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
