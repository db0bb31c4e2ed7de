"""Exact nearest neighbours over all rows of a table, by a k-d tree of bounding boxes.

1. The tree is grown from a bounded sample: it halves the rows along the axis in which they spread most, equal rows by a
   hash of their id, so cells hold about as many rows as each other whatever the data look like.
2. Every row goes to its cell and finds its neighbours there; the k-th one's distance limits where nearer ones can be.
3. The row descends the tree again, now with the exact bounds of each cell, and visits only cells that come closer.
4. Per row, the nearest of all cells visited are kept.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.functions.clinical import key_uniform
from clinrisk.session import ensure_checkpoint_dir

# Functions of this module run inside tasks; ship them by value so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cells in a tree, and sampled rows for each: the most that the tree's growth may take on the driver.
MOST_CELLS, SAMPLED = 16_384, 32
#: Visits from other cells that one task answers, and rows compared with a cell at once.
VISITS, BLOCK = 20_000, 256
_FOUND = "id long, nn_ids array<long>, nn_dist array<double>"


@dataclass
class Node:
    """A leaf holds ``cell``; others send (x[axis], tie) up to ``split`` to the first child. ``low`` and ``high`` bound all rows below."""

    cell: int = -1
    axis: int = 0
    split: tuple[float, float] = (0.0, 0.0)
    children: tuple[Node, ...] = ()
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def grow(x: np.ndarray, ties: np.ndarray, cells: int, first: int = 0) -> Node:
    """A tree of ``cells`` leaves, numbered from ``first``, that halves the rows at every level."""
    if cells == 1 or len(x) < 2:
        return Node(cell=first)
    axis = int(np.ptp(x, axis=0).argmax())
    order = np.lexsort((ties, x[:, axis]))
    left = cells // 2
    at = min(max(len(x) * left // cells, 1), len(x) - 1)
    last = order[at - 1]
    below, above = order[:at], order[at:]
    children = grow(x[below], ties[below], left, first), grow(x[above], ties[above], cells - left, first + left)
    return Node(axis=axis, split=(float(x[last, axis]), float(ties[last])), children=children)


def place(node: Node, x: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """The cell of every row."""
    if not node.children:
        return np.full(len(x), node.cell)
    value, (split, tie) = x[:, node.axis], node.split
    below = (value < split) | ((value == split) & (ties <= tie))
    cells = np.empty(len(x), int)
    for side, child in zip((below, ~below), node.children, strict=True):
        cells[side] = place(child, x[side], ties[side])
    return cells


def bound(node: Node, bounds: dict[int, tuple[np.ndarray, np.ndarray]], width: int) -> None:
    """Fill in the box around all rows below each node; a cell without rows gets a box that nothing comes near."""
    if not node.children:
        node.low, node.high = bounds.get(node.cell, (np.full(width, np.inf), np.full(width, -np.inf)))
        return
    for child in node.children:
        bound(child, bounds, width)
    node.low = np.minimum(*[child.low for child in node.children])
    node.high = np.maximum(*[child.high for child in node.children])


def nearer_cells(node: Node, x: np.ndarray, reach: np.ndarray) -> list[list[int]]:
    """Per row, the cells that may hold a row nearer than ``reach``."""
    found: list[list[int]] = [[] for _ in range(len(x))]

    def descend(node: Node, rows: np.ndarray) -> None:
        outside = np.maximum(np.maximum(node.low - x[rows], x[rows] - node.high), 0)
        rows = rows[np.sqrt((outside**2).sum(1)) < reach[rows]]
        if node.children and len(rows):
            for child in node.children:
                descend(child, rows)
        elif len(rows):
            for row in rows:
                found[row].append(node.cell)

    descend(node, np.arange(len(x)))
    return found


def _nearest(x: np.ndarray, own: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int) -> tuple[list[list[int]], list[list[float]]]:
    """Ids and distances of the ``k`` nearest of ``others`` for each row of ``x``, the row itself left out, ties by id."""
    near_ids, near = [], []
    for start in range(0, len(x), BLOCK):
        block = x[start : start + BLOCK]
        total = np.zeros((len(block), len(others)))
        for axis in range(x.shape[1]):  # one after another: exact for large values, and no array larger than the result
            total += np.subtract.outer(block[:, axis], others[:, axis]) ** 2
        total[own[start : start + BLOCK, None] == ids[None, :]] = np.inf
        for row in np.sqrt(total):
            limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
            close = np.flatnonzero((row <= limit) & (row < np.inf))
            close = close[np.lexsort((ids[close], row[close]))[:k]]
            near_ids.append(ids[close].tolist())
            near.append(row[close].tolist())
    return near_ids, near


def _rows(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.vstack(frame["x"].to_numpy()).astype(float), frame["id"].to_numpy(np.int64)


def exact_neighbours(rows: DataFrame, id_col: str, vec_col: str, k: int = 5, cell_rows: int = 512) -> DataFrame:
    """(id, nn_ids, nn_dist): the ``k`` nearest other rows by Euclidean distance, exactly; of equally near ones, any."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("x"), key_uniform(id_col, 1).alias("tie"))
    n = vectors.count()
    if n == 0:
        return spark.createDataFrame([], _FOUND)
    cells = min(math.ceil(n / cell_rows), MOST_CELLS)
    share = cells * SAMPLED / n
    sample = (vectors if share >= 1 else vectors.filter(key_uniform("id", 2) < share)).toPandas()
    tree = grow(_rows(sample)[0], sample["tie"].to_numpy(), cells) if len(sample) else Node(cell=0)

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame[["id", "x"]].assign(cell=place(tree, _rows(frame)[0], frame["tie"].to_numpy()))

    members = vectors.mapInPandas(placed, "id long, x array<double>, cell int").checkpoint()
    width = len(members.first()["x"])
    sides = [side(F.col("x")[i]).alias(f"{name}{i}") for name, side in (("low", F.min), ("high", F.max)) for i in range(width)]
    bound(tree, {r["cell"]: (np.array(r[1 : width + 1]), np.array(r[width + 1 :])) for r in members.groupBy("cell").agg(*sides).collect()}, width)

    def within(frame: pd.DataFrame) -> pd.DataFrame:
        x, ids = _rows(frame)
        near_ids, near = _nearest(x, ids, x, ids, k)
        reach = np.array([own[-1] if len(own) == k else np.inf for own in near])
        beyond = [[cell for cell in found if cell != frame["cell"].iloc[0]] for found in nearer_cells(tree, x, reach)]
        return pd.DataFrame({"id": ids, "x": frame["x"], "nn_ids": near_ids, "nn_dist": near, "visits": beyond})

    def across(visitors: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        if visitors.empty or hosts.empty:
            return pd.DataFrame({"id": pd.Series(dtype="int64"), "nn_ids": pd.Series(dtype=object), "nn_dist": pd.Series(dtype=object)})
        (x, own), (others, ids) = _rows(visitors), _rows(hosts)
        near_ids, near = _nearest(x, own, others, ids, k)
        return pd.DataFrame({"id": own, "nn_ids": near_ids, "nn_dist": near})

    own = members.groupBy("cell").applyInPandas(within, f"{_FOUND}, x array<double>, visits array<int>").checkpoint()
    visits = own.select("id", "x", F.explode("visits").alias("cell"))
    # A cell that many rows visit is copied, so that no task answers them all.
    tasks = visits.groupBy("cell").agg(F.ceil(F.count("*") / VISITS).cast("int").alias("tasks"))
    visits = visits.join(tasks, "cell").select("id", "x", "cell", F.pmod(F.xxhash64("id"), "tasks").cast("int").alias("task"))
    hosts = members.join(tasks, "cell").select("id", "x", "cell", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    further = visits.groupBy("cell", "task").cogroup(hosts.groupBy("cell", "task")).applyInPandas(across, _FOUND)
    pairs = own.select("id", "nn_ids", "nn_dist").unionByName(further).select("id", F.explode(F.arrays_zip("nn_dist", "nn_ids")).alias("near"))
    best = pairs.groupBy("id").agg(F.slice(F.array_sort(F.collect_list("near")), 1, k).alias("near"))
    return best.select("id", F.col("near.nn_ids").alias("nn_ids"), F.col("near.nn_dist").alias("nn_dist"))
