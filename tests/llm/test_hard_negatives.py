"""Hard negatives against a full comparison of all rows, with small trees and odd rows. All vectors are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from clinrisk.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score long, tree string"


def vectors() -> list[tuple]:
    """Three clusters, equal vectors, and rows that take no part: no label, no vector, a null, NaN or infinite component."""
    r = random.Random(5)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, r.randrange(3), [x + r.gauss(0, 0.2) for x in centres[i % 3]]) for i in range(300)]
    rows += [(300 + i, i % 2, [0.5] * 6) for i in range(12)] + [(320, 1, [1.0, 2.0]), (330, 2, [0.0] * 6), (340, 1, [])]
    rows += [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [1.0, None]), (430, 1, [math.nan]), (440, 1, [math.inf]), (None, 1, [1.0] * 6)]
    return rows


def expected(rows: list[tuple]) -> set[tuple]:
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    found = set()
    for anchor in (i for i in whole if i % 10 == 0):
        order = sorted((i for i in whole if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in order if whole[i][0] == whole[anchor][0]][:5]:
            top = score(anchor, positive)
            near = [i for i in order if whole[i][0] != whole[anchor][0] and 80 * top <= 100 * score(anchor, i) <= 100 * top]
            found |= {(anchor, positive, rank, i, top, score(anchor, i)) for rank, i in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("tree, together, seen", [(4096, 8, 1024), (7, 2, 16)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, tree, together, seen):
    for name, value in (("TREE", tree), ("TOGETHER", together), ("VECTORS", seen)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors()
    table = spark.createDataFrame([(*row, 1, "x") for row in [*rows, *rows[:40]]], SCHEMA)  # repeated rows count once
    found = hard_negatives.mine(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_bounds_spare_most_scores():
    """In tight clusters, vectors outside the scores in demand keep their bounds and are not scored again."""
    import numpy as np
    import pandas as pd
    r = np.random.default_rng(1)
    near = lambda n: (1000 * np.eye(8)[r.integers(0, 8, n)] + r.normal(0, 5, (n, 8))).round()
    anchors, rows = near(60), near(2000)
    tree = hard_negatives._spanning_tree(pd.DataFrame({"vec_id": range(60), "label": 0, "vector": list(anchors), "tree": 0}))
    tree = hard_negatives._forest(tree.assign(windows=[[(500_000.0, np.inf)]] * 60), 8)[0]

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += len(self)
            return np.asarray(self) @ np.asarray(other)

    search = hard_negatives._Search(tree, 5, False)
    search.see(np.arange(100, 2100), np.ones(2000, int), rows.view(Counted))
    assert Counted.scored < 0.3 * 60 * 2000
    found = search.rows()
    for i, own in zip(tree.ids, tree.vectors, strict=True):
        best = np.sort(rows @ own)[::-1][:5]
        assert found.loc[found["anchor_id"] == i, "score"].tolist() == best.tolist()


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
