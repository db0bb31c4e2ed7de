"""The neighbour search visits few cells and stays exact with many equal rows. All points are made up."""

from __future__ import annotations

import numpy as np
import pytest

from clinrisk.operators import neighbours as N


def test_few_cells_are_visited_with_nine_features():
    """Nine features that vary together, as clinical measures do."""
    r = np.random.default_rng(3)
    x = r.normal(size=(20_000, 3)) @ r.normal(size=(3, 9)) + r.normal(0, 0.05, (20_000, 9))
    tree = N.grow(x, r.random(len(x)), 64)
    cells = N.place(tree, x, r.random(len(x)))
    N.bound(tree, {c: (x[cells == c].min(0), x[cells == c].max(0)) for c in range(64)}, 9)
    sizes, asked, visited = np.bincount(cells), 0, 0
    assert len(sizes) == 64 and sizes.max() < 2 * len(x) / 64
    for c in range(0, 64, 8):
        own = x[cells == c]
        _, near = N._nearest(own, np.arange(len(own)), own, np.arange(len(own)), 5)
        found = N.nearer_cells(tree, own, np.array([d[-1] for d in near]))
        assert all(c in cells_found for cells_found in found)
        asked, visited = asked + len(own), visited + sum(map(len, found))
    assert visited / asked < 0.1 * 64


@pytest.mark.parametrize("visits", [20_000, 7])
def test_distances_equal_a_full_comparison_with_many_equal_rows(spark, workspace_dir, monkeypatch, visits):
    monkeypatch.setattr(N, "VISITS", visits)
    r = np.random.default_rng(8)
    x = np.vstack([np.ones((150, 4)), r.normal(size=(200, 4)).round(1), np.full((3, 4), 1e9)])
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "key long, v array<double>")
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(distance, np.inf)
    found = {r["id"]: r for r in N.exact_neighbours(rows, "key", "v", k=5, cell_rows=16).collect()}
    assert len(found) == len(x)
    for i, row in found.items():
        assert row["nn_dist"] == pytest.approx(np.sort(distance[i])[:5].tolist())
        assert len(set(row["nn_ids"])) == 5 and distance[i, row["nn_ids"]].tolist() == pytest.approx(row["nn_dist"])


def test_fewer_rows_than_neighbours(spark, workspace_dir):
    rows = spark.createDataFrame([(1, [0.0]), (2, [3.0])], "id long, x array<double>")
    assert sorted(map(tuple, N.exact_neighbours(rows, "id", "x").collect())) == [(1, [2], [3.0]), (2, [1], [3.0])]
    assert N.exact_neighbours(rows.limit(0), "id", "x").count() == 0
