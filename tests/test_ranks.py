"""Values at exact ranks, with repeated values, small groups and a bracket that is too narrow at first. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clinrisk.operators import transforms as TR


@pytest.mark.parametrize("values", [range(5000), [1] * 900 + [2] * 100, [3]])
def test_ranks_are_exact(spark, workspace_dir, values):
    r = random.Random(1)
    rows = [(g, float(v), i) for g in ("a", "b", None) for i, v in enumerate(r.sample(list(values), len(values)))] + [("a", None, -1)]
    df = spark.createDataFrame(rows, "g string, v double, k long")
    ranks = lambda n: sorted({0, n // 4, min(n // 4 + 40, n - 1)})  # far from each other, so the first bracket misses some
    found = TR.at_ranks(df, "g", "v", "k", 0.25, ranks)
    for g in ("a", "b", None):
        order = sorted((v, k) for own, v, k in rows if own == g and v is not None)
        assert found[g] == [order[i] for i in ranks(len(order))]


def test_percentile_and_empty_table(spark, workspace_dir):
    values = np.random.default_rng(2).normal(size=777).round(2)
    df = spark.createDataFrame([(float(v), i) for i, v in enumerate(values)], "v double, k long")
    assert TR.exact_percentile(df, "v", 0.8, "k") == pytest.approx(np.quantile(values, 0.8), abs=1e-12)
    assert TR.exact_percentile(df.limit(0), "v", 0.8, "k") is None
    assert TR.stratified_split(df.limit(0).withColumn("y", df["k"] % 2), "y", "k").columns == ["v", "k", "y", "split"]
