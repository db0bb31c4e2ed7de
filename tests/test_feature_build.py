"""The saved feature build gives the same features from raw tables, also as a copy, and new notes get the fitted weights."""

from __future__ import annotations

import math
import shutil
import tempfile

import pytest

from clinrisk.models.feature_build import TermWeights


def test_new_counts_are_weighted_by_fitted_frequencies(spark):
    counts = lambda *rows: spark.createDataFrame([(r,) for r in rows], "note_counts map<string,bigint>")
    model = TermWeights(size=2).fit(counts({"fever": 3, "cough": 1}, {"cough": 1, "rare": 1}, {}, None))
    assert model.getOrDefault("vocabulary") == ["fever", "cough"] and model.getOrDefault("documents") == 3
    found = [r["terms"] for r in model.transform(counts({"fever": 1, "cough": 2, "new": 9}, {"new": 1}, None)).collect()]
    fever, cough = math.log(4 / 2) + 1, 2 * (math.log(4 / 3) + 1)
    assert found == [pytest.approx({"fever": fever / math.hypot(fever, cough), "cough": cough / math.hypot(fever, cough)}), {}, {}]
    nothing = TermWeights().fit(counts(None)).transform(counts({"fever": 1}))
    assert nothing.first()["terms"] == {}
