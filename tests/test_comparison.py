"""Learner settings are judged one by one from saved predictions; fits repeat; own settings don't replace the usual models."""

from __future__ import annotations

import pytest
from clinrisk.models import training as TRN
from clinrisk.operators import transforms as TR


def test_own_settings_leave_the_usual_models_alone(spark, sf01, workspace_dir, monkeypatch):
    monkeypatch.setattr(TRN, "LEARNER_ORDER", ("random_forest", "logistic_regression"))
    TRN.train_and_select(spark, sf01, settings={"random_forest": {"numTrees": 7}})
    assert TRN.selected_bundle(spark, sf01).name.startswith(("random_forest_", "logistic_regression_"))
    assert TRN.named_bundle(spark, sf01, "random_forest").classifier.getNumTrees == 100
    assert TRN.selected_bundle(spark, sf01).name not in ("random_forest", "logistic_regression")


@pytest.mark.parametrize("train", [TRN.train_and_select])
def test_admissions_are_prepared_once_for_all_learners(spark, sf01, workspace_dir, monkeypatch, train):
    monkeypatch.setattr(TRN, "LEARNER_ORDER", ("random_forest", "logistic_regression"))
    prepared, fill = [], TR.MedianImputerModel._transform
    monkeypatch.setattr(TR.MedianImputerModel, "_transform", lambda model, rows: prepared.append(rows) or fill(model, rows))
    assert train(spark, sf01).count() == 2
    assert len(prepared) == 2  # training rows and test rows
    assert not spark.sparkContext._jsc.getPersistentRDDs()
