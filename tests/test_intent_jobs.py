"""The intent model jobs, the feature build and the column filter, checked by what their results must satisfy."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clinrisk.models import intents as I
from clinrisk.plans import cohort_jobs, intent_jobs, model_jobs, monitoring_jobs, transform_jobs
from clinrisk.session import workspace
from clinrisk.sources.tables import Tables


@pytest.fixture(scope="module")
def report(spark, workspace_dir, sf01):
    return intent_jobs.intent_model_training(spark, sf01).toPandas().set_index("intent")


@pytest.fixture(scope="module")
def held_out(spark, sf01):
    """(id, actual) of the test rows, and the accuracy of always naming the most common training intent."""
    split = I.split_examples(I.examples(Tables(spark, sf01).chat_messages)).toPandas()
    test, train = split[split["split"] == "test"], split[split["split"] == "train"]
    return test.set_index("id")["intent"], (test["intent"] == train["intent"].mode()[0]).mean()


def test_forest_report_follows_from_its_predictions(spark, sf01, report, held_out):
    actual, majority = held_out
    found = intent_jobs.intent_forest(spark, sf01).toPandas().set_index("id")["intent"]
    right = found[actual.index] == actual
    assert right.mean() > majority
    per_intent = report.drop(index=["macro avg", "weighted avg"])
    assert per_intent["support"].to_dict() == actual.value_counts().to_dict()
    recall = right.groupby(actual).mean()
    assert per_intent["recall"].to_dict() == pytest.approx(recall.to_dict())
    assert report.loc["macro avg", "f1"] == pytest.approx(per_intent["f1"].mean())
    assert report.loc["weighted avg", "recall"] == pytest.approx(right.mean())


def test_top_intents_rank_the_forest_probabilities(spark, sf01, report):
    best = intent_jobs.intent_forest(spark, sf01).toPandas().set_index("id")
    for row in intent_jobs.top_intents(spark, sf01, threshold=0.6).collect():
        pairs = [(-c["probability"], c["intent"]) for c in row["top3"]]
        assert len(pairs) == 3 and pairs == sorted(pairs)
        assert row["confidence"] == -pairs[0][0] == pytest.approx(best.loc[row["id"], "probability"])
        assert row["intent"] == (pairs[0][1] if row["confidence"] >= 0.6 else I.DEFAULT_INTENT)


def test_naive_bayes_beats_the_most_common_intent(spark, sf01, workspace_dir, held_out):
    actual, majority = held_out
    found = intent_jobs.intent_naive_bayes(spark, sf01).toPandas().set_index("id")
    assert (found.loc[actual.index, "intent"] == actual).mean() > majority
    assert (found.loc[found["probability"] <= 0.5, "intent"] == I.DEFAULT_INTENT).all()


def test_examples_are_added_once(spark, sf01, workspace_dir):
    want = I.examples(Tables(spark, sf01).chat_messages).select("id").distinct().count()
    for _ in range(2):
        table = intent_jobs.add_training_examples(spark, sf01)
        assert table.count() == want == table.select("id").distinct().count()


def test_saved_feature_build_repeats_its_codes(spark, sf01, workspace_dir):
    built = model_jobs.feature_build(spark, sf01)
    codes = transform_jobs.label_encode(spark, sf01)
    names = [c for c in codes.columns if c.endswith("_encoded")]
    both = built.select("hadm_id", *[F.col("features")[c].cast("int").alias(c) for c in names])
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, codes.select("hadm_id", *names).collect()))
    assert built.filter(F.exists(F.map_values("features"), lambda v: v.isNull())).isEmpty()
    assert len(PipelineModel.load(workspace(spark, sf01, "models", "feature_build")).stages) == 5


def test_sparse_columns_go_and_the_rest_is_filled(spark, sf01, workspace_dir):
    means = cohort_jobs.merge_patient_means(spark, sf01).toPandas().set_index("subject_id")[transform_jobs.MEANS].astype(float)
    found = transform_jobs.drop_sparse_columns(spark, sf01).toPandas().set_index("subject_id")
    kept = means.loc[:, means.isna().mean() < 0.30]
    assert list(found.columns) == list(kept.columns)
    assert (found - kept.fillna(kept.median()).loc[found.index]).abs().max().max() < 1e-9


def test_sql_parameters_are_only_values(spark, sf01):
    """The diagnosis is a made-up injection attempt."""
    given = {"diagnosis": "x' OR '1'='1", "since": "2000-01-01 00:00:00"}
    assert monitoring_jobs.run_sql(spark, sf01, parameters=given).isEmpty()
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        monitoring_jobs.run_sql(spark, sf01, parameters={"diagnosis": "SEPSIS"}).collect()
    counted = monitoring_jobs.run_sql(spark, sf01, "-- all\nWITH a AS (SELECT * FROM patients) SELECT count(*) AS n FROM a", {})
    assert counted.first()["n"] == Tables(spark, sf01).patients.count()
