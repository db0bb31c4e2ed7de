"""The model, explanation and request jobs over one training run, checked by what their results must satisfy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinrisk.models import bundle as BN
from clinrisk.models import explain as X
from clinrisk.models import training as TRN
from clinrisk.operators import evaluation as E
from clinrisk.plans import model_jobs as M
from clinrisk.plans import monitoring_jobs
from clinrisk.session import workspace
from clinrisk.sources.tables import Tables
from clinrisk.streaming.jobs import stream_score_requests

LEARNERS = {"random_forest": M.random_forest, "gradient_boosting": M.gradient_boosting,
            "subsampled_boosting": M.subsampled_boosting, "logistic_regression": M.logistic_regression}
#: Fewer rounds than usual keep the tests short; they also show that a caller's settings take effect.
SETTINGS = {"random_forest": {"numTrees": 20}, "gradient_boosting": {"maxIter": 5}, "subsampled_boosting": {"maxIter": 4}}


@pytest.fixture(scope="module")
def trained(spark, workspace_dir, sf01):
    return {r["model"]: r for r in M.train_sepsis_model(spark, sf01, SETTINGS).collect()}


@pytest.fixture(scope="module")
def effects(spark, sf01, trained):
    return M.explain_admissions(spark, sf01).toPandas()


def test_reported_metrics_follow_from_the_saved_models(spark, sf01, trained):
    assert sorted(trained) == sorted(LEARNERS)
    for name, job in LEARNERS.items():
        rows = job(spark, sf01, SETTINGS).toPandas()
        label, hit = rows[BN.LABEL] == 1, rows["prediction"] == 1
        assert trained[name]["accuracy"] == pytest.approx((label == hit).mean())
        assert trained[name]["recall"] == pytest.approx((label & hit).sum() / label.sum())
        high, low = rows["probability"][label].to_numpy(), rows["probability"][~label].to_numpy()
        above = (high[:, None] > low).mean() + (high[:, None] == low).mean() / 2
        assert trained[name]["roc_auc"] == pytest.approx(above)


def test_best_model_is_selected_and_settings_hold(spark, sf01, trained):
    chosen = [r["model"] for r in trained.values() if r["selected"]]
    assert len(chosen) == 1
    assert trained[chosen[0]]["f1"] == max(r["f1"] for r in trained.values())
    assert TRN.named_bundle(spark, sf01, "random_forest", SETTINGS).classifier.getNumTrees == 20
    assert len(TRN.named_bundle(spark, sf01, "gradient_boosting", SETTINGS).classifier.treeWeights) == 5


def test_summary_agrees_with_importance(spark, sf01, trained):
    top = M.top_features(spark, sf01).collect()
    importance = M.feature_importance(spark, sf01).collect()
    assert [r["importance"] for r in importance] == sorted((r["importance"] for r in importance), reverse=True)
    assert [(r["rank"], r["feature"]) for r in top] == [(i + 1, r["feature"]) for i, r in enumerate(importance[:10])]
    summary = M.model_summary(spark, sf01).first()
    assert summary["top_features"] == [r["feature"] for r in top]
    assert summary["feature_count"] == len(BN.FEATURES)


def test_scores_cover_all_admissions(spark, sf01, trained):
    scores = M.score_admissions(spark, sf01).toPandas()
    assert len(scores) == TRN.admission_table(spark, sf01).count() == scores["hadm_id"].nunique()
    assert ((scores["probability"] >= 0.5) == (scores["prediction"] == 1)).all()
    assert len(M.score_admissions(spark, sf01).toPandas()) == len(scores)  # scoring again adds nothing


def test_effects_add_up_to_the_model_output(spark, sf01, trained, effects):
    table = TRN.admission_table(spark, sf01)
    output = X.model_output(TRN.selected_bundle(spark, sf01), table).toPandas().set_index("hadm_id")["output"]
    by_row = effects.groupby("hadm_id")
    total = by_row["effect"].sum() + by_row["base_value"].first()
    np.testing.assert_allclose(total, output[total.index], atol=1e-6)
    ranked = effects.sort_values(["hadm_id", "rank"])
    assert (ranked.groupby("hadm_id")["effect"].apply(lambda e: (e.abs().diff().dropna() <= 1e-12).all())).all()


def test_derived_reports_follow_from_the_effects(spark, sf01, trained, effects):
    overall = M.global_shap(spark, sf01).toPandas().set_index("feature")["mean_abs_effect"]
    want = effects["effect"].abs().groupby(effects["feature"]).mean()
    np.testing.assert_allclose(overall[want.index], want, atol=1e-9)
    groups = M.effects_by_category(spark, sf01).toPandas().groupby("hadm_id")["effect_sum"].sum()
    np.testing.assert_allclose(groups, effects.groupby("hadm_id")["effect"].sum()[groups.index], atol=1e-9)
    for row in M.ranked_effects(spark, sf01).limit(20).collect():
        own = effects[effects["hadm_id"] == row["hadm_id"]].sort_values("rank")
        assert [e["feature"] for e in row["effects"]] == own["feature"].tolist()


def test_factors_advice_and_notes(spark, sf01, trained, effects):
    top = effects[effects["rank"] <= 5]
    rising = top[top["effect"] > 0].groupby("hadm_id").size()
    for row in M.risk_factors(spark, sf01).collect():
        assert len(row["risk_factors"]) == rising.get(row["hadm_id"], 0)
        assert len(row["risk_factors"]) + len(row["protective_factors"]) == 5
    for row in M.factor_recommendations(spark, sf01).collect():
        assert 3 <= len(row["recommendations"]) == len(set(row["recommendations"])) <= 5
    notes = M.risk_notes(spark, sf01).toPandas()
    assert notes["note"].str.match(r"Risk: [\w ]+ \(\d+\.\d%\)\. Main factors: .+\. Advice: .+").all()


def test_replayed_requests_equal_the_streamed_ones(spark, sf01, trained):
    found = monitoring_jobs.replay_requests(spark, sf01).toPandas().set_index("model_version")
    new = spark.read.parquet(workspace(spark, sf01, "tables", "replayed_requests")).toPandas().set_index("id")["probability"]
    streamed = stream_score_requests(spark, sf01).toPandas().set_index("id")
    assert len(new) == len(streamed) == found["requests"].sum()
    np.testing.assert_allclose(new[streamed.index], streamed["probability"], atol=1e-12)
    logged = Tables(spark, sf01).predictions.toPandas().drop_duplicates("id").set_index("id").loc[new.index]
    for version, rows in logged.groupby("model_version"):
        judged = rows[rows["prediction_result"].notna() & rows["is_correct"].notna()]
        label = (judged["prediction_result"] == judged["is_correct"]).to_numpy()
        assert found.loc[version, "labelled"] == len(judged)
        for column, score in (("logged_roc_auc", judged["risk_probability"].astype(float)), ("new_roc_auc", new[judged.index])):
            high, low = score.to_numpy()[label], score.to_numpy()[~label]
            assert found.loc[version, column] == pytest.approx((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2)
        levels = [np.digitize(s.astype(float), [0.3, 0.7]) for s in (rows["risk_probability"], new[rows.index])]
        assert tuple(found.loc[version, ["raised", "lowered"]]) == ((levels[1] > levels[0]).sum(), (levels[1] < levels[0]).sum())


def test_oversampling_leaves_categories_out(spark, sf01, trained):
    rows = M.smote(spark, sf01).toPandas()
    assert set(rows["features"].map(len)) == {len(BN.FEATURES) - len(BN.CATEGORICAL)}
    real = rows[~rows["synthetic"]][BN.LABEL].value_counts()
    assert (rows[BN.LABEL] == real.idxmin()).sum() == max(real.min(), -(-real.max() // 2))


@pytest.mark.parametrize("width", [2, 3, 6, 15])
def test_kernel_values_of_a_pairwise_game(width):
    """A sum with one product: each factor of the product gets half of it, at every width."""
    rng = np.random.default_rng(width)
    slopes, x, background = rng.normal(size=width), rng.normal(size=(2, width)), np.zeros((1, width))
    masks, weights = X.coalition_plan(width)
    found, start = X.kernel_shap_values(lambda z: (z * slopes).sum(1) + z[:, 0] * z[:, 1], x, background, masks,
                                        X.kernel_solver(masks, weights))
    want = x * slopes
    want[:, :2] += (x[:, 0] * x[:, 1] / 2)[:, None]
    assert start == 0
    np.testing.assert_allclose(found, want, atol=0.05)


def test_areas_do_not_depend_on_partitions(spark, workspace_dir):
    rng = np.random.default_rng(1)
    rows = [("a" if i % 3 else None, bool(i % 4 == 0), float(s), False) for i, s in enumerate(rng.integers(0, 200, 900) / 200)]
    df = spark.createDataFrame(rows, "model string, label boolean, score double, predicted boolean")
    found = {r["model"]: r["roc_auc"] for r in E.roc_auc(df, ["model"]).collect()}
    for model in ("a", None):
        high = np.array([r[2] for r in rows if r[0] == model and r[1]])
        low = np.array([r[2] for r in rows if r[0] == model and not r[1]])
        assert found[model] == pytest.approx((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2)


@pytest.mark.parametrize("job", [M.risk_factors, M.ranked_effects, M.risk_notes])
def test_admissions_are_built_once_for_training_scores_and_explanations(spark, workspace_dir, sf01, tmp_path, monkeypatch, job):
    built, build = [], TRN.admission_table
    monkeypatch.setattr(TRN, "admission_table", lambda *where: built.append(where) or build(*where))
    monkeypatch.setattr(TRN, "LEARNER_ORDER", ("logistic_regression",))
    (tmp_path / "tables").symlink_to(sf01)  # a folder that no model was trained for
    rows = job(spark, str(tmp_path / "tables"))
    assert rows.count() == Tables(spark, sf01).admissions.count()
    assert len(built) == 1
