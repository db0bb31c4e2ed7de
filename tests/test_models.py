"""Laws of the model, explanation and resampling code, on small data built here."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clinrisk.models import bundle as BN
from clinrisk.models import explain as X
from clinrisk.models import training as TRN
from clinrisk.operators import resample as RS
from clinrisk.operators import transforms as TR

DATA = "small-model-data"


def shapley(v, d):
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for s in range(d):
            for S in itertools.combinations(others, s):
                w = math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)
                phi[i] += w * (v(set(S) | {i}) - v(set(S)))
    return phi


def exp_value(tree, x, S, node=0):
    """Path-dependent expected value of one tree, by the textbook recursion."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    f, t = tree["feat"][node], tree["thr"][node]
    lc, rc = tree["left"][node], tree["right"][node]
    if f in S:
        return exp_value(tree, x, S, lc if x[f] <= t else rc)
    c = tree["cover"][node]
    return (tree["cover"][lc] * exp_value(tree, x, S, lc) + tree["cover"][rc] * exp_value(tree, x, S, rc)) / c


@pytest.fixture(scope="module")
def toy(spark):
    rng = np.random.default_rng(7)
    X0 = rng.normal(size=(300, 3))
    y = ((X0[:, 0] + 0.5 * X0[:, 1] * X0[:, 2]) > 0).astype(float)
    rows = [(i, float(a), float(b), float(c), float(t)) for i, ((a, b, c), t) in enumerate(zip(X0, y))]
    df = spark.createDataFrame(rows, "hadm_id long, a double, b double, c double, label double")
    df = df.withColumn("weight", F.lit(1.0))
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def make_bundle(spark, name, clf, toy):
    asm = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")
    fitted = clf.fit(asm.transform(toy))
    b = BN.Bundle(name, PipelineModel(stages=[asm, fitted]), ["a", "b", "c"],
                  [float(v) for v in toy.select(*[F.avg(c) for c in "abc"]).first()])
    BN.save_bundle(spark, DATA, b)
    return BN.load_bundle(spark, DATA, name)


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_tree_shap_equals_brute_force(spark, workspace_dir, toy, kind):
    clf = (RandomForestClassifier(numTrees=3, maxDepth=3, seed=1, weightCol="weight") if kind == "forest"
           else GBTClassifier(maxIter=3, maxDepth=2, seed=1, weightCol="weight"))
    b = make_bundle(spark, f"toy_{kind}", clf, toy.drop("features"))
    trees = X.load_trees(spark, DATA, b)
    scale = X.tree_output_scale(b)
    compiled, base = X.compile_model(trees, scale)
    pts = np.array([r["x"] for r in X.model_inputs(b, toy.drop("features")).limit(6).collect()])
    phi = X.shap_values(compiled, pts)
    for r, x in enumerate(pts):
        def v(S):
            return sum(tr["weight"] * scale * exp_value(tr, x, S) for tr in trees)
        np.testing.assert_allclose(phi[r], shapley(v, 3), atol=1e-9)
        assert abs(base - v(set())) < 1e-9
    out = X.model_output(b, toy.drop("features")).orderBy("hadm_id").limit(6).collect()
    eff = X.tree_effects(spark, DATA, b, toy.drop("features"))
    sums = {r["hadm_id"]: r["s"] for r in eff.groupBy("hadm_id").agg((F.sum("effect") + F.first("base_value"))
                                                                     .alias("s")).collect()}
    for r in out:
        assert abs(sums[r["hadm_id"]] - r["output"]) < 1e-6


def test_linear_effects_add_up_to_log_odds(spark, workspace_dir, toy):
    b = make_bundle(spark, "toy_linear", LogisticRegression(maxIter=100, weightCol="weight"), toy.drop("features"))
    eff = X.linear_effects(b, toy.drop("features"))
    sums = eff.groupBy("hadm_id").agg((F.sum("effect") + F.first("base_value")).alias("s"))
    out = X.model_output(b, toy.drop("features"))
    worst = sums.join(out, "hadm_id").agg(F.max(F.abs(F.col("s") - F.col("output")))).first()[0]
    assert worst < 1e-9
    ranks = eff.filter("hadm_id = 0").orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == [1, 2, 3]
    assert abs(ranks[0]["effect"]) >= abs(ranks[1]["effect"]) >= abs(ranks[2]["effect"])


def test_interventional_and_kernel_values_equal_enumeration(spark, workspace_dir, toy):
    b = make_bundle(spark, "toy_forest_bg", RandomForestClassifier(numTrees=4, maxDepth=3, seed=3,
                                                                   weightCol="weight"), toy.drop("features"))
    predict = X.numpy_predictor(spark, DATA, b)
    pts = np.array([r["x"] for r in X.model_inputs(b, toy.drop("features")).limit(8).collect()])
    bg, xs = pts[:5], pts[5:]
    compiled = X.compile_model(X.load_trees(spark, DATA, b), X.tree_output_scale(b))[0]
    phi = X.interventional_tree_shap(compiled, 3, xs, bg)
    masks, weights = X.coalition_plan(3)
    kphi, v0 = X.kernel_shap_values(predict, xs, bg, masks, X.kernel_solver(masks, weights))
    for r, x in enumerate(xs):
        def v(S):
            hyb = np.array([[x[j] if j in S else row[j] for j in range(3)] for row in bg])
            return predict(hyb).mean()
        exact = shapley(v, 3)
        np.testing.assert_allclose(phi[r], exact, atol=1e-9)
        np.testing.assert_allclose(kphi[r], exact, atol=1e-9)
        assert abs(kphi[r].sum() + v0 - predict(x[None, :])[0]) < 1e-9


def full_tree(rng, depth: int, features: int) -> dict:
    """A tree with random splits, leaf values and covers; the children of node i are 2i + 1 and 2i + 2."""
    inner, n = 2 ** depth - 1, 2 ** (depth + 1) - 1
    nodes = np.arange(n)
    cover = np.ones(n)
    for i in range(inner):
        share = rng.uniform(0.2, 0.8)
        cover[2 * i + 1], cover[2 * i + 2] = cover[i] * share, cover[i] * (1 - share)
    return {"feat": rng.integers(features, size=n), "thr": rng.normal(size=n), "value": rng.normal(size=n), "cover": cover, "weight": 1.0,
            "left": np.where(nodes < inner, 2 * nodes + 1, -1), "right": np.where(nodes < inner, 2 * nodes + 2, -1)}


def test_many_rows_have_the_effects_of_single_rows():
    rng = np.random.default_rng(5)
    compiled, _ = X.compile_model([full_tree(rng, 5, 6) for _ in range(4)], 0.25)
    rows = rng.normal(size=(200, 6))
    many = X.looked_up_values(X.leaf_groups(compiled), rows)
    np.testing.assert_allclose(many, X.shap_values(compiled, rows), atol=1e-12)
    np.testing.assert_allclose(many[:20], np.concatenate([X.shap_values(compiled, row[None]) for row in rows[:20]]), atol=1e-12)


def test_effects_do_not_depend_on_the_rows_around():
    rng = np.random.default_rng(7)
    groups = X.leaf_groups(X.compile_model([full_tree(rng, 5, 6) for _ in range(4)], 0.25)[0])
    rows = rng.normal(size=(9000, 6))
    parts = [X.looked_up_values(groups, rows[start:start + 1000]) for start in range(0, 9000, 1000)]
    np.testing.assert_array_equal(X.looked_up_values(groups, rows), np.concatenate(parts))


def test_many_rows_have_the_background_effects_of_single_rows():
    rng = np.random.default_rng(6)
    compiled, _ = X.compile_model([full_tree(rng, 4, 6) for _ in range(3)], 1.0)
    rows, background = rng.normal(size=(10, 6)), rng.normal(size=(7, 6))
    single = [np.mean([X.interventional_tree_shap(compiled, 6, row[None], b[None])[0] for b in background], axis=0) for row in rows]
    np.testing.assert_allclose(X.interventional_tree_shap(compiled, 6, rows, background), single, atol=1e-12)


def test_row_blocks_keep_every_row_in_order():
    batches = [pd.DataFrame({"hadm_id": range(i, i + n), "x": [[float(j), 0.0] for j in range(i, i + n)]}) for i, n in ((0, 3), (3, 0), (3, 4), (7, 2))]
    blocks = list(X.row_blocks(batches, rows=5))
    assert [len(ids) for ids, _ in blocks] == [7, 2]
    assert np.concatenate([ids for ids, _ in blocks]).tolist() == np.concatenate([x for _, x in blocks])[:, 0].tolist() == list(range(9))


def test_large_training_sets_are_spread_over_the_cluster(spark):
    assert TRN.training_partitions(spark, 50_000) == 1
    assert TRN.training_partitions(spark, 300_000) == 6


def test_partitions_of_large_training_sets_grow_before_their_number_does(spark):
    assert TRN.training_partitions(spark, 1_800_000) == 16
    assert TRN.training_partitions(spark, 25_000_000) == 100


def test_small_solver():
    rng = np.random.default_rng(0)
    A = rng.normal(size=(6, 6)) + 6 * np.eye(6)
    B = rng.normal(size=(6, 4))
    sol = X._solve_small(A, B)
    np.testing.assert_allclose((A[:, :, None] * sol[None, :, :]).sum(axis=1), B, atol=1e-9)


def test_exact_neighbours_match_brute_force(spark, workspace_dir):
    rng = np.random.default_rng(11)
    pts = rng.normal(size=(300, 4))
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "id long, x array<double>")
    got = {r["id"]: r["nn_ids"] for r in RS.exact_neighbours(df, "id", "x", k=5, cell_rows=32).collect()}
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(len(pts)):
        want = [int(j) for j in np.lexsort((np.arange(len(pts)), d[i]))[:5]]
        assert got[i] == want


def test_smote_laws(spark, workspace_dir):
    rng = np.random.default_rng(5)
    rows = [(i, int(i < 20), [float(v) for v in rng.normal(size=3) + (2.0 if i < 20 else 0.0)]) for i in range(120)]
    df = spark.createDataFrame(rows, "hadm_id long, label int, features array<double>")
    out = RS.smote(df, "label").collect()
    minority = [r for r in out if r["label"] == 1]
    assert len(minority) == max(20, math.ceil(0.5 * 100))
    base = {r[0]: np.array(r[2]) for r in rows if r[1] == 1}
    ids = np.array(sorted(base))
    for r in out:
        if not r["synthetic"]:
            continue
        x = base[r["hadm_id"]]
        d = {j: np.linalg.norm(base[j] - x) for j in ids if j != r["hadm_id"]}
        nearest = sorted(d, key=lambda j: (d[j], j))[:5]
        z = np.array(r["features"])
        assert any(_on_segment(z, x, base[j]) for j in nearest)


def _on_segment(z, a, b):
    ab, az = b - a, z - a
    t = float((ab * az).sum() / max((ab * ab).sum(), 1e-300))
    return -1e-9 <= t <= 1 + 1e-9 and np.abs(a + t * ab - z).max() < 1e-9


def test_global_index_split_weights_percentile(spark, workspace_dir):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=501)
    df = spark.createDataFrame([(i, float(v), int(i % 7 == 0)) for i, v in enumerate(vals)],
                               "id long, v double, y int").repartition(5)
    idx = TR.global_index(df, ["v", "id"], "pos").collect()
    order = sorted(idx, key=lambda r: (r["v"], r["id"]))
    assert [r["pos"] for r in order] == list(range(len(vals)))
    for q in (0.05, 0.5, 0.8):
        assert abs(TR.exact_percentile(df, "v", q, "id") - float(np.percentile(vals, q * 100))) < 1e-12
    split = TR.stratified_split(df, "y", "id", 0.25).collect()
    for cls in (0, 1):
        members = [r for r in split if r["y"] == cls]
        assert sum(r["split"] == "test" for r in members) == TR.half_up(0.25 * len(members))
    w = TR.class_weights(df, "y").collect()
    assert abs(sum(r["weight"] for r in w) - len(vals)) < 1e-9
    for cls in (0, 1):
        assert abs(sum(r["weight"] for r in w if r["y"] == cls) - len(vals) / 2) < 1e-9


def test_fitted_transforms_round_trip(spark, workspace_dir):
    df = spark.createDataFrame([(1, 1.0, "b"), (2, 2.0, None), (3, 3.0, "a"), (4, 4.0, "b"), (5, None, "a")],
                               "id long, v double, t string")
    med = TR.MedianImputer(["v"]).fit(df)
    assert med.transform(df).filter("id = 5").first()["v"] == 2.5
    path = f"{workspace_dir}/median_model"
    med.write().overwrite().save(path)
    again = TR.MedianImputerModel.load(path)
    assert again.transform(df).collect() == med.transform(df).collect()
    mode = TR.ModeImputer(["t"]).fit(df)
    assert mode.transform(df).filter("id = 2").first()["t"] == "a"
    codes = TR.SortedCodes(["t"]).fit(df.withColumn("t", F.when(F.col("id") == 2, None).otherwise(F.col("t"))))
    got = {r["id"]: r["t_encoded"] for r in codes.transform(df).collect()}
    assert got == {1: 2, 2: 0, 3: 1, 4: 2, 5: 1}
    sc = TR.PopulationScaler(["v"]).fit(med.transform(df))
    vals = [r["v"] for r in sc.transform(med.transform(df)).collect()]
    assert abs(sum(vals)) < 1e-9


def test_bundle_scores_same_after_reload(spark, workspace_dir, toy):
    b = make_bundle(spark, "toy_reload", RandomForestClassifier(numTrees=5, seed=2, weightCol="weight"),
                    toy.drop("features"))
    first = b.model.transform(toy.drop("features")).select("hadm_id", vector_to_array("probability")[1].alias("p"))
    again = BN.load_bundle(spark, DATA, "toy_reload").model.transform(toy.drop("features")).select(
        "hadm_id", vector_to_array("probability")[1].alias("q"))
    assert first.join(again, "hadm_id").filter(F.col("p") != F.col("q")).count() == 0


def test_codes_of_many_categories(spark, workspace_dir):
    df = spark.range(120_000).select(F.format_string("k%06d", F.col("id")).alias("t"), F.lit("x").alias("u"), "id")
    path = f"{workspace_dir}/many_codes"
    TR.SortedCodes(["t", "u"]).fit(df).save(path)
    found = TR.SortedCodesModel.load(path).transform(df.unionByName(spark.createDataFrame([("new", None, 0)], "t string, u string, id long")))
    assert found.filter((F.col("t_encoded") != F.col("id")) | (F.col("u_encoded") != 0)).count() == 0
    assert found.count() == 120_001
