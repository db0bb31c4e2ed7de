"""Model jobs: training and selection, scoring, importance, explanations and explanation reports.

Jobs that need a trained model use the bundle saved under the shared output
folder for ``data_dir``, training it first when none has been saved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions import clinical as K
from clinrisk.models import bundle as BN
from clinrisk.models import comparison as CMP
from clinrisk.models import explain as X
from clinrisk.models import training as TRN
from clinrisk.session import workspace
from clinrisk.sources import sinks
from clinrisk.sources.tables import Tables

# Display descriptions of the main risk factors (one sentence each).
FACTOR_DESCRIPTIONS = {
    "lactate": "Lactate builds up when cells run short of oxygen; follow it over time.",
    "heart_rate": "Tachycardia keeps output up when vessels widen or volume is lost.",
    "temperature": "Above 38 or below 36 degrees Celsius counts towards SIRS.",
    "wbc": "Leukocytes above 12 or below 4 thousand per microlitre count towards SIRS.",
    "respiratory_rate": "22 breaths a minute or more is one point of qSOFA.",
    "age": "Organ reserve shrinks with the years, so the same insult weighs more.",
    "systolic_bp": "100 mmHg or less is one point of qSOFA.",
    "spo2": "Readings under 92 percent call for a look at lungs and oxygen supply.",
    "creatinine": "A rise over the patient's own baseline marks acute kidney injury.",
    "platelets": "Counts under 100 thousand per microlitre fit consumption in clotting.",
}

# Recommendation rules, checked in order against a lower-cased factor name.
RECOMMENDATION_RULES = (
    (("lactate",), "Consider blood gas analysis and fluid resuscitation"),
    (("heart",), "Monitor cardiac rhythm and consider ECG"),
    (("temperature",), "Check for infection source and consider antipyretics"),
    (("wbc", "white blood"), "Order blood cultures and consider antibiotics"),
    (("respiratory",), "Assess respiratory status and consider oxygen therapy"),
    (("blood pressure", "bp"), "Monitor blood pressure closely and consider vasopressors"),
    (("oxygen", "spo2"), "Check oxygen saturation and consider supplemental oxygen"),
)
GENERAL_RECOMMENDATIONS = ("Consider sepsis bundle implementation", "Reassess patient in 1-2 hours",
                           "Consult infectious disease specialist if available")

# Feature groups for summing effects.
FEATURE_GROUPS = {
    "demographics": ("age", "gender", "admission_type", "ethnicity"),
    "vital_signs": ("heart_rate", "temperature", "respiratory_rate", "systolic_bp", "diastolic_bp", "spo2"),
    "laboratory": ("wbc", "lactate", "creatinine", "platelets", "bilirubin", "crp"),
    "clinical_scores": ("qsofa_score", "sirs_score", "meets_sirs"),
    "derived_features": ("map", "hr_abnormal", "temp_abnormal", "rr_abnormal", "wbc_abnormal", "lactate_abnormal"),
}

DEFAULT_NOTE_TEMPLATE = "Risk: {level} ({percent}). Main factors: {factors}. Advice: {advice}."


#: Learner parameters by learner name, such as {"random_forest": {"numTrees": 300}}.
Settings = Mapping[str, Mapping[str, object]]


def train_sepsis_model(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    """Fit the four classifiers, keep the best by test F1, save the bundle, log the run."""
    return TRN.train_and_select(spark, data_dir, settings=settings)


def _learner_test_scores(spark: SparkSession, data_dir: str, name: str, settings: Settings | None) -> DataFrame:
    b = TRN.named_bundle(spark, data_dir, name, settings)
    test = TRN.split_table(spark, data_dir).filter(F.col("split") == "test")
    return TRN.score_frame(b, test, ("hadm_id", BN.LABEL)).select("hadm_id", BN.LABEL, "probability", "prediction")


def random_forest(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _learner_test_scores(spark, data_dir, "random_forest", settings)


def gradient_boosting(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _learner_test_scores(spark, data_dir, "gradient_boosting", settings)


def subsampled_boosting(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _learner_test_scores(spark, data_dir, "subsampled_boosting", settings)


def logistic_regression(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> DataFrame:
    return _learner_test_scores(spark, data_dir, "logistic_regression", settings)


def score_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admission scored with the saved bundle; appended to the scored-predictions table once per training run."""
    run, path = TRN.latest_run(spark, data_dir), workspace(spark, data_dir, "tables", "scored_admissions")
    scored = TRN.score_admissions(spark, data_dir)
    sinks.append_new_keys(spark, scored.withColumn("training_run", F.lit(run).cast("long")), path, ["hadm_id", "model", "training_run"])
    return spark.read.parquet(path).filter(F.col("training_run") == run).select(*scored.columns)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = TRN.feature_importance(spark, TRN.selected_bundle(spark, data_dir))
    sinks.write_csv(imp, workspace(spark, data_dir, "reports", "feature_importance_csv"))
    return imp


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    imp = TRN.feature_importance(spark, TRN.selected_bundle(spark, data_dir)).limit(k)
    rows = [(i + 1, r["feature"], r["importance"]) for i, r in enumerate(imp.collect())]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest logged run with its model type, parameters, feature count and top ten features."""
    TRN.ensure_trained(spark, data_dir)
    log = spark.read.parquet(TRN.run_log_path(spark, data_dir))
    last = log.orderBy(F.desc("log_timestamp"), F.desc("id")).limit(1).first()
    b = BN.load_bundle(spark, data_dir, last["model_version"])
    params = {p.name: str(v) for p, v in b.classifier.extractParamMap().items()}
    top = [r["feature"] for r in TRN.feature_importance(spark, b).limit(10).collect()]
    row = [(type(b.classifier).__name__, params, len(b.features), top, last["accuracy"], last["precision"],
            last["recall"], last["f1_score"], last["roc_auc"], last["log_timestamp"])]
    schema = ("model_type string, params map<string,string>, feature_count int, top_features array<string>, "
              "accuracy double, precision double, recall double, f1 double, roc_auc double, trained_at timestamp_ntz")
    return spark.createDataFrame(row, schema)


def explain_admissions(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Per (admission, feature): value, Shapley effect, base value, rank by |effect| and direction.

    The admission table (``table``, if it is built already) is built once, also if a model has to be trained on it first.
    """
    if table is None:
        trained = BN.read_selected(spark, data_dir) is not None
        table = TRN.admission_table(spark, data_dir) if trained else TRN.built_admission_table(spark, data_dir)
    b = TRN.selected_bundle(spark, data_dir, table)
    return X.explain(spark, data_dir, b, table)


def _tree_bundle(spark: SparkSession, data_dir: str) -> BN.Bundle:
    b = TRN.selected_bundle(spark, data_dir)
    return b if b.kind in ("forest", "boosted") else TRN.named_bundle(spark, data_dir, "random_forest")


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _tree_bundle(spark, data_dir)
    e = X.tree_effects(spark, data_dir, b, TRN.admission_table(spark, data_dir))
    return e.select("hadm_id", "feature", "effect", "base_value")


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    b = TRN.named_bundle(spark, data_dir, "logistic_regression")
    e = X.linear_effects(b, TRN.admission_table(spark, data_dir))
    return e.select("hadm_id", "feature", "effect", "base_value")


def ranked_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per admission: probability, base value and all effects ranked by size."""
    table = TRN.built_admission_table(spark, data_dir)
    eff = explain_admissions(spark, data_dir, table)
    scored = TRN.score_admissions(spark, data_dir, table=table).select("hadm_id", "probability")
    lists = eff.groupBy("hadm_id", "base_value").agg(
        F.array_sort(F.collect_list(F.struct("rank", "feature", "effect", "direction"))).alias("_e"))
    return (lists.join(scored, "hadm_id")
            .select("hadm_id", "probability", "base_value",
                    F.transform("_e", lambda s: F.struct(s["feature"].alias("feature"), s["effect"].alias("effect"),
                                                         s["direction"].alias("direction"))).alias("effects")))


def global_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    eff = explain_admissions(spark, data_dir)
    return (eff.groupBy("feature").agg(F.avg(F.abs("effect")).alias("mean_abs_effect"),
                                       F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("mean_abs_effect"), "feature"))


def display_name(c):
    return F.initcap(F.regexp_replace(c, "_", " "))


def risk_factors(spark: SparkSession, data_dir: str,
                 descriptions: Mapping[str, str] = FACTOR_DESCRIPTIONS) -> DataFrame:
    """Top five effects split into risk (> 0) and protective factors, with display names and descriptions."""
    eff = explain_admissions(spark, data_dir).filter(F.col("rank") <= 5)
    dmap = F.create_map(*[F.lit(x) for kv in sorted(descriptions.items()) for x in kv])
    item = F.struct(F.col("rank"), display_name(F.col("feature")).alias("name"), F.abs("effect").alias("impact"),
                    F.coalesce(F.try_element_at(dmap, F.col("feature")), display_name(F.col("feature")))
                    .alias("description"), (F.col("effect") > 0).alias("risk"))
    lists = eff.groupBy("hadm_id").agg(F.array_sort(F.collect_list(item)).alias("_f"))

    def pick(risk: bool):
        kept = F.filter("_f", lambda s: s["risk"] if risk else ~s["risk"])
        return F.transform(kept, lambda s: F.struct(s["name"].alias("name"), s["impact"].alias("impact"),
                                                    s["description"].alias("description")))
    return lists.select("hadm_id", pick(True).alias("risk_factors"), pick(False).alias("protective_factors"))


def _recommendation(name_col):
    low = F.lower(name_col)
    expr = None
    for keys, text in RECOMMENDATION_RULES:
        cond = None
        for k in keys:
            c = low.contains(k)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def factor_recommendations(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Up to five distinct recommendations per admission: one per risk factor in rank order, then general items."""
    rf = risk_factors(spark, data_dir)
    specific = F.array_compact(F.transform("risk_factors", lambda s: _recommendation(s["name"])))
    general = F.array(*[F.lit(g) for g in GENERAL_RECOMMENDATIONS])
    return rf.select("hadm_id", F.slice(F.array_distinct(F.concat(specific, general)), 1, limit).alias("recommendations"))


def risk_notes(spark: SparkSession, data_dir: str, template: str = DEFAULT_NOTE_TEMPLATE) -> DataFrame:
    """A short note per scored admission: level, percentage, top three factors and the level's advice."""
    table = TRN.built_admission_table(spark, data_dir)
    scored = TRN.score_admissions(spark, data_dir, table=table).select("hadm_id", "probability", "risk_level")
    top3 = (explain_admissions(spark, data_dir, table).filter(F.col("rank") <= 3)
            .groupBy("hadm_id").agg(F.array_sort(F.collect_list(F.struct("rank", "feature"))).alias("_t")))
    j = scored.join(top3, "hadm_id", "left")
    factors = F.array_join(F.transform(F.coalesce("_t", F.array()), lambda s: display_name(s["feature"])), ", ")
    percent = F.concat(F.call_function("format_number", F.col("probability") * 100, F.lit("0.0")), F.lit("%"))
    note = F.lit(template)
    for key, val in (("{level}", F.col("risk_level")), ("{percent}", percent), ("{factors}", factors),
                     ("{advice}", K.risk_action("risk_level"))):
        note = F.replace(note, F.lit(key), F.coalesce(val, F.lit("")))
    return j.select("hadm_id", note.alias("note"))


def feature_group(feature_col):
    base = F.regexp_replace(feature_col, "_encoded$", "")
    expr = None
    for group, names in FEATURE_GROUPS.items():
        cond = base.isin(list(names))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("other"))


def effects_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    eff = explain_admissions(spark, data_dir)
    return (eff.groupBy("hadm_id", feature_group(F.col("feature")).alias("category"))
            .agg(F.sum("effect").alias("effect_sum")))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scoring requests aligned to the saved model's feature list, as model-input arrays."""
    from clinrisk.models.serving import aligned_requests
    b = TRN.selected_bundle(spark, data_dir)
    return aligned_requests(b, Tables(spark, data_dir).predictions)



def compare_learner_settings(spark: SparkSession, data_dir: str, settings: Sequence[CMP.Setting] = CMP.DEFAULT_SETTINGS) -> DataFrame:
    """Test metrics of the sepsis classifiers with each of the given settings; the best one's bundle is saved."""
    return CMP.compare_settings(spark, data_dir, settings)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training admissions plus synthetic minority rows between exact nearest minority neighbours.

    Only numeric features take part, as there is nothing between two category codes.
    """
    from pyspark.ml.functions import vector_to_array
    from clinrisk.operators.resample import smote as oversample
    split = TRN.split_table(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    prep = BN.prep_pipeline([f for f in BN.FEATURES if f not in BN.CATEGORICAL], ()).fit(train)
    rows = prep.transform(train).select("hadm_id", BN.LABEL, vector_to_array("features").alias("features"))
    return oversample(rows, BN.LABEL).select("hadm_id", "synthetic", BN.LABEL, "features")


def feature_build_input(t: Tables) -> DataFrame:
    """One row per admission as the feature build takes it: measures with gaps, text attributes, note term counts and flags.

    Nothing here is fitted, so a saved build can be applied to the tables of other admissions.
    """
    from clinrisk.operators import cohorts as C
    from clinrisk.operators import text as TO
    from clinrisk.plans.transform_jobs import label_encode_frame
    raw = C.admission_training_table(t.patients, t.admissions, t.diagnoses_icd, t.chartevents, t.d_items,
                                     t.labevents, t.d_labitems, defaults=None)
    units = label_encode_frame(t.admissions, t.patients, t.icustays).select("hadm_id", "first_careunit")
    flags = TO.note_flags(t.noteevents)
    frame = raw.join(units, "hadm_id", "left").join(TO.note_counts(t.noteevents), "hadm_id", "left").join(flags, "hadm_id", "left")
    return frame.fillna(0, flags.columns[1:])


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted admission feature build (codes, clinical scores, fills, note features) saved for reuse."""
    from clinrisk.functions.clinical import clinical_feature_columns
    from clinrisk.models.feature_build import build_pipeline
    from clinrisk.operators.text import FLAG_PREFIX
    from clinrisk.plans.transform_jobs import ENCODED
    frame = feature_build_input(Tables(spark, data_dir))
    flags = [c for c in frame.columns if c.startswith(FLAG_PREFIX)]
    numeric = ["age", "heart_rate", "temperature", "respiratory_rate", "systolic_bp", "spo2", "wbc", "lactate",
               "creatinine"]
    derived = list(clinical_feature_columns([c for c in frame.columns if c not in (*flags, "first_careunit", "note_counts")]))
    model = build_pipeline(numeric, ENCODED, derived, flags).fit(frame)
    model.write().overwrite().save(workspace(spark, data_dir, "models", "feature_build"))
    return model.transform(frame).select("hadm_id", "features")


EXTENDED_FEATURES = ("age", "los_days", "is_emergency", "is_urgent", "is_elective", "gender_encoded",
                     "admission_type_encoded", "ethnicity_encoded", "first_careunit_encoded")


def extended_label_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission-level path: extended labels, admission features and codes, split, fill and scale on
    training rows, oversample, four learners, best by test F1, global importance of the winner.

    Synthetic rows lie between neighbours in the measured features and keep the category codes of the row they grew from.
    """
    import time as _time
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import array_to_vector
    from clinrisk import config
    from clinrisk.operators import cohorts as C
    from clinrisk.operators import evaluation as E
    from clinrisk.operators import features as FE
    from clinrisk.operators import transforms as TR
    from clinrisk.operators.resample import smote as oversample
    from clinrisk.plans.transform_jobs import ENCODED, label_encode_frame
    started = _time.time()
    t = Tables(spark, data_dir)
    lab = C.label_admissions_extended(t.admissions, t.diagnoses_icd, t.patients).select("hadm_id", "has_sepsis")
    feats = FE.admission_features(t.admissions, t.patients).drop("subject_id")
    frame = label_encode_frame(t.admissions, t.patients, t.icustays)
    codes = TR.SortedCodes(ENCODED).fit(frame).transform(frame).select("hadm_id", *[f"{c}_encoded" for c in ENCODED])
    table = lab.join(feats, "hadm_id").join(codes, "hadm_id")
    table = table.withColumn("los_days", F.col("los_days").cast("double"))
    TR.ensure_checkpoint_dir(spark)
    split = TR.stratified_split(table.checkpoint(), "has_sepsis", "hadm_id", 0.25, config.SEED)  # read many times below
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    feats_list = list(EXTENDED_FEATURES)
    prep = Pipeline(stages=[TR.MedianImputer(feats_list), TR.PopulationScaler(feats_list),
                            VectorAssembler(inputCols=feats_list, outputCol="features")]).fit(train)
    from pyspark.ml.functions import vector_to_array
    rows = prep.transform(train).select("hadm_id", "has_sepsis", vector_to_array("features").alias("features"))
    n_codes = len(ENCODED)  # the last features
    n_measured = len(feats_list) - n_codes
    measured = rows.withColumn("features", F.slice("features", 1, n_measured))
    kept = rows.select("hadm_id", F.slice("features", n_measured + 1, n_codes).alias("codes"))
    grown = oversample(measured, "has_sepsis").join(kept, "hadm_id").withColumn("features", F.concat("features", "codes"))
    train_x = TR.class_weights(grown.select(array_to_vector("features").alias("features"),
                                            F.col("has_sepsis").cast("double").alias("label")), "label")
    sizes = train_x.agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")).first()
    train_x = train_x.repartition(TRN.training_partitions(spark, int(sizes["n"]))).cache()
    fitted_all = TRN.fit_learners(train_x, TRN.LEARNER_ORDER, float(sizes["w"]))
    results, bundles = {}, {}
    for name in TRN.LEARNER_ORDER:
        clf = fitted_all[name]
        b = BN.Bundle(f"extended_{name}", PipelineModel(stages=list(prep.stages) + [clf]), feats_list)
        b.train_means = TRN.vector_means(prep.transform(train), len(feats_list))
        scored = TRN.score_frame(b, test, ("hadm_id", "has_sepsis"))
        labelled = scored.select((F.col("has_sepsis") == 1).alias("label"), F.col("probability").alias("score"),
                                 (F.col("prediction") == 1).alias("predicted"), F.lit(name).alias("model"))
        results[name] = E.binary_metrics(labelled, ["model"]).first()
        bundles[name] = b
    train_x.unpersist()
    best = max(TRN.LEARNER_ORDER, key=lambda m: (results[m]["f1"] or 0.0, -TRN.LEARNER_ORDER.index(m)))
    winner = bundles[best]
    BN.save_bundle(spark, data_dir, winner)
    TRN._log_run(spark, data_dir, winner, results[best], grown.count(), test.count(), _time.time() - started,
                 "extended_label_logs")
    eff = X.explain(spark, data_dir, winner, test)
    return (eff.groupBy("feature").agg(F.avg(F.abs("effect")).alias("mean_abs_effect"))
            .select(F.lit(best).alias("model"), "feature", "mean_abs_effect"))


def kernel_shap(spark: SparkSession, data_dir: str, background: int = 100) -> DataFrame:
    """Kernel SHAP estimates of the selected model's probability against the first rows of the background sample."""
    from clinrisk.plans.transform_jobs import sample_rows
    b = TRN.selected_bundle(spark, data_dir)
    table = TRN.admission_table(spark, data_dir)
    bg_ids = sample_rows(spark, data_dir).orderBy("u", "hadm_id").limit(background).select("hadm_id")
    return X.kernel_effects(spark, data_dir, b, table, table.join(bg_ids, "hadm_id", "left_semi"))
