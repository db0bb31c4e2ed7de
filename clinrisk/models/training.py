"""Training, selection and scoring of the sepsis classifiers.

The training table is split once (stratified by label, key-hashed, so the
split is reproducible and independent of partitioning), transforms are fitted
on the training rows only, the prepared training rows are persisted once and
shared by the four learners, and every metric is computed by Spark from the
test predictions. Only metrics and model parameters reach the driver.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections import OrderedDict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from clinrisk import config
from clinrisk.functions.clinical import risk_level
from clinrisk.models import bundle as BN
from clinrisk.operators import cohorts as C
from clinrisk.operators import evaluation as E
from clinrisk.operators import transforms as TR
from clinrisk.session import workspace
from clinrisk.sources import sinks
from clinrisk.sources.tables import Tables

LEARNER_ORDER = ("random_forest", "subsampled_boosting", "gradient_boosting", "logistic_regression")

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
    T.StructField("selected", T.BooleanType())])


def make_learner(name: str, total_weight: float, seed: int = config.SEED, settings: Mapping[str, object] | None = None):
    """The four learners; class balance enters through the row weights. ``settings`` replace or add to a learner's own."""
    return _default_learner(name, total_weight, seed).setParams(**(settings or {}))


def _default_learner(name: str, total_weight: float, seed: int):
    common = dict(featuresCol="features", labelCol="label", weightCol="weight")
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, maxDepth=8, seed=seed, **common)
    if name == "subsampled_boosting":
        return GBTClassifier(maxIter=100, maxDepth=6, stepSize=0.1, subsamplingRate=0.8,
                             featureSubsetStrategy="0.8", seed=seed, **common)
    if name == "gradient_boosting":
        return GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, seed=seed, **common)
    if name == "logistic_regression":
        # L2 with C = 1 on the summed weights: regParam = 1 / (C * sum of weights).
        return LogisticRegression(maxIter=1000, regParam=1.0 / max(total_weight, 1.0), elasticNetParam=0.0,
                                  standardization=False, family="binomial", tol=1e-9, **common)
    raise ValueError(name)


def training_partitions(spark: SparkSession, rows: int, rows_per_partition: int = 50_000) -> int:
    """Partitions for a persisted training set, by row count alone, so that a model doesn't depend on the cluster.

    Boosting goes over the rows some hundred times, and each pass starts tasks for every partition. So small sets have few
    partitions, and from 16 on, partitions first grow to five times ``rows_per_partition`` before there are more of them.
    """
    return max(1, min(-(-rows // rows_per_partition), 16), -(-rows // (5 * rows_per_partition)))


def fit_learners(train_x: DataFrame, names=LEARNER_ORDER, total_weight: float = 1.0,
                 settings: Mapping[str, Mapping[str, object]] | None = None) -> dict:
    """Fit the learners concurrently on one persisted training set; ``settings`` are by learner name.

    Boosting is a chain of small jobs per round; fitting the learners from a
    thread pool (as Spark ML's own parallel model selection does) keeps the
    cluster busy while each learner waits on its own chain.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        learners = {n: make_learner(n, total_weight, settings=(settings or {}).get(n)) for n in names}
        futures = {n: pool.submit(learner.fit, train_x) for n, learner in learners.items()}
        return {n: f.result() for n, f in futures.items()}


def save_bundles(spark: SparkSession, data_dir: str, bundles: list) -> None:
    """Save several bundles at once (each save is a handful of small write jobs)."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(bundles))) as pool:
        for f in [pool.submit(BN.save_bundle, spark, data_dir, b) for b in bundles]:
            f.result()


def admission_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.admission_training_table(t.patients, t.admissions, t.diagnoses_icd, t.chartevents, t.d_items,
                                      t.labevents, t.d_labitems)


def built_admission_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admission table, built from the raw events now and only once, for steps that read it several times."""
    TR.ensure_checkpoint_dir(spark)
    return admission_table(spark, data_dir).checkpoint()


def split_table(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> DataFrame:
    """The admission training table (``table``, if it is built already) with a reproducible stratified 'train' / 'test' split column."""
    table = built_admission_table(spark, data_dir) if table is None else table
    return TR.stratified_split(table, BN.LABEL, "hadm_id", 0.25, config.SEED)


def positive_probability(df: DataFrame) -> DataFrame:
    return df.withColumn("probability", vector_to_array(F.col("probability"))[1])


def score_frame(b: BN.Bundle, rows: DataFrame, keep=("hadm_id", "subject_id")) -> DataFrame:
    """(keep..., probability, prediction) with prediction = probability >= the bundle threshold.

    Rows that are prepared already, with a ``features`` vector, only pass through the classifier.
    """
    keep = [c for c in keep if c in rows.columns]
    model = b.classifier if "features" in rows.columns else b.model
    out = positive_probability(model.transform(rows).select(*keep, "probability"))
    return out.withColumn("prediction", (F.col("probability") >= F.lit(b.threshold)).cast("int"))


def vector_means(df: DataFrame, n: int) -> list[float]:
    arr = vector_to_array(F.col("features"))
    row = df.agg(*[F.avg(arr[i]).alias(f"m{i}") for i in range(n)]).first()
    return [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(n)]


@dataclass
class Prepared:
    """Training rows ready for a learner (hadm_id, features, label, weight), test rows ready for scoring, and what was fitted.

    Both are persisted, as every learner goes over them.
    """

    prep: PipelineModel
    rows: DataFrame
    test: DataFrame
    n_train: int
    total_weight: float
    means: list[float]

    def release(self) -> None:
        self.rows.unpersist()
        self.test.unpersist()


def prepare(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> Prepared:
    """The split and prepared admission table. Rows have a fixed order, so the same data and seed give the same models."""
    split = split_table(spark, data_dir, table)
    train = TR.class_weights(split.filter(F.col("split") == "train"), BN.LABEL)
    test = split.filter(F.col("split") == "test")
    prep = BN.prep_pipeline().fit(train)
    sizes = train.agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")).first()
    train_x = (prep.transform(train).withColumn("label", F.col(BN.LABEL).cast("double"))
               .select("hadm_id", "features", "label", "weight")
               .repartition(training_partitions(spark, int(sizes["n"])), "hadm_id").sortWithinPartitions("hadm_id")
               .persist(StorageLevel.MEMORY_AND_DISK))
    test_x = prep.transform(test).select("hadm_id", BN.LABEL, "features").persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(prep, train_x, test_x, int(sizes["n"]), float(sizes["w"]), vector_means(train_x, len(BN.FEATURES)))


def bundle_name(learner: str, settings: Mapping[str, Mapping[str, object]] | None = None) -> str:
    """Name under which a learner's model is saved: its own, with a digest of the run's settings if there are any."""
    return f"{learner}_{hashlib.sha1(json.dumps(settings, sort_keys=True, default=str).encode()).hexdigest()[:8]}" if settings else learner


def train_and_select(spark: SparkSession, data_dir: str, metric: str = "f1",
                     settings: Mapping[str, Mapping[str, object]] | None = None, select: bool = True,
                     table: DataFrame | None = None) -> DataFrame:
    """Fit the four learners on the training split, evaluate on the test split, save every model,
    keep the best by test ``metric`` (earliest learner on ties), log the run and write reports.

    ``settings`` gives learner parameters by learner name, such as {"random_forest": {"numTrees": 300}}. Models with own
    settings are saved under names of their own and don't replace the usual ones. Without ``select``, the model that scores
    admissions, its log and its reports stay as they are. ``table`` is the admission table, if it is built already."""
    started = time.time()
    ready = prepare(spark, data_dir, table)
    test, n_test = ready.test, ready.test.count()
    fitted_all = fit_learners(ready.rows, LEARNER_ORDER, ready.total_weight, settings)
    bundles: OrderedDict[str, BN.Bundle] = OrderedDict(
        (name, BN.Bundle(bundle_name(name, settings), PipelineModel(stages=list(ready.prep.stages) + [fitted_all[name]]), list(BN.FEATURES),
                         ready.means)) for name in LEARNER_ORDER)
    save_bundles(spark, data_dir, list(bundles.values()))
    preds = [score_frame(b, test, ("hadm_id", BN.LABEL)).withColumn("model", F.lit(name))
             for name, b in bundles.items()]
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    labelled = allp.select("model", (F.col(BN.LABEL) == 1).alias("label"), F.col("probability").alias("score"),
                           (F.col("prediction") == 1).alias("predicted")).persist(StorageLevel.MEMORY_AND_DISK)
    rows = {r["model"]: r for r in E.binary_metrics(labelled, ["model"]).collect()}
    best = max(LEARNER_ORDER, key=lambda m: (rows[m][metric] or 0.0, -LEARNER_ORDER.index(m)))
    metrics = [(m, rows[m]["accuracy"], rows[m]["precision"], rows[m]["recall"], rows[m]["f1"],
                rows[m]["roc_auc"], m == best) for m in LEARNER_ORDER]
    out = spark.createDataFrame(metrics, METRICS_SCHEMA)
    duration = time.time() - started
    _log_run(spark, data_dir, bundles[best], rows[best], ready.n_train, n_test, duration, "model_logs" if select else "unselected_model_logs")
    if select:
        BN.write_selected(spark, data_dir, bundles[best].name)
        sinks.write_csv(feature_importance(spark, bundles[best]),
                        workspace(spark, data_dir, "reports", "feature_importance_csv"))
        report = E.evaluation_report(labelled.filter(F.col("model") == best), ["model"])
        sinks.write_json(report, workspace(spark, data_dir, "reports", "training_evaluation_json"))
    labelled.unpersist()
    ready.release()
    return out


def _log_run(spark: SparkSession, data_dir: str, b: BN.Bundle, m, n_train: int, n_test: int,
             duration: float, table: str = "model_logs") -> None:
    params = {p.name: str(v) for p, v in b.classifier.extractParamMap().items()}
    row = [(int(time.time() * 1e6), b.name, n_train, n_test, int(round(duration)), json.dumps(params, sort_keys=True),
            float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]),
            None if m["roc_auc"] is None else float(m["roc_auc"]))]
    schema = ("id long, model_version string, training_data_size int, test_data_size int, "
              "training_duration_seconds int, hyperparameters string, accuracy double, precision double, "
              "recall double, f1_score double, roc_auc double")
    log = spark.createDataFrame(row, schema).withColumn("log_timestamp", F.localtimestamp())
    log.write.mode("append").parquet(run_log_path(spark, data_dir, table))


def run_log_path(spark: SparkSession, data_dir: str, table: str = "model_logs") -> str:
    return workspace(spark, data_dir, "tables", table)


def latest_run(spark: SparkSession, data_dir: str) -> int:
    """Id of the last logged training run."""
    ensure_trained(spark, data_dir)
    return spark.read.parquet(run_log_path(spark, data_dir)).agg(F.max("id")).first()[0]


def ensure_trained(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> str:
    """Name of the selected model, training all four first (on ``table``, if given) if no selection is saved."""
    name = BN.read_selected(spark, data_dir)
    if name is None:
        train_and_select(spark, data_dir, table=table)
        name = BN.read_selected(spark, data_dir)
    return name


def selected_bundle(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> BN.Bundle:
    return BN.load_bundle(spark, data_dir, ensure_trained(spark, data_dir, table))


def named_bundle(spark: SparkSession, data_dir: str, learner: str, settings: Mapping[str, Mapping[str, object]] | None = None) -> BN.Bundle:
    """The bundle of a learner from a run with its usual or the given settings, trained first if there is none."""
    name = bundle_name(learner, settings)
    if not BN.bundle_exists(spark, data_dir, name):
        train_and_select(spark, data_dir, settings=settings, select=BN.read_selected(spark, data_dir) is None)
    return BN.load_bundle(spark, data_dir, name)


def feature_importance(spark: SparkSession, b: BN.Bundle) -> DataFrame:
    """Impurity importance (trees, sums to 1), absolute coefficient (linear), else 0; sorted."""
    clf = b.classifier
    if hasattr(clf, "featureImportances"):
        vals = clf.featureImportances.toArray().tolist()
    elif hasattr(clf, "coefficients"):
        vals = [abs(x) for x in clf.coefficients.toArray().tolist()]
    else:
        vals = [0.0] * len(b.features)
    rows = list(zip(b.features, [float(v) for v in vals]))
    return (spark.createDataFrame(rows, "feature string, importance double")
            .orderBy(F.desc("importance"), "feature"))


def score_admissions(spark: SparkSession, data_dir: str, threshold: float | None = None, table: DataFrame | None = None) -> DataFrame:
    """Every admission (of ``table``, if it is built already) scored with the selected bundle: probability, prediction and risk level."""
    b = selected_bundle(spark, data_dir, table)
    if threshold is not None:
        b.threshold = threshold
    scored = score_frame(b, admission_table(spark, data_dir) if table is None else table)
    return scored.select("hadm_id", "subject_id", "probability", "prediction",
                         risk_level("probability").alias("risk_level"), F.lit(b.name).alias("model"))
