"""The sepsis model bundle: feature order, fitted transforms and classifier in one saved pipeline.

A bundle is a ``PipelineModel`` (sorted category codes -> median fill ->
vector assembly -> classifier) plus a small JSON metadata table (model name,
feature order, training means of the model input, threshold). Both live in
the shared output folder and are written and read with Spark, so any executor
or a later job can load them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.operators.transforms import MedianImputer, SortedCodes
from clinrisk.session import workspace
from clinrisk.sources.sinks import path_exists

# Model features of the admission training table, in bundle order.
FEATURES = ("gender", "age", "ethnicity", "admission_type", "heart_rate", "temperature", "respiratory_rate",
            "systolic_bp", "spo2", "wbc", "lactate", "creatinine", "qsofa_score", "sirs_score", "meets_sirs")
CATEGORICAL = ("gender", "ethnicity", "admission_type")
ID_COLUMNS = ("subject_id", "hadm_id")
LABEL = "sepsis_label"
ENCODED_SUFFIX = "_encoded"


def input_column(feature: str, categorical=CATEGORICAL) -> str:
    return feature + ENCODED_SUFFIX if feature in categorical else feature


def prep_pipeline(features=FEATURES, categorical=CATEGORICAL) -> Pipeline:
    """Category codes and median fill fitted on training rows, then the feature vector."""
    numeric = [f for f in features if f not in categorical]
    stages = []
    if categorical:
        stages.append(SortedCodes([c for c in features if c in categorical]))
    if numeric:
        stages.append(MedianImputer(numeric))
    stages.append(VectorAssembler(inputCols=[input_column(f, categorical) for f in features],
                                  outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)


@dataclass
class Bundle:
    name: str
    model: PipelineModel
    features: list[str]
    train_means: list[float] = field(default_factory=list)
    threshold: float = 0.5
    meta: dict = field(default_factory=dict)

    @property
    def classifier(self):
        return self.model.stages[-1]

    @property
    def kind(self) -> str:
        cls = type(self.classifier).__name__
        if "RandomForest" in cls:
            return "forest"
        if "GBT" in cls:
            return "boosted"
        if "LogisticRegression" in cls:
            return "linear"
        return "other"


# Loaded bundles and selections by folder, so a process that runs several jobs loads a model once.
# Writing a bundle or a selection drops its entry.
_LOADED: dict[str, "Bundle"] = {}
_SELECTED: dict[str, str] = {}


def model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace(spark, data_dir, "models", name)


def _key(spark: SparkSession, path: str) -> str:
    return f"{spark.sparkContext.applicationId}|{path}"


def save_bundle(spark: SparkSession, data_dir: str, b: Bundle) -> None:
    path = model_dir(spark, data_dir, b.name)
    _LOADED.pop(_key(spark, path), None)
    b.model.write().overwrite().save(path + "/pipeline")
    meta = {"name": b.name, "features": b.features, "train_means": b.train_means, "threshold": b.threshold,
            "kind": b.kind, **b.meta}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(path + "/meta")
    _LOADED[_key(spark, path)] = Bundle(b.name, b.model, list(b.features), list(b.train_means), b.threshold,
                                        dict(b.meta))


def bundle_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return path_exists(spark, model_dir(spark, data_dir, name) + "/meta")


def load_bundle(spark: SparkSession, data_dir: str, name: str) -> Bundle:
    path = model_dir(spark, data_dir, name)
    key = _key(spark, path)
    if key not in _LOADED:
        meta = json.loads(spark.read.json(path + "/meta").first()["meta"])
        model = PipelineModel.load(path + "/pipeline")
        extra = {k: v for k, v in meta.items() if k not in ("name", "features", "train_means", "threshold", "kind")}
        _LOADED[key] = Bundle(meta["name"], model, list(meta["features"]), list(meta.get("train_means") or []),
                              float(meta.get("threshold", 0.5)), extra)
    b = _LOADED[key]
    return Bundle(b.name, b.model, list(b.features), list(b.train_means), b.threshold, dict(b.meta))


def selected_path(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "models", "selected")


def write_selected(spark: SparkSession, data_dir: str, name: str) -> None:
    path = selected_path(spark, data_dir)
    _SELECTED.pop(_key(spark, path), None)
    spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("overwrite").json(path)
    _SELECTED[_key(spark, path)] = name


def read_selected(spark: SparkSession, data_dir: str) -> str | None:
    path = selected_path(spark, data_dir)
    key = _key(spark, path)
    if key not in _SELECTED:
        if not path_exists(spark, path):
            return None
        row = spark.read.json(path).first()
        if not row:
            return None
        _SELECTED[key] = row["name"]
    return _SELECTED[key]


def probability_of_positive(df: DataFrame, col: str = "probability") -> "F.Column":
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))[1]
