"""Jobs over logged predictions: request checks, features, dashboards and evaluation.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs with an
output file (quarantine, CSV export, JSON report) write it under the shared
output folder for ``data_dir`` before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.operators import evaluation as E
from clinrisk.operators import predictions as P
from clinrisk.operators.transforms import MedianImputer
from clinrisk.session import workspace
from clinrisk.sources import sinks
from clinrisk.sources.tables import Tables

GROUP = ["model_version"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.labelled_predictions(Tables(spark, data_dir).predictions)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request checked for required fields and ranges; rejected ones go to a quarantine."""
    out = P.validate_records(Tables(spark, data_dir).predictions)
    out = sinks.written(out, workspace(spark, data_dir, "tables", "checked_requests_basic"))
    sinks.write_table(out.filter(~F.col("valid")), workspace(spark, data_dir, "quarantine", "requests_basic"))
    return out


def validate_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stricter request check (adds respiratory rate, WBC and lactate ranges); rejected rows quarantined."""
    out = P.validate_records(Tables(spark, data_dir).predictions, strict=True)
    out = sinks.written(out, workspace(spark, data_dir, "tables", "checked_requests_strict"))
    sinks.write_table(out.filter(~F.col("valid")), workspace(spark, data_dir, "quarantine", "requests_strict"))
    return out


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.request_features(Tables(spark, data_dir).predictions)


def clinical_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clinical_scores(Tables(spark, data_dir).predictions)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.risk_bands(Tables(spark, data_dir).predictions)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.patient_summary(Tables(spark, data_dir).predictions)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request measures as numbers, missing ones filled with the column's median over all requests."""
    values = P.coerce_numeric(Tables(spark, data_dir).predictions)
    return MedianImputer([c for c in values.columns if c != "id"]).fit(values).transform(values)


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dashboard_stats(Tables(spark, data_dir).predictions)


def patient_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.patient_dashboard(t.patients, t.predictions, t.chartevents)


def patient_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.patient_detail(t.patients, t.chartevents, t.labevents, t.predictions)


def recent_patients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.recent_patients(t.patients, t.predictions, k)


def prediction_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return P.prediction_history(Tables(spark, data_dir).predictions, n)


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All predictions written as a CSV folder with a header; returns the exported rows."""
    rows = P.export_rows(Tables(spark, data_dir).predictions)
    rows = sinks.written(rows, workspace(spark, data_dir, "tables", "exported_predictions"))
    sinks.write_csv(rows, workspace(spark, data_dir, "exports", "predictions_csv"))
    return rows


def patient_search(spark: SparkSession, data_dir: str, term: str = "12") -> DataFrame:
    t = Tables(spark, data_dir)
    return P.patient_search(t.patients, t.predictions, term)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.binary_metrics(_labelled(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(_labelled(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(_labelled(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(_labelled(spark, data_dir), GROUP)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_curve(_labelled(spark, data_dir), GROUP)


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.calibration(_labelled(spark, data_dir), GROUP)


def target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.target_check(binary_metrics(spark, data_dir), GROUP)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full evaluation per model version, also written as JSON."""
    rep = E.evaluation_report(_labelled(spark, data_dir), GROUP)
    rep = sinks.written(rep, workspace(spark, data_dir, "tables", "evaluation_report"))
    sinks.write_json(rep, workspace(spark, data_dir, "reports", "evaluation_report_json"))
    return rep
