"""Jobs that follow patients and models over time, and free SQL over the tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions.requests import validation_errors
from clinrisk.models.serving import score_requests
from clinrisk.models.training import selected_bundle
from clinrisk.operators import monitoring as MO
from clinrisk.operators import predictions as P
from clinrisk.session import workspace
from clinrisk.sources.sinks import path_exists, write_table, written
from clinrisk.sources.tables import SCHEMAS, Tables, table_path

ADMISSIONS_BY_DIAGNOSIS = """
SELECT hadm_id, subject_id, admittime, diagnosis FROM admissions
WHERE diagnosis = :diagnosis AND admittime >= CAST(:since AS TIMESTAMP_NTZ)
"""
SEPSIS_SINCE_2132 = {"diagnosis": "SEPSIS", "since": "2132-01-01 00:00:00"}


def hourly_sepsis_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return MO.hourly_sepsis_scores(t.chartevents, t.labevents)


def feedback_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return MO.feedback_training_table(t.predictions, t.patients, t.chartevents, t.labevents)


def scored_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MO.scored_prediction_drift(Tables(spark, data_dir).predictions)


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged requests scored again with the saved model, compared per model version with the scores of the time.

    The new scores and the rejected requests with their errors are saved as tables of their own.
    """
    predictions = Tables(spark, data_dir).predictions
    checked = P.parsed_requests(predictions).withColumn("errors", validation_errors(F.col("req"), F.col("req_num")))
    write_table(checked.filter(F.size("errors") > 0).select("id", "patient_id", "errors"),
                workspace(spark, data_dir, "quarantine", "replayed_requests"))
    scored = score_requests(selected_bundle(spark, data_dir), checked.filter(F.size("errors") == 0).drop("errors"))
    scored = written(scored.select("id", "probability"), workspace(spark, data_dir, "tables", "replayed_requests"))
    return MO.compare_scores(predictions, scored)


def run_sql(spark: SparkSession, data_dir: str, sql: str = ADMISSIONS_BY_DIAGNOSIS,
            parameters: Mapping[str, object] = SEPSIS_SINCE_2132) -> DataFrame:
    """The rows of ``sql`` over all tables in ``data_dir``, by name; ``:name`` stands for a parameter's value, never for SQL.

    The tables become temporary views of the session.
    """
    tables = Tables(spark, data_dir)
    for name in SCHEMAS:
        if path_exists(spark, table_path(data_dir, name)):
            getattr(tables, name).createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters))
