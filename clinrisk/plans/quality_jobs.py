"""Data-quality jobs: constraint violations, approximate quantiles, daily patient counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinrisk.operators import quality as Q
from clinrisk.sources.tables import Tables


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, uniqueness, not-null and reference violations across the hospital and application tables."""
    t = Tables(spark, data_dir)
    patients, admissions = (t.patients, "subject_id"), (t.admissions, "hadm_id")
    return Q.union_all([
        Q.violations(t.patients, "patients", ["subject_id"]),
        Q.violations(t.admissions, "admissions", ["hadm_id"], ["admittime"], {"subject_id": patients}),
        Q.violations(t.icustays, "icustays", ["icustay_id"], references={"hadm_id": admissions}),
        Q.violations(t.diagnoses_icd, "diagnoses_icd", references={"hadm_id": admissions}),
        Q.violations(t.noteevents, "noteevents", ["row_id"], references={"hadm_id": admissions}),
        Q.violations(t.chartevents, "chartevents", ["row_id"], ["charttime"], {"hadm_id": admissions, "itemid": (t.d_items, "itemid")}),
        Q.violations(t.labevents, "labevents", ["row_id"], references={"hadm_id": admissions, "itemid": (t.d_labitems, "itemid")}),
        Q.violations(t.predictions, "predictions", ["id"], ["risk_probability"], {"patient_id": patients}),
        Q.violations(t.alert_log, "alert_log", ["log_id"]),
    ])


def approx_vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of every chart item's valid values."""
    valid = Q.valid_chart_values(Tables(spark, data_dir).chartevents)
    return Q.approx_quantiles(valid, "itemid", "valuenum")


def approx_daily_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_patients(Tables(spark, data_dir).chartevents)
