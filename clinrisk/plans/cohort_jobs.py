"""Cohort, extract and measurement jobs over a folder of hospital tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; nothing is
collected. The SQL beside this module (``sql/<job>.sql``) states the same
result for DuckDB and is used as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.operators import cohorts as C
from clinrisk.operators import extracts as X
from clinrisk.sources.tables import Tables


def admission_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission: demographics, label-matched vital/lab means with defaults, qSOFA, SIRS, sepsis label."""
    t = Tables(spark, data_dir)
    return C.admission_training_table(t.patients, t.admissions, t.diagnoses_icd, t.chartevents,
                                      t.d_items, t.labevents, t.d_labitems)


def case_control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: sepsis cases with mortality and all other admitted patients, with item-id means."""
    t = Tables(spark, data_dir)
    return C.case_control_table(t.patients, t.admissions, t.diagnoses_icd, t.chartevents, t.labevents)


def patients_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.patients_extract(Tables(spark, data_dir).patients)


def admissions_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return X.admissions_extract(t.admissions, t.patients)


def icu_stays_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.icu_stays_extract(Tables(spark, data_dir).icustays)


def diagnoses_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.diagnoses_extract(Tables(spark, data_dir).diagnoses_icd)


def vitals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return X.vitals_extract(t.chartevents, t.d_items)


def labs_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return X.labs_extract(t.labevents, t.d_labitems)


def valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.valid_measurements(Tables(spark, data_dir).chartevents)


def label_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.label_admissions(t.admissions, t.diagnoses_icd)


def label_admissions_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.label_admissions_extended(t.admissions, t.diagnoses_icd, t.patients)


def case_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.case_cohort(t.patients, t.admissions, t.diagnoses_icd)


def control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.control_cohort(t.patients, t.admissions, t.diagnoses_icd)


def cohort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    members = C.cohort(t.patients, t.admissions, t.diagnoses_icd)
    return X.cohort_events(t.chartevents, t.labevents, members)


def merge_patient_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.merge_patient_means(t.patients, t.chartevents, t.labevents)


def patient_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.patient_snapshot(t.patients, t.admissions, t.diagnoses_icd)


def vitals_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.vitals_by_label(t.chartevents, t.d_items)


def labs_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.labs_by_label(t.labevents, t.d_labitems)


def vitals_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.vitals_by_item(Tables(spark, data_dir).chartevents)


def labs_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.labs_by_item(Tables(spark, data_dir).labevents)


def admission_sample(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.admission_sample(t.patients, t.admissions, n)


SOURCE_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd", "chartevents", "labevents", "d_items")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row count of each hospital source table (a smoke check)."""
    t = Tables(spark, data_dir)
    parts = [getattr(t, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, negatives and positive rate of the admission sepsis label."""
    t = Tables(spark, data_dir)
    lab = C.label_admissions(t.admissions, t.diagnoses_icd)
    return lab.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("sepsis_label") == 1).alias("positives"),
                   F.count_if(F.col("sepsis_label") == 0).alias("negatives"),
                   F.try_divide(F.count_if(F.col("sepsis_label") == 1), F.count(F.lit(1))).cast("double")
                   .alias("positive_rate"))


def latest_vitals_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid chart reading per (patient, item): greatest charttime, then row_id."""
    from clinrisk.operators.common import latest_per_key
    from clinrisk.operators.measurements import valid_values
    rows = valid_values(Tables(spark, data_dir).chartevents)
    return latest_per_key(rows, ["subject_id", "itemid"], ["charttime", "row_id"],
                          ["row_id", "charttime", "valuenum"])
