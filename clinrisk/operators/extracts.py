"""Typed extracts of the hospital tables (patients, admissions, stays, diagnoses, events)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions.clinical import nan_to_null, whole_years
from clinrisk.operators import measurements as M

VITAL_CATEGORIES = ("Respiratory", "Vital Signs", "Cardiovascular")


def patients_extract(patients: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Patients with birth year, gender code (M=1, F=0, else NULL) and whole-year age at ``as_of``."""
    g = F.col("gender")
    return patients.select(
        "subject_id", "gender",
        F.when(g == "M", 1).when(g == "F", 0).otherwise(F.lit(None)).cast("int").alias("gender_code"),
        F.year("dob").alias("birth_year"),
        whole_years(F.col("dob"), F.lit(as_of).cast("timestamp_ntz")).alias("age"))


ADMISSION_COLUMNS = ("subject_id", "hadm_id", "admittime", "dischtime", "admission_type",
                     "admission_location", "discharge_location", "insurance", "language",
                     "religion", "marital_status", "ethnicity", "diagnosis")


def admissions_extract(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions joined to their patient, with whole-year age at admission."""
    return (admissions.join(patients.select("subject_id", "dob"), "subject_id")
            .select(*ADMISSION_COLUMNS, whole_years("dob", "admittime").alias("age")))


def icu_stays_extract(icustays: DataFrame) -> DataFrame:
    """Finished ICU stays with length of stay in fractional hours."""
    return (icustays.filter(F.col("outtime").isNotNull())
            .select("subject_id", "hadm_id", "icustay_id", "first_careunit", "last_careunit",
                    "first_wardid", "last_wardid", "intime", "outtime",
                    (F.timestamp_diff("SECOND", "intime", "outtime") / 3600.0).alias("los_hours")))


def diagnoses_extract(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows that carry a code (blank codes kept as stored)."""
    return (diagnoses.filter(F.col("icd9_code").isNotNull())
            .select("row_id", "subject_id", "hadm_id", "seq_num", "icd9_code"))


def vitals_extract(chartevents: DataFrame, d_items: DataFrame,
                   categories: tuple[str, ...] = VITAL_CATEGORIES) -> DataFrame:
    """Positive readings of respiratory, vital-sign and cardiovascular items, with label and unit."""
    items = d_items.filter(F.col("category").isin(list(categories))).select("itemid", "label")
    rows = (chartevents.withColumn("valuenum", nan_to_null("valuenum")).filter(F.col("valuenum") > 0)
            .select("row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "valuenum", "valueuom"))
    return (M.one_per_row_id(rows.join(items, "itemid"))
            .select("row_id", "subject_id", "hadm_id", "icustay_id", "itemid", "label", "charttime",
                    "valuenum", "valueuom"))


def labs_extract(labevents: DataFrame, d_labitems: DataFrame) -> DataFrame:
    """Positive lab results whose item is in the lab dictionary, with label, unit and flag."""
    items = d_labitems.select("itemid", "label")
    rows = labevents.withColumn("valuenum", nan_to_null("valuenum")).filter(F.col("valuenum") > 0)
    return (rows.join(items, "itemid")
            .select("row_id", "subject_id", "hadm_id", "itemid", "label", "charttime", "valuenum",
                    "valueuom", "flag"))


def valid_measurements(chartevents: DataFrame) -> DataFrame:
    """Chart rows usable for aggregation: value present (NaN missing), error not 1, one per row_id."""
    rows = M.valid_values(chartevents).select("row_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum")
    return M.one_per_row_id(rows)


def cohort_events(chartevents: DataFrame, labevents: DataFrame, members: DataFrame) -> DataFrame:
    """Chart and lab rows of cohort members (semi-join), one per row_id and source."""
    cols = ["row_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum"]
    ids = members.select("subject_id")
    chart = M.one_per_row_id(chartevents.select(*cols)).join(ids, "subject_id", "left_semi")
    lab = labevents.select(*cols).join(ids, "subject_id", "left_semi")
    both = (chart.select(F.lit("chart").alias("source"), *cols)
            .unionByName(lab.select(F.lit("lab").alias("source"), *cols)))
    return both.withColumn("valuenum", nan_to_null("valuenum"))
