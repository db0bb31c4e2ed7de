"""Cohorts, labels and the per-admission and per-patient feature tables.

All joins are equi-joins on ``subject_id`` / ``hadm_id``. Per-key aggregates
are computed before they are joined (aggregate first, then join) so that the
vitals x labs product never fans out, and every per-key "latest" pick is a
``max(struct(...))`` aggregate, which Spark combines map-side and which is
therefore safe when one patient holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions.clinical import flag, is_code_in, nan_to_null, qsofa_score, sirs_score, whole_years
from clinrisk.operators import measurements as M


def coded_admissions(diagnoses: DataFrame, codes: Iterable[str] = config.SEPSIS_CODES) -> DataFrame:
    """Distinct (subject_id, hadm_id) pairs with a diagnosis code in ``codes``."""
    return (diagnoses.filter(is_code_in("icd9_code", codes))
            .select("subject_id", "hadm_id").distinct())


def label_admissions(admissions: DataFrame, diagnoses: DataFrame,
                     codes: Iterable[str] = config.SEPSIS_CODES,
                     label: str = "sepsis_label") -> DataFrame:
    """Every admission with ``label`` 1 if it carries one of ``codes``, else 0."""
    coded = coded_admissions(diagnoses, codes).withColumn("_hit", F.lit(1))
    return (admissions.select("subject_id", "hadm_id")
            .join(coded, ["subject_id", "hadm_id"], "left")
            .select("subject_id", "hadm_id", F.coalesce("_hit", F.lit(0)).alias(label)))


def label_admissions_extended(admissions: DataFrame, diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Admissions labelled with the extended septicemia codes, with gender and birth date."""
    lab = label_admissions(admissions, diagnoses, config.SEPSIS_CODES_EXTENDED, "has_sepsis")
    return (lab.join(patients.select("subject_id", "gender", "dob"), "subject_id", "left")
            .select("subject_id", "hadm_id", "gender", "dob", "has_sepsis"))


def case_cohort(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                codes: Iterable[str] = config.SEPSIS_CODES) -> DataFrame:
    """One row per patient with a sepsis-coded admission, with in-hospital mortality.

    mortality is 1 if the patient's death time falls on or before the discharge
    of any sepsis admission, which equals dod <= the latest such discharge.
    """
    sepsis_adm = (admissions.select("subject_id", "hadm_id", "dischtime")
                  .join(coded_admissions(diagnoses, codes), ["subject_id", "hadm_id"], "left_semi"))
    last_disch = sepsis_adm.groupBy("subject_id").agg(F.max("dischtime").alias("_last_disch"))
    return (last_disch.join(patients.select("subject_id", "gender", "dob", "dod"), "subject_id")
            .select("subject_id", "gender", "dob",
                    flag(F.col("dod").isNotNull() & (F.col("dod") <= F.col("_last_disch"))).alias("mortality"),
                    F.lit(1).alias("has_sepsis")))


def control_cohort(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                   codes: Iterable[str] = config.SEPSIS_CODES) -> DataFrame:
    """Every admitted patient who is not a sepsis case."""
    admitted = admissions.select("subject_id").distinct()
    cases = (admissions.select("subject_id", "hadm_id")
             .join(coded_admissions(diagnoses, codes), ["subject_id", "hadm_id"], "left_semi")
             .select("subject_id"))
    return (admitted.join(cases, "subject_id", "left_anti")
            .join(patients.select("subject_id", "gender", "dob"), "subject_id")
            .select("subject_id", "gender", "dob", F.lit(0).alias("mortality"), F.lit(0).alias("has_sepsis")))


def cohort(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Cases followed by controls (disjoint; together every admitted patient)."""
    return case_cohort(patients, admissions, diagnoses).unionByName(control_cohort(patients, admissions, diagnoses))


# --- per-key means ----------------------------------------------------------

def vitals_by_item(chartevents: DataFrame, item_sets: Mapping[str, Iterable[int]] = config.VITAL_ITEMS,
                   key: str = "subject_id") -> DataFrame:
    """Per ``key``, mean of each vital over its item ids (valid, non-error, one per row_id)."""
    rows = M.chart_vitals_for_means(chartevents, M.all_ids(item_sets))
    return rows.groupBy(key).agg(*M.mean_by_item_set(item_sets))


def labs_by_item(labevents: DataFrame, item_sets: Mapping[str, Iterable[int]] = config.LAB_ITEMS,
                 key: str = "subject_id") -> DataFrame:
    """Per ``key``, mean of each lab over its item ids; no error filter, every row_id counts."""
    rows = (labevents.filter(F.col("itemid").isin(M.all_ids(item_sets)))
            .withColumn("valuenum", nan_to_null("valuenum"))
            .filter(F.col("valuenum").isNotNull()))
    return rows.groupBy(key).agg(*M.mean_by_item_set(item_sets))


def vitals_by_label(chartevents: DataFrame, d_items: DataFrame,
                    patterns: Mapping[str, Iterable[str]] = config.VITAL_LABEL_PATTERNS) -> DataFrame:
    """Per admission, mean of positive readings of items whose label names each measure."""
    item_sets = M.items_matching_labels(d_items, patterns)
    rows = M.chart_vitals_for_means(chartevents, M.all_ids(item_sets), error_filter=False,
                                    positive_only=True, require_hadm=True)
    return rows.groupBy("hadm_id").agg(*M.mean_by_item_set(item_sets))


def labs_by_label(labevents: DataFrame, d_labitems: DataFrame,
                  patterns: Mapping[str, Iterable[str]] = config.LAB_LABEL_PATTERNS) -> DataFrame:
    """Per admission, mean of positive lab values of items whose label names each measure."""
    item_sets = M.items_matching_labels(d_labitems, patterns)
    rows = (labevents.filter(F.col("itemid").isin(M.all_ids(item_sets)) & F.col("hadm_id").isNotNull())
            .withColumn("valuenum", nan_to_null("valuenum"))
            .filter(F.col("valuenum") > 0))
    return rows.groupBy("hadm_id").agg(*M.mean_by_item_set(item_sets))


MEAN_COLUMNS = ("heart_rate", "temperature", "respiratory_rate", "systolic_bp", "diastolic_bp",
                "spo2", "wbc", "lactate", "creatinine", "platelets")


def merge_patient_means(patients: DataFrame, chartevents: DataFrame, labevents: DataFrame) -> DataFrame:
    """Per patient, means of six vitals and four labs, left-joined to the patient list."""
    labs = {k: config.LAB_ITEMS[k] for k in ("wbc", "lactate", "creatinine", "platelets")}
    return (patients.select("subject_id")
            .join(vitals_by_item(chartevents), "subject_id", "left")
            .join(labs_by_item(labevents, labs), "subject_id", "left")
            .select("subject_id", *MEAN_COLUMNS))


def case_control_table(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                       chartevents: DataFrame, labevents: DataFrame,
                       as_of: str = config.DEFAULT_AS_OF,
                       defaults: Mapping[str, float] = config.CASE_CONTROL_DEFAULTS) -> DataFrame:
    """Patient-level case-control table with per-patient vital and lab means."""
    people = cohort(patients, admissions, diagnoses)
    wide = (people.join(vitals_by_item(chartevents), "subject_id", "left")
            .join(labs_by_item(labevents), "subject_id", "left"))
    return wide.select(
        "subject_id", "gender",
        whole_years(F.col("dob"), F.lit(as_of).cast("timestamp_ntz")).alias("age"),
        "has_sepsis", "mortality",
        *[F.coalesce(F.col(c), F.lit(float(v))).alias(c) for c, v in defaults.items()])


def admission_means(admissions: DataFrame, chartevents: DataFrame, d_items: DataFrame,
                    labevents: DataFrame, d_labitems: DataFrame) -> DataFrame:
    """Admissions with label-matched vital and lab means (NULL where no readings)."""
    return (admissions.join(vitals_by_label(chartevents, d_items), "hadm_id", "left")
            .join(labs_by_label(labevents, d_labitems), "hadm_id", "left"))


def admission_training_table(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                             chartevents: DataFrame, d_items: DataFrame, labevents: DataFrame,
                             d_labitems: DataFrame,
                             defaults: Mapping[str, float] | None = config.ADMISSION_DEFAULTS) -> DataFrame:
    """One row per admission: demographics, label-matched means, qSOFA, SIRS and the sepsis label.

    With ``defaults=None`` missing means stay NULL (the raw table used for
    profiling and fitted imputation).
    """
    adm = admissions.select("subject_id", "hadm_id", "admittime", "ethnicity", "admission_type")
    labels = label_admissions(admissions, diagnoses).select("hadm_id", "sepsis_label")
    wide = (admission_means(adm, chartevents, d_items, labevents, d_labitems)
            .join(patients.select("subject_id", "gender", "dob"), "subject_id", "left")
            .join(labels, "hadm_id", "left"))
    measures = list(config.ADMISSION_DEFAULTS)
    if defaults is None:
        vals = [F.col(c).alias(c) for c in measures]
    else:
        vals = [F.coalesce(F.col(c), F.lit(float(defaults[c]))).alias(c) for c in measures]
    out = wide.select("subject_id", "hadm_id", "gender",
                      whole_years("dob", "admittime").alias("age"),
                      "ethnicity", "admission_type", *vals,
                      F.coalesce("sepsis_label", F.lit(0)).alias("sepsis_label"))
    return out.select("*", qsofa_score().alias("qsofa_score"), sirs_score().alias("sirs_score"),
                      flag(sirs_score() >= 2).alias("meets_sirs"))


def patient_snapshot(patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                     as_of: str = config.DEFAULT_AS_OF, subject_id: int | None = None) -> DataFrame:
    """Per patient: age at ``as_of``, latest admission if any, and whether any admission was sepsis-coded."""
    if subject_id is not None:
        patients = patients.filter(F.col("subject_id") == subject_id)
        admissions = admissions.filter(F.col("subject_id") == subject_id)
        diagnoses = diagnoses.filter(F.col("subject_id") == subject_id)
    # Repeated admission rows with the same id are resolved towards a present admission type.
    latest = (admissions.groupBy("subject_id")
              .agg(F.max(F.struct("admittime", "hadm_id", F.col("admission_type").isNotNull().alias("_has"),
                                  "admission_type")).alias("_l")))
    sepsis = (admissions.select("subject_id", "hadm_id")
              .join(coded_admissions(diagnoses), ["subject_id", "hadm_id"], "left_semi")
              .select("subject_id").distinct().withColumn("_s", F.lit(1)))
    return (patients.select("subject_id", "gender", "dob")
            .join(latest, "subject_id", "left").join(sepsis, "subject_id", "left")
            .select("subject_id", "gender",
                    whole_years(F.col("dob"), F.lit(as_of).cast("timestamp_ntz")).alias("age"),
                    F.col("_l.hadm_id").alias("latest_hadm_id"),
                    F.col("_l.admittime").alias("latest_admittime"),
                    F.col("_l.admission_type").alias("latest_admission_type"),
                    F.coalesce("_s", F.lit(0)).alias("ever_sepsis")))


def admission_sample(patients: DataFrame, admissions: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` patients with the smallest ids, then the first ``n`` of their admissions.

    Both cuts are top-k sorts (``orderBy().limit()``), which Spark runs as a
    per-partition top-k followed by a merge of at most k rows per partition.
    """
    first_patients = patients.select("subject_id", "gender", "dob").orderBy("subject_id").limit(n)
    return (admissions.select("subject_id", "hadm_id", "admittime")
            .join(first_patients, "subject_id")
            .orderBy("subject_id", "hadm_id").limit(n)
            .select("subject_id", "hadm_id", "gender", "dob", "admittime"))
