"""Feature preparation jobs: imputation, encoding, scaling, splits, weights, labels and clinical features.

Fitted statistics are saved as Spark ML models under the shared output folder
so that the same transform can be applied to new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions.clinical import key_uniform
from clinrisk.operators import cohorts as C
from clinrisk.operators import features as FE
from clinrisk.operators import quality as Q
from clinrisk.operators import transforms as TR
from clinrisk.session import workspace
from clinrisk.sources.tables import Tables

MEANS = list(C.MEAN_COLUMNS)
ADMISSION_TEXT = ["language", "religion", "marital_status", "ethnicity", "admission_type"]
CARDINALITY_COLUMNS = ["admission_type", "admission_location", "discharge_location", "insurance", "language",
                       "religion", "marital_status", "ethnicity", "diagnosis"]


def _patient_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.merge_patient_means(t.patients, t.chartevents, t.labevents)


def _imputed_means(spark: SparkSession, data_dir: str) -> DataFrame:
    means = _patient_means(spark, data_dir)
    model = TR.MedianImputer(MEANS).fit(means)
    model.write().overwrite().save(workspace(spark, data_dir, "models", "patient_mean_medians"))
    return model.transform(means)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient means with NULLs replaced by each column's median; the fitted medians are saved."""
    return _imputed_means(spark, data_dir).select("subject_id", *MEANS)


def drop_sparse_columns(spark: SparkSession, data_dir: str, max_missing: float = 0.30) -> DataFrame:
    """Drop mean columns with a NULL share of ``max_missing`` or more; median-fill the rest."""
    means = _patient_means(spark, data_dir)
    shares = means.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in MEANS]).first()
    kept = [c for c in MEANS if shares[c] is not None and shares[c] < max_missing]
    if not kept:
        return means.select("subject_id")
    return TR.MedianImputer(kept).fit(means).transform(means).select("subject_id", *kept)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    adm = Tables(spark, data_dir).admissions
    return TR.ModeImputer(ADMISSION_TEXT).fit(adm).transform(adm).select("hadm_id", *ADMISSION_TEXT)


def label_encode_frame(admissions: DataFrame, patients: DataFrame, icustays: DataFrame) -> DataFrame:
    """Admissions with gender and the first ICU care unit (earliest intime, then smallest stay id)."""
    first_unit = (icustays.groupBy("hadm_id")
                  .agg(F.min(F.struct("intime", "icustay_id", "first_careunit")).alias("_f"))
                  .select("hadm_id", F.col("_f.first_careunit").alias("first_careunit")))
    return (admissions.select("hadm_id", "subject_id", "admission_type", "ethnicity")
            .join(patients.select("subject_id", "gender"), "subject_id", "left")
            .join(first_unit, "hadm_id", "left"))


ENCODED = ["gender", "admission_type", "ethnicity", "first_careunit"]


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order integer codes for gender, admission type, ethnicity and first care unit."""
    t = Tables(spark, data_dir)
    frame = label_encode_frame(t.admissions, t.patients, t.icustays)
    model = TR.SortedCodes(ENCODED).fit(frame)
    return model.transform(frame).select("hadm_id", *[f"{c}_encoded" for c in ENCODED])


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    adm = Tables(spark, data_dir).admissions.select("hadm_id", "diagnosis")
    return TR.factorize(adm, "diagnosis", "hadm_id", "diagnosis_code").select("hadm_id", "diagnosis_code")


def encode_by_cardinality(spark: SparkSession, data_dir: str, max_dummies: int = 20) -> DataFrame:
    """Codes for columns with many values, one dummy per value (minus the first) for few, dropped if single-valued."""
    adm = Tables(spark, data_dir).admissions.select("hadm_id", *CARDINALITY_COLUMNS)
    counts = adm.agg(*[F.count_distinct(c).alias(c) for c in CARDINALITY_COLUMNS]).first()
    out = adm
    dummy_cols, code_cols, taken = [], [], set()
    for c in CARDINALITY_COLUMNS:
        k = counts[c]
        if k > max_dummies:
            out = TR.factorize(out, c, "hadm_id", c)
            code_cols.append(c)
        elif k >= 2:
            values = sorted((r[0] for r in adm.select(c).filter(F.col(c).isNotNull()).distinct().collect()),
                            key=lambda s: s.encode("utf-8"))
            for v in values[1:]:
                name, again = f"{c}_{v}", 2
                while name.lower() in taken:  # column names that differ only in case are the same to Spark
                    name, again = f"{c}_{v}_{again}", again + 1
                taken.add(name.lower())
                dummy_cols.append(F.when(F.col(c) == v, 1).otherwise(0).alias(name))
    return out.select("hadm_id", *code_cols, *dummy_cols)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled patient means standardized with population statistics; the fitted stats are saved."""
    imputed = _imputed_means(spark, data_dir)
    model = TR.PopulationScaler(MEANS).fit(imputed)
    model.write().overwrite().save(workspace(spark, data_dir, "models", "patient_mean_scaler"))
    return model.transform(imputed).select("subject_id", *MEANS)


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lab = C.label_admissions(t.admissions, t.diagnoses_icd).select("hadm_id", "sepsis_label")
    return TR.stratified_split(lab, "sepsis_label", "hadm_id", 0.25, config.SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_split(spark, data_dir).select("hadm_id", "sepsis_label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lab = C.label_admissions(t.admissions, t.diagnoses_icd).select("hadm_id", "sepsis_label")
    return TR.class_weights(lab, "sepsis_label").select("hadm_id", "sepsis_label", "weight")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` training admissions with the smallest key hash (the explainer background)."""
    train = labelled_split(spark, data_dir).filter(F.col("split") == "train")
    return (train.select("hadm_id", key_uniform("hadm_id").alias("u"))
            .orderBy("u", "hadm_id").limit(n))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    raw = C.admission_training_table(t.patients, t.admissions, t.diagnoses_icd, t.chartevents, t.d_items,
                                     t.labevents, t.d_labitems, defaults=None)
    return Q.column_profile(raw)


def _case_control(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.case_control_table(t.patients, t.admissions, t.diagnoses_icd, t.chartevents, t.labevents)


def derived_clinical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.derived_clinical_features(_case_control(spark, data_dir))


def criteria_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.criteria_label(_case_control(spark, data_dir))


def weighted_rule_label(spark: SparkSession, data_dir: str, quantile: float = 0.8) -> DataFrame:
    """Weak label: weighted rules plus key-seeded noise, positive above the score's 80th percentile."""
    scores = FE.weighted_rule_score(_case_control(spark, data_dir))
    cut = TR.exact_percentile(scores, "score", quantile, "subject_id")
    return scores.select("subject_id", "score", F.lit(cut).cast("double").alias("cut"),
                         F.when(F.col("score") > F.lit(cut), 1).otherwise(0).alias("label"))


def admission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FE.admission_features(t.admissions, t.patients)


def organ_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FE.organ_flags(t.admissions, t.chartevents, t.labevents, t.d_labitems)


def range_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FE.range_status(t.chartevents, t.labevents)
