"""Operators over the logged predictions and the scoring requests they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions import clinical as K
from clinrisk.functions import requests as R
from clinrisk.operators.common import latest_per_key, one_per_key, top_k_per_key


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction id (rows sharing an id are exact copies)."""
    return one_per_key(predictions, "id")


def labelled_predictions(predictions: DataFrame) -> DataFrame:
    """Predictions with clinician feedback as (model_version, label, score, predicted).

    label is the prediction if the clinician marked it correct, else its negation.
    """
    p = distinct_predictions(predictions).filter(F.col("prediction_result").isNotNull()
                                                 & F.col("is_correct").isNotNull())
    return p.select("id", "model_version",
                    F.when(F.col("is_correct"), F.col("prediction_result"))
                    .otherwise(~F.col("prediction_result")).alias("label"),
                    F.col("risk_probability").alias("score"),
                    F.col("prediction_result").alias("predicted"))


def parsed_requests(predictions: DataFrame) -> DataFrame:
    """(id, patient_id, risk_probability, req, req_num): parsed payloads, one row per prediction id.

    The payload is parsed below the de-duplication aggregate, so filters on
    rules over the parsed fields stay above it and never copy the parse into
    the filter condition.
    """
    p = predictions.select("id", "patient_id", "risk_probability", "request_payload")
    return one_per_key(R.parse_payload(p).drop("request_payload"), "id")


def validate_records(predictions: DataFrame, strict: bool = False) -> DataFrame:
    """(id, valid, errors) for every request."""
    errs = R.validation_errors(F.col("req"), F.col("req_num"), strict=strict)
    return (parsed_requests(predictions).select("id", errs.alias("errors"))
            .select("id", (F.size("errors") == 0).alias("valid"), "errors"))


def request_feature_frame(requests: DataFrame, keep=("id",), raw_text: bool = False) -> DataFrame:
    """The 24 model features of the valid requests of a frame with a parsed ``req`` column.

    A single projection and filter, so it runs unchanged on a stream. With
    ``raw_text`` the request's gender and admission type text are kept too.
    """
    req = requests.filter(F.size(R.validation_errors(F.col("req"), F.col("req_num"))) == 0)
    nums = R.with_defaults(R.numeric_fields(F.col("req_num")))
    raw = [F.col("req.gender").alias("gender"), F.col("req.admission_type").alias("admission_type")] if raw_text else []
    base = req.select(
        *keep, *raw, nums["age"].alias("age"),
        K.flag(F.upper(F.col("req.gender")) == "M").alias("gender_m"),
        K.flag(F.upper(F.col("req.admission_type")) == "EMERGENCY").alias("emergency"),
        K.flag(F.upper(F.col("req.admission_type")) == "URGENT").alias("urgent"),
        *[nums[f].alias(f) for f in ("heart_rate", "temperature", "respiratory_rate", "systolic_bp",
                                     "diastolic_bp", "wbc", "lactate", "creatinine", "platelets", "spo2")])
    return base.select(
        "*",
        K.mean_arterial_pressure("systolic_bp", "diastolic_bp").alias("map"),
        K.hr_abnormal().alias("hr_abnormal"), K.temp_abnormal().alias("temp_abnormal"),
        K.rr_abnormal().alias("rr_abnormal"), K.wbc_abnormal().alias("wbc_abnormal"),
        K.lactate_abnormal().alias("lactate_abnormal"), K.qsofa_score().alias("qsofa_score"),
        K.sirs_score().alias("sirs_score"), K.flag(K.sirs_score() >= 2).alias("meets_sirs"),
        K.age_group("age").alias("age_group"))


def request_features(predictions: DataFrame) -> DataFrame:
    """The 24 model features of every valid request, defaults for absent measures."""
    return request_feature_frame(parsed_requests(predictions))


def clinical_scores(predictions: DataFrame) -> DataFrame:
    """Platelet and creatinine scores (NULL when missing) and a two-term qSOFA total per request."""
    nums = R.numeric_fields(F.col("req_num"), ("platelets", "creatinine", "respiratory_rate", "systolic_bp"))
    return parsed_requests(predictions).select(
        "id", K.platelet_score(nums["platelets"]).alias("platelet_score"),
        K.creatinine_score(nums["creatinine"]).alias("creatinine_score"),
        (K.flag(nums["respiratory_rate"] >= 22) + K.flag(nums["systolic_bp"] <= 100)).alias("qsofa_total"))


def risk_bands(predictions: DataFrame) -> DataFrame:
    """Both risk-band schemes, triage confidence and whether the stored level agrees."""
    p = F.col("risk_probability")
    stored = F.lower(R.strip("risk_level"))
    lv, tr = K.risk_level(p), K.triage_level(p)
    return distinct_predictions(predictions).select(
        "id", lv.alias("level"), tr.alias("triage"), K.triage_confidence(p).alias("confidence"),
        F.when(F.col("risk_level").isNotNull(), (stored == F.lower(lv)) | (stored == F.lower(tr)))
        .alias("stored_agrees"))


def _fmt(c, decimals: int):
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", c, F.lit(pattern))


def patient_summary(predictions: DataFrame) -> DataFrame:
    """Human-readable report fields for each scored request."""
    feats = request_features(predictions)
    probs = distinct_predictions(predictions).select("id", F.col("risk_probability").alias("p"))
    j = feats.join(probs, "id")
    return j.select(
        "id",
        F.when(F.col("gender_m") == 1, "Male").otherwise("Female").alias("gender"),
        F.when(F.col("emergency") == 1, "Emergency").when(F.col("urgent") == 1, "Urgent")
        .otherwise("Elective/Other").alias("admission"),
        F.concat(_fmt(F.col("heart_rate"), 0), F.lit(" bpm")).alias("heart_rate"),
        F.concat(_fmt(F.col("temperature"), 1), F.lit(" °C")).alias("temperature"),
        F.concat(_fmt(F.col("respiratory_rate"), 0), F.lit(" /min")).alias("respiratory_rate"),
        F.concat(_fmt(F.col("systolic_bp"), 0), F.lit("/"), _fmt(F.col("diastolic_bp"), 0),
                 F.lit(" mmHg")).alias("blood_pressure"),
        F.concat(_fmt(F.col("wbc"), 1), F.lit(" K/uL")).alias("wbc"),
        F.concat(_fmt(F.col("lactate"), 1), F.lit(" mmol/L")).alias("lactate"),
        F.concat(_fmt(F.col("creatinine"), 2), F.lit(" mg/dL")).alias("creatinine"),
        F.concat(_fmt(F.col("platelets"), 0), F.lit(" K/uL")).alias("platelets"),
        F.concat(_fmt(F.bround(F.col("p") * 100, 1), 1), F.lit("%")).alias("risk_percent"),
        K.summary_confidence("p").alias("confidence"))


def coerce_numeric(predictions: DataFrame) -> DataFrame:
    """Request measures as numbers (unparseable -> missing)."""
    fields = config.REQUEST_NUMERIC_FIELDS
    nums = R.numeric_fields(F.col("req_num"), fields)
    return parsed_requests(predictions).select("id", *[nums[f].alias(f) for f in fields])


def dashboard_stats(predictions: DataFrame) -> DataFrame:
    """Totals per risk level, distinct patients and accuracy from clinician feedback."""
    p = F.col("risk_probability")
    return distinct_predictions(predictions).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(p >= 0.7).alias("high"),
        F.count_if((p >= 0.3) & (p < 0.7)).alias("medium"), F.count_if(p < 0.3).alias("low"),
        F.count_distinct("patient_id").alias("patients"),
        F.avg(F.col("is_correct").cast("double")).alias("accuracy"))


def latest_prediction_per_patient(predictions: DataFrame) -> DataFrame:
    """Latest prediction (greatest timestamp, then id) per patient, with the patient's prediction count."""
    p = distinct_predictions(predictions)
    latest = latest_per_key(p, ["patient_id"], ["prediction_timestamp", "id"], ["prediction_timestamp", "id",
                                                                                "risk_probability"])
    counts = p.groupBy("patient_id").agg(F.count(F.lit(1)).alias("prediction_count"))
    return latest.join(counts, "patient_id")


def patient_dashboard(patients: DataFrame, predictions: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Per patient: latest risk, number of predictions and time of the last charted vital."""
    lp = latest_prediction_per_patient(predictions).withColumnRenamed("patient_id", "subject_id")
    last_chart = chartevents.groupBy("subject_id").agg(F.max("charttime").alias("last_vitals_at"))
    j = (patients.select("subject_id", "gender").join(lp, "subject_id", "left")
         .join(last_chart, "subject_id", "left"))
    return j.select("subject_id", "gender", F.col("risk_probability").alias("latest_probability"),
                    K.risk_level("risk_probability").alias("latest_level"),
                    F.col("prediction_timestamp").alias("latest_prediction_at"),
                    F.coalesce("prediction_count", F.lit(0)).cast("long").alias("prediction_count"),
                    "last_vitals_at")


def last_predictions(predictions: DataFrame, k: int = 3) -> DataFrame:
    """Per patient, up to ``k`` newest predictions as an array (newest first)."""
    p = distinct_predictions(predictions).select("patient_id", "id", "prediction_timestamp",
                                                 "risk_probability", "model_version")
    top = top_k_per_key(p, ["patient_id"], [F.desc("prediction_timestamp"), F.desc("id")], k,
                        salt_of=F.xxhash64("id"))
    st = F.struct("prediction_timestamp", "id", "risk_probability", "model_version")
    return top.groupBy("patient_id").agg(F.sort_array(F.collect_list(st), asc=False).alias("_l")).select(
        "patient_id",
        F.transform("_l", lambda s: F.struct(s["id"].alias("id"),
                                             s["prediction_timestamp"].alias("prediction_timestamp"),
                                             s["risk_probability"].alias("risk_probability"),
                                             s["model_version"].alias("model_version"))).alias("last_predictions"))


def patient_detail(patients: DataFrame, chartevents: DataFrame, labevents: DataFrame,
                   predictions: DataFrame) -> DataFrame:
    """Per patient: profile, latest value of each vital and lab, and the three latest predictions."""
    from clinrisk.operators.measurements import all_ids, valid_values
    vit_sets = {k: config.VITAL_ITEMS[k] for k in ("heart_rate", "temperature", "respiratory_rate",
                                                   "systolic_bp", "spo2")}
    lab_sets = {k: config.LAB_ITEMS[k] for k in ("wbc", "lactate", "creatinine", "platelets")}

    def latest_by_set(events, sets):
        ev = valid_values(events.filter(F.col("itemid").isin(all_ids(sets))))
        st = F.struct("charttime", "row_id", "valuenum")
        return ev.groupBy("subject_id").agg(
            *[F.max(F.when(F.col("itemid").isin(list(ids)), st)).alias(m) for m, ids in sets.items()])

    vit = latest_by_set(chartevents, vit_sets)
    lab = latest_by_set(labevents, lab_sets)
    lp = last_predictions(predictions).withColumnRenamed("patient_id", "subject_id")
    j = (patients.select("subject_id", "gender", "dob").join(vit, "subject_id", "left")
         .join(lab, "subject_id", "left").join(lp, "subject_id", "left"))
    empty = F.array().cast("array<struct<id:bigint,prediction_timestamp:timestamp_ntz,"
                           "risk_probability:decimal(5,4),model_version:string>>")
    return j.select("subject_id", "gender", "dob",
                    *[F.col(f"{m}.valuenum").alias(f"latest_{m}") for m in list(vit_sets) + list(lab_sets)],
                    F.coalesce("last_predictions", empty).alias("last_predictions"))


def recent_patients(patients: DataFrame, predictions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently scored patients with age at that time and latest risk level."""
    lp = latest_prediction_per_patient(predictions)
    top = lp.orderBy(F.desc("prediction_timestamp"), F.desc("id")).limit(k)
    j = top.join(patients.select(F.col("subject_id").alias("patient_id"), "dob"), "patient_id", "left")
    j = j.orderBy(F.desc("prediction_timestamp"), F.desc("id"))  # the join does not keep the order
    return j.select("patient_id", K.whole_years("dob", "prediction_timestamp").alias("age"), "risk_probability",
                    K.risk_level("risk_probability").alias("risk_level"), "prediction_timestamp")


def prediction_history(predictions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest predictions (timestamp, then id)."""
    return (distinct_predictions(predictions)
            .orderBy(F.desc("prediction_timestamp"), F.desc("id")).limit(n)
            .select("id", "patient_id", "prediction_timestamp", "risk_probability", "model_version", "is_correct"))


def export_rows(predictions: DataFrame) -> DataFrame:
    """Predictions as export rows: time to the minute, stored level, probability and model."""
    return distinct_predictions(predictions).select(
        "id", "patient_id", F.date_format("prediction_timestamp", "yyyy-MM-dd HH:mm").alias("time"),
        "risk_level", F.col("risk_probability").alias("probability"), F.col("model_version").alias("model"))


def patient_search(patients: DataFrame, predictions: DataFrame, term: str,
                   as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Patients whose id text contains ``term``; a term of fewer than two characters finds none.

    The patient table carries no names, so the id text is what a term can
    match. Returns age at ``as_of``, latest risk level and last prediction.
    """
    term = (term or "").strip()
    found = F.col("subject_id").cast("string").contains(term) if len(term) >= 2 else F.lit(False)
    hits = patients.filter(found).select("subject_id", "dob")
    lp = latest_prediction_per_patient(predictions).withColumnRenamed("patient_id", "subject_id")
    j = hits.join(lp, "subject_id", "left")
    return j.select("subject_id", K.whole_years(F.col("dob"), F.lit(as_of).cast("timestamp_ntz")).alias("age"),
                    K.risk_level("risk_probability").alias("risk_level"),
                    F.col("prediction_timestamp").alias("last_prediction"))
