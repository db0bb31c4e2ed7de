"""Early-warning scores over time, and feedback on the logged predictions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions.clinical import flag, risk_level, whole_years
from clinrisk.operators import evaluation as E
from clinrisk.operators import measurements as M
from clinrisk.operators.predictions import distinct_predictions, labelled_predictions

HOURLY_CHART_ITEMS = {**{m: config.ALERT_VITAL_ITEMS[m] for m in ("heart_rate", "temperature", "respiratory_rate", "systolic_bp")},
                      "gcs": (config.GLASGOW_COMA_SCALE_ITEM,)}
HOURLY_LAB_ITEMS = {"wbc": config.LAB_ITEMS["wbc"]}
FEEDBACK_LAB_ITEMS = {m: config.LAB_ITEMS[m] for m in ("wbc", "lactate", "creatinine", "platelets")}


def _readings(events: DataFrame, item_sets: Mapping[str, Iterable[int]]) -> DataFrame:
    return M.valid_values(events.filter(F.col("itemid").isin(M.all_ids(item_sets))))


def _latest(item_sets: Mapping[str, Iterable[int]]) -> list[Column]:
    """Per measure, the reading of the greatest charttime, then row_id; combined before any shuffle."""
    reading = F.struct("charttime", "row_id", "valuenum")
    return [F.max(F.when(F.col("itemid").isin(list(ids)), reading)).alias(m) for m, ids in item_sets.items()]


def hourly_sepsis_scores(chartevents: DataFrame, labevents: DataFrame) -> DataFrame:
    """One row per admission and clock hour, without gaps: latest measures carried forward, qSOFA and SIRS.

    Readings are reduced to one row per admission and hour before they are put in order, so an admission with very
    many readings makes no large group.
    """
    items = {**HOURLY_CHART_ITEMS, **HOURLY_LAB_ITEMS}
    columns = ["hadm_id", "itemid", "charttime", "row_id", "valuenum"]
    readings = (_readings(chartevents, HOURLY_CHART_ITEMS).select(columns)
                .unionByName(_readings(labevents, HOURLY_LAB_ITEMS).select(columns))
                .filter(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull() & (F.col("valuenum") > 0)))
    hour = F.date_trunc("hour", "charttime").cast("timestamp_ntz")
    hours = readings.groupBy("hadm_id", hour.alias("first_hour")).agg(*_latest(items))
    in_order = Window.partitionBy("hadm_id").orderBy("first_hour")
    last_hour = F.coalesce(F.lead("first_hour").over(in_order) - F.expr("INTERVAL 1 HOUR"), F.col("first_hour"))
    carried = hours.select("hadm_id", "first_hour", last_hour.alias("last_hour"),
                           *[F.max(m).over(in_order)["valuenum"].alias(m) for m in items])
    filled = carried.select("hadm_id", F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour"), *items)
    c = F.col
    qsofa = flag(c("respiratory_rate") >= 22) + flag(c("systolic_bp") <= 100) + flag(c("gcs") <= 13)
    sirs = (flag((c("temperature") >= 38) | (c("temperature") <= 36)) + flag(c("heart_rate") >= 90)
            + flag(c("respiratory_rate") >= 20) + flag((c("wbc") >= 12) | (c("wbc") <= 4)))
    return (filled.withColumns({"qsofa_score": qsofa, "sirs_score": sirs})
            .withColumn("meets_sirs", flag(c("sirs_score") >= 2)))


def feedback_training_table(predictions: DataFrame, patients: DataFrame, chartevents: DataFrame,
                            labevents: DataFrame) -> DataFrame:
    """Judged predictions with their true outcome and the latest measures known when they were made.

    Readings of earlier days count through one row per patient and day; only those of the same day meet the predictions
    one by one.
    """
    items = {**config.ALERT_VITAL_ITEMS, **FEEDBACK_LAB_ITEMS}
    stored = F.greatest("charttime", F.coalesce("storetime", "charttime"))
    columns = [F.col("subject_id").alias("patient_id"), "itemid", "charttime", "row_id", "valuenum"]
    readings = (_readings(chartevents, config.ALERT_VITAL_ITEMS).select(*columns, stored.alias("known"))
                .unionByName(_readings(labevents, FEEDBACK_LAB_ITEMS).select(*columns, F.col("charttime").alias("known")))
                .filter(F.col("known").isNotNull()).withColumn("day", F.to_date("known")))

    judged = (labelled_predictions(predictions).select("id", F.col("label").cast("int").alias("label"))
              .join(distinct_predictions(predictions).select("id", "patient_id", "prediction_timestamp"), "id")
              .withColumn("day", F.to_date("prediction_timestamp")))
    asked = judged.select("patient_id", "day").distinct().withColumn("asked", F.lit(True))
    days = readings.groupBy("patient_id", "day").agg(*_latest(items)).unionByName(asked, allowMissingColumns=True)
    earlier = Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    before = (days.select("patient_id", "day", "asked", *[F.max(m).over(earlier).alias(f"{m}_before") for m in items])
              .filter("asked").drop("asked"))
    same_day = (judged.select("id", "patient_id", "day", "prediction_timestamp").join(readings, ["patient_id", "day"])
                .filter(F.col("known") <= F.col("prediction_timestamp")).groupBy("id").agg(*_latest(items)))
    people = patients.select(F.col("subject_id").alias("patient_id"), "gender", "dob")
    return (judged.join(before, ["patient_id", "day"], "left").join(same_day, "id", "left").join(people, "patient_id", "left")
            .select("id", "patient_id", "prediction_timestamp", "label", "gender",
                    whole_years("dob", "prediction_timestamp").alias("age"),
                    *[F.greatest(m, f"{m}_before")["valuenum"].alias(m) for m in items]))


def scored_prediction_drift(predictions: DataFrame) -> DataFrame:
    """Per model version, day and risk level: share of the predictions, mean score and observed outcome rate."""
    outcome = F.when(F.col("is_correct"), F.col("prediction_result")).otherwise(~F.col("prediction_result"))
    judged = F.col("prediction_result").isNotNull() & F.col("is_correct").isNotNull()
    rows = distinct_predictions(predictions).select(
        "model_version", F.to_date("prediction_timestamp").alias("day"), risk_level("risk_probability").alias("level"),
        F.col("risk_probability").cast("double").alias("score"), F.when(judged, outcome.cast("int")).alias("outcome"))

    def of(level: str) -> Column:
        own = F.col("level") == level
        return F.struct(F.lit(level).alias("level"), F.count_if(own).alias("predictions"),
                        F.try_divide(F.count_if(own), F.count(F.lit(1))).alias("share"),
                        F.avg(F.when(own, F.col("score"))).alias("mean_probability"),
                        F.count(F.when(own, F.col("outcome"))).alias("labelled"),
                        F.avg(F.when(own, F.col("outcome"))).alias("observed_rate"))

    levels = F.array(*[of(level) for level in config.RISK_ACTIONS])
    return rows.groupBy("model_version", "day").agg(levels.alias("levels")).select("model_version", "day", F.inline("levels"))


def compare_scores(predictions: DataFrame, scored: DataFrame) -> DataFrame:
    """Per model version: the logged scores against new ones (id, probability), by ROC area and changed risk level."""
    version = ["model_version"]
    both = distinct_predictions(predictions).select("id", *version, "risk_probability").join(scored, "id")

    def level(score: str) -> Column:
        return F.when(F.col(score) < 0.3, 0).when(F.col(score) < 0.7, 1).otherwise(2)

    changes = both.groupBy(*version).agg(F.count(F.lit(1)).alias("requests"),
                                         F.count_if(level("probability") > level("risk_probability")).alias("raised"),
                                         F.count_if(level("probability") < level("risk_probability")).alias("lowered"))
    judged = labelled_predictions(predictions).join(scored, "id")
    labelled = judged.groupBy(*version).agg(F.count(F.lit(1)).alias("labelled"))
    logged = E.roc_auc(judged, version).select(*version, F.col("roc_auc").alias("logged_roc_auc"))
    new = E.roc_auc(judged.withColumn("score", F.col("probability")), version).select(*version, F.col("roc_auc").alias("new_roc_auc"))
    return (changes.join(labelled, version, "left").join(logged, version, "left").join(new, version, "left")
            .select(*version, "requests", F.coalesce("labelled", F.lit(0)).alias("labelled"), "logged_roc_auc", "new_roc_auc",
                    "raised", "lowered"))
