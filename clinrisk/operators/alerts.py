"""Alert rules and the alert-state merge.

Row-wise rules (critical vitals, high-risk predictions, abnormal labs) are
plain projections and filters, so the same code runs on batch and streaming
frames. The trend rule needs each patient's previous two predictions; it is
computed with a time-bucketed lag so that a patient with a very large share
of all predictions is split across many (patient, day) groups instead of one
sorted group. The alert-state merge is a set of commutative aggregates
(min, max, or), so merging event batches in any order gives the same table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.operators import measurements as M
from clinrisk.operators.features import measure_of_item

ALERT_COLUMNS = ("alert_type", "source_id", "patient_id", "severity", "value", "event_time", "status")


def critical_vital_readings(chartevents: DataFrame,
                            item_sets: Mapping[str, tuple[int, ...]] = config.ALERT_VITAL_ITEMS) -> DataFrame:
    """Vital readings outside their critical bounds (a value on a bound is inside), as pending alerts.

    Row-wise only (no de-duplication), so it applies to a stream; callers keep
    one alert per row_id.
    """
    rows = M.valid_values(chartevents.filter(F.col("itemid").isin(M.all_ids(item_sets))))
    rows = rows.withColumn("measure", measure_of_item(item_sets))
    v, m = F.col("valuenum"), F.col("measure")
    outside = None
    for name in item_sets:
        lo, hi = config.CRITICAL_BOUNDS[name]
        c = (m == name) & ((v < lo) | (v > hi))
        outside = c if outside is None else outside | c
    return rows.filter(outside).select(
        "row_id", "subject_id", "measure", F.col("valuenum").alias("value"), "charttime",
        F.lit("CRITICAL_VITAL").alias("alert_type"), F.lit("High").alias("severity"),
        F.lit("pending").alias("status"))


def critical_vital_alerts(chartevents: DataFrame) -> DataFrame:
    """Batch form: one alert per distinct row_id."""
    return M.one_per_row_id(critical_vital_readings(chartevents))


def threshold_alerts(chartevents: DataFrame, predictions: DataFrame, labevents: DataFrame) -> DataFrame:
    """Critical vitals, high-risk predictions and abnormal labs as one pending-alert table."""
    vit = critical_vital_alerts(chartevents).select(
        "alert_type", F.col("row_id").alias("source_id"), F.col("subject_id").alias("patient_id"), "severity",
        "value", F.col("charttime").alias("event_time"), "status")
    pred = (predictions.dropDuplicates(["id"]).filter(F.col("risk_probability") >= 0.7)
            .select(F.lit("HIGH_RISK_PREDICTION").alias("alert_type"), F.col("id").alias("source_id"),
                    "patient_id", F.lit("High").alias("severity"),
                    F.col("risk_probability").cast("double").alias("value"),
                    F.col("prediction_timestamp").alias("event_time"), F.lit("pending").alias("status")))
    lab_sets = {k: config.LAB_ITEMS[k] for k in ("wbc", "lactate", "creatinine", "platelets")}
    labs = M.valid_values(labevents.filter(F.col("itemid").isin(M.all_ids(lab_sets))))
    labs = labs.withColumn("measure", measure_of_item(lab_sets))
    v, m = F.col("valuenum"), F.col("measure")
    abnormal = None
    for name in lab_sets:
        lo, hi = config.NORMAL_BOUNDS[name]
        c = (m == name) & ((v < lo) | (v > hi))
        abnormal = c if abnormal is None else abnormal | c
    lab = labs.filter(abnormal).select(
        F.lit("LAB_ABNORMALITY").alias("alert_type"), F.col("row_id").alias("source_id"),
        F.col("subject_id").alias("patient_id"), F.lit("Medium").alias("severity"), F.col("valuenum").alias("value"),
        F.col("charttime").alias("event_time"), F.lit("pending").alias("status"))
    return vit.unionByName(pred).unionByName(lab)


def acknowledge(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Adds acknowledged_at and acknowledged_by, and sets status to 'acknowledged' where an alert has an acknowledgement.

    An acknowledgement names its alert by the id of the source row. The earliest counts, then the one by the smaller staff
    id, unknown staff last; those of rows that raised no alert are ignored. Acknowledgements that ``alerts`` already hold
    take part, so a log may come in pieces and in any order.
    """
    named = F.array(*[F.struct(F.lit(kind).alias("alert_type"), F.col(column).alias("source_id")) for kind, column in (
        ("CRITICAL_VITAL", "chart_row_id"), ("LAB_ABNORMALITY", "lab_row_id"), ("HIGH_RISK_PREDICTION", "prediction_id"))])
    rows = acks.filter(F.col("acknowledged_at").isNotNull()).select(F.inline(F.filter(named, lambda x: x["source_id"].isNotNull())),
                                                                     "acknowledged_at", "acknowledged_by")
    if "acknowledged_at" in alerts.columns:
        rows = rows.unionByName(alerts.filter(F.col("acknowledged_at").isNotNull()).select(*rows.columns))
        alerts = alerts.drop("acknowledged_at", "acknowledged_by")
    order = F.struct("acknowledged_at", F.col("acknowledged_by").isNull().alias("unknown"), "acknowledged_by")
    first = rows.groupBy("alert_type", "source_id").agg(F.min(order).alias("_first"))
    joined = alerts.join(first, ["alert_type", "source_id"], "left")
    status = F.when(F.col("_first").isNotNull(), "acknowledged").otherwise(F.col("status"))
    return joined.select(*[c for c in alerts.columns if c != "status"], F.col("_first.acknowledged_at").alias("acknowledged_at"),
                         F.col("_first.acknowledged_by").alias("acknowledged_by"), status.alias("status"))


# --- trend rule ----------------------------------------------------------------------------

def previous_two(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, bucket: str = "day") -> DataFrame:
    """Adds ``_p1`` and ``_p2``: ``value`` of the previous and the one-before-previous row per ``key``
    in (ts, tiebreak) order.

    Rows are ranked inside (key, time bucket) groups; each bucket's last two
    values form a per-bucket summary (one row per key and bucket) whose lag
    over buckets supplies the values carried in from earlier buckets. No sorted
    group is larger than one key's rows in one bucket.
    """
    b = df.withColumn("_b", F.date_trunc(bucket, F.col(ts)))
    w = Window.partitionBy(key, "_b").orderBy(F.col(ts), F.col(tiebreak))
    ranked = b.select("*", F.row_number().over(w).alias("_rn"),
                      F.lag(value, 1).over(w).alias("_l1"), F.lag(value, 2).over(w).alias("_l2"),
                      F.count(F.lit(1)).over(Window.partitionBy(key, "_b")).alias("_cnt"))
    tails = (ranked.filter(F.col("_rn") >= F.col("_cnt") - 1).groupBy(key, "_b")
             .agg(F.max(F.when(F.col("_rn") == F.col("_cnt"), F.col(value))).alias("_last"),
                  F.max(F.when(F.col("_rn") == F.col("_cnt") - 1, F.col(value))).alias("_second"),
                  F.max("_cnt").alias("_n")))
    wb = Window.partitionBy(key).orderBy("_b")
    # The row before the previous bucket's last one is that bucket's second-to-last,
    # or, when it held a single row, the last row of the bucket before it.
    carry = tails.select(key, "_b", F.lag("_last", 1).over(wb).alias("_c1"),
                         F.when(F.lag("_n", 1).over(wb) == 1, F.lag("_last", 2).over(wb))
                         .otherwise(F.lag("_second", 1).over(wb)).alias("_c2"))
    j = ranked.join(carry, [key, "_b"], "left")
    p1 = F.when(F.col("_rn") == 1, F.col("_c1")).otherwise(F.col("_l1"))
    p2 = (F.when(F.col("_rn") == 1, F.col("_c2")).when(F.col("_rn") == 2, F.col("_c1"))
          .otherwise(F.col("_l2")))
    return j.withColumn("_p1", p1).withColumn("_p2", p2).drop("_b", "_rn", "_l1", "_l2", "_cnt", "_c1", "_c2")


def trend_alerts(predictions: DataFrame) -> DataFrame:
    """Predictions whose probability rose strictly across three successive predictions of the patient."""
    p = predictions.dropDuplicates(["id"]).select("patient_id", "id", "prediction_timestamp", "risk_probability")
    n = previous_two(p, "patient_id", "prediction_timestamp", "id", "risk_probability")
    return (n.filter((F.col("risk_probability") > F.col("_p1")) & (F.col("_p1") > F.col("_p2")))
            .select("patient_id", "id", "prediction_timestamp", "risk_probability",
                    F.col("_p1").alias("previous_probability"), F.col("_p2").alias("first_probability"),
                    F.lit("TREND_WORSENING").alias("alert_type")))


# --- alert-state merge ----------------------------------------------------------------------

STATE_COLUMNS = ("alert_id", "patient_id", "alert_type", "message", "_created", "_latest", "_ack", "_resolved",
                 "escalated")


def alert_partials(events: DataFrame) -> DataFrame:
    """Per alert, mergeable partial state from a batch of events.

    Every field is a min, max or or, so a redelivered event changes nothing
    and no de-duplication pass is needed.
    """
    e = events
    act = F.col("action")
    return e.groupBy("alert_id").agg(
        F.max("patient_id").alias("patient_id"), F.max("alert_type").alias("alert_type"),
        F.max("message").alias("message"),
        F.min(F.when(act == "created", F.col("event_time"))).alias("_created"),
        F.max(F.struct("event_time", "log_id", "severity")).alias("_latest"),
        F.min(F.when(act == "acknowledged", F.struct("event_time", "actor_id"))).alias("_ack"),
        F.min(F.when(act == "resolved", F.col("event_time"))).alias("_resolved"),
        F.max(act == "escalated").alias("escalated"))


def merge_partials(state: DataFrame) -> DataFrame:
    """Combine partial states of the same alert (associative and commutative)."""
    return state.groupBy("alert_id").agg(
        F.max("patient_id").alias("patient_id"), F.max("alert_type").alias("alert_type"),
        F.max("message").alias("message"), F.min("_created").alias("_created"), F.max("_latest").alias("_latest"),
        F.min("_ack").alias("_ack"), F.min("_resolved").alias("_resolved"), F.max("escalated").alias("escalated"))


def alert_view(state: DataFrame) -> DataFrame:
    """The current row per alert from its merged state."""
    return state.select(
        "alert_id", "patient_id", "alert_type", F.initcap(F.trim(F.col("_latest.severity"))).alias("severity"),
        "message", F.col("_created").alias("created_at"), F.col("_ack.event_time").alias("acknowledged_at"),
        F.col("_ack.actor_id").alias("acknowledged_by"), F.col("_resolved").alias("resolved_at"),
        F.when(F.col("_resolved").isNotNull(), "resolved").when(F.col("_ack").isNotNull(), "acknowledged")
        .otherwise("pending").alias("status"),
        F.coalesce("escalated", F.lit(False)).alias("escalated"))
