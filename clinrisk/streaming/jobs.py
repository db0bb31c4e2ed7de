"""Streaming jobs over chart readings and predictions.

Each job reads its source table as a stream, processes what is available,
and returns the resulting table. Micro-batches are merged into tables keyed
by the source row key, so copies re-sent across batches are counted once,
late rows are placed where they belong, a retried micro-batch changes
nothing, and a restart resumes from the stream checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinrisk.functions import requests as R
from clinrisk.functions.clinical import risk_level
from clinrisk.operators import alerts as A
from clinrisk.session import workspace
from clinrisk.sources import sinks
from clinrisk.streaming.tables import add_version, newest, run_available, state_by_key, stream_table, versions
from clinrisk.streaming.trends import CHANGES, RisingRisk

LATE_LIMIT = dt.timedelta(hours=96)


def critical_vital_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pending CRITICAL_VITAL alert per chart row_id outside its critical bounds, from a stream."""
    out = workspace(spark, data_dir, "stream", "critical_vital_alerts")
    readings = A.critical_vital_readings(stream_table(spark, data_dir, "chartevents"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.append_new_keys(spark, batch.dropDuplicates(["row_id"]), out + "/table", ["row_id"])

    run_available(readings, out + "/checkpoint", merge)
    return spark.read.parquet(out + "/table").select(
        "row_id", "subject_id", "measure", "value", "charttime", "alert_type", "severity", "status")


TREND_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("prediction_timestamp", T.TimestampNTZType()),
    T.StructField("risk_probability", T.DecimalType(5, 4)),
    T.StructField("previous_probability", T.DecimalType(5, 4)),
    T.StructField("first_probability", T.DecimalType(5, 4)), T.StructField("alert_type", T.StringType())])


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-risk alerts from the predictions stream.

    Each patient's history is keyed streaming state, split by day. A micro-batch reads only the days around its own
    predictions and reports the alerts that these raise or, as they may come late, undo; so the result equals the batch rule
    over the whole table. The watermark reports how far the stream has come; as predictions may arrive more than a year
    late, it drops none.
    """
    out = workspace(spark, data_dir, "stream", "trend_alerts")
    start = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    src = (stream_table(spark, data_dir, "predictions").withColumn("event_time", F.col("prediction_timestamp").cast("timestamp")).withWatermark("event_time", "1 hour")
           .select("patient_id", "id", F.expr(f"timestampdiff(MICROSECOND, {start}, prediction_timestamp)").alias("at"), F.col("risk_probability").cast("double"), "event_time"))
    changes = src.groupBy("patient_id").transformWithState(RisingRisk(), CHANGES, "Update", "None")
    with state_by_key(spark):
        run_available(changes, out + "/checkpoint", lambda batch, batch_id: add_version(batch, out + "/changes", batch_id))
    stored = versions(spark, out + "/changes")
    if stored is None:
        return spark.createDataFrame([], TREND_SCHEMA)
    current = newest(stored, ["id"]).filter("rising").withColumns(
        {"alert_type": F.lit("TREND_WORSENING"), "prediction_timestamp": F.expr(f"timestampadd(MICROSECOND, at, {start})")})
    return current.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TREND_SCHEMA])


COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("level", T.StringType()), T.StructField("predictions", T.LongType()),
    T.StructField("patients", T.LongType())])


def _earlier_max(batch: DataFrame, start_max) -> tuple[DataFrame, dt.datetime | None]:
    """Adds ``_earlier``: the greatest prediction time of all rows read before this one.

    Files count in the order of their arrival, however Spark deals them to tasks, and rows in their order in the file. A
    running maximum goes over the rows of one file in one task; what it starts from follows from the maxima of all such
    pieces, one small row each.
    """
    ordered = batch.withColumn("_o", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_o", 33))
    pieces = ordered.groupBy("_file", "_task").agg(F.min("_arrived").alias("arrived"), F.min("_o").alias("first"),
                                                   F.max("prediction_timestamp").alias("latest")).collect()
    carried, running = [], start_max
    for piece in sorted(pieces, key=lambda r: (r["arrived"], r["_file"], r["first"])):
        carried.append((piece["_file"], piece["_task"], running))
        running = max((m for m in (running, piece["latest"]) if m is not None), default=None)
    starts = batch.sparkSession.createDataFrame(carried, "_file string, _task long, _start timestamp_ntz")
    w = Window.partitionBy("_file", "_task").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.max("prediction_timestamp").over(w)
    return (ordered.join(F.broadcast(starts), ["_file", "_task"], "left")
            .withColumn("_earlier", F.greatest("_start", inside))), running


def live_risk_counts(spark: SparkSession, data_dir: str, late_limit: dt.timedelta = LATE_LIMIT) -> DataFrame:
    """Predictions and distinct patients per risk level and hourly event-time window, from a stream.

    The watermark is exact: a row is dropped only if a row read before it
    was more than ``late_limit`` later in event time. Counted rows are kept
    by month and prediction id, so a copy counts once; a micro-batch reads only
    the months it touches and recounts only their touched windows.
    """
    out = workspace(spark, data_dir, "stream", "live_risk_counts")
    counted, counts, latest = out + "/counted", out + "/counts", out + "/watermark"
    # The order of rows decides which are late, so each row tells its file and when that arrived.
    src = stream_table(spark, data_dir, "predictions").select(
        "id", "patient_id", "prediction_timestamp", "risk_probability", F.col("_metadata.file_path").alias("_file"),
        F.unix_micros("_metadata.file_modification_time").alias("_arrived"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = versions(spark, latest, before=batch_id)
        start_max = seen.agg(F.max("max_time")).first()[0] if seen is not None else None
        marked, new_max = _earlier_max(batch, start_max)
        kept = marked.filter(F.col("_earlier").isNull()
                             | (F.col("_earlier") <= F.col("prediction_timestamp") + F.expr(
                                 f"INTERVAL {int(late_limit.total_seconds())} SECONDS")))
        new = kept.dropDuplicates(["id"]).select(
            "id", "patient_id", F.date_trunc("hour", "prediction_timestamp").cast("timestamp_ntz").alias("window_start"),
            risk_level("risk_probability").alias("level"), F.date_format("prediction_timestamp", "yyyy-MM").alias("month"))
        before = versions(spark, counted, before=batch_id)
        if before is not None:  # copies of a prediction share its time, hence its month
            months = [r["month"] for r in new.select("month").distinct().collect()]
            before = before.filter(F.col("month").isin(months)).select(*new.columns).dropDuplicates(["id"])
            new = new.join(before, "id", "left_anti").select(*new.columns)
        rows = new = add_version(new.repartitionByRange("month", "id"), counted, batch_id, ["month"])
        if before is not None:
            rows = new.unionByName(before.join(new, "window_start", "left_semi").select(*new.columns))
        fresh = (rows.groupBy("window_start", "level")
                 .agg(F.count(F.lit(1)).alias("predictions"), F.count_distinct("patient_id").alias("patients"))
                 .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))
        add_version(fresh, counts, batch_id)
        add_version(spark.createDataFrame([(new_max,)], "max_time timestamp_ntz"), latest, batch_id)

    run_available(src, out + "/checkpoint", merge)
    stored = versions(spark, counts)
    current = spark.createDataFrame([], COUNT_SCHEMA) if stored is None else newest(stored, ["window_start", "level"])
    return current.select(*COUNT_SCHEMA.fieldNames())


SCORED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("patient_id", T.LongType()),
    T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.BooleanType()),
    T.StructField("risk_level", T.StringType()), T.StructField("model", T.StringType())])


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with the saved bundle; invalid ones go to a quarantine with their errors."""
    from clinrisk.models.serving import score_requests
    from clinrisk.models.training import selected_bundle
    b = selected_bundle(spark, data_dir)
    out = workspace(spark, data_dir, "stream", "scored_requests")
    src = R.parse_payload(stream_table(spark, data_dir, "predictions").select("id", "patient_id", "request_payload"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        one = batch.dropDuplicates(["id"]).withColumn("errors", R.validation_errors(F.col("req"), F.col("req_num")))
        sinks.append_new_keys(spark, one.filter(F.size("errors") > 0).select("id", "patient_id", "errors"),
                              out + "/rejected", ["id"])
        scored = score_requests(b, one.filter(F.size("errors") == 0).drop("errors"))
        sinks.append_new_keys(spark, scored, out + "/table", ["id"])

    run_available(src, out + "/checkpoint", merge)
    table = sinks.read_table_if_exists(spark, out + "/table")
    return table.select(*SCORED_SCHEMA.fieldNames()) if table is not None else spark.createDataFrame([], SCORED_SCHEMA)
