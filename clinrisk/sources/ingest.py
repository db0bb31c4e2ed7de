"""Ingestion of raw measurement files into curated tables partitioned by chart date.

Raw rows are read with the declared schema, invalid rows go to a quarantine
with a reason, NaN values become NULL, and valid rows are merged into the
curated table by key: rows whose key is already present are skipped, so a
rerun over the same files adds nothing and new files only add new rows. The
existing rows are first narrowed to the dates present in the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions.clinical import nan_to_null
from clinrisk.sources import sinks


def with_reasons(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid row, else why it is rejected (first failing check)."""
    items = dictionary.select(F.col("itemid").alias("_item")).distinct()
    j = raw.join(items, raw["itemid"] == items["_item"], "left")
    reason = (F.when(F.col("subject_id").isNull(), "missing subject_id")
              .when(F.col("itemid").isNull(), "missing itemid")
              .when(F.col("charttime").isNull(), "missing charttime")
              .when(F.col("_item").isNull(), "unknown itemid"))
    return j.withColumn("reason", reason).drop("_item")


def ingest(spark: SparkSession, raw: DataFrame, dictionary: DataFrame, curated_path: str, quarantine_path: str,
           dedupe_copies: bool, extra: dict | None = None) -> DataFrame:
    checked = with_reasons(raw, dictionary).withColumn("valuenum", nan_to_null("valuenum"))
    bad = checked.filter(F.col("reason").isNotNull())
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    if dedupe_copies:
        good = good.dropDuplicates(["row_id"])
    good = good.withColumns(extra or {}).withColumn("chart_date", F.to_date("charttime"))
    sinks.append_new_keys(spark, bad.dropDuplicates(["row_id", "reason"]), quarantine_path, ["row_id", "reason"])
    existing = sinks.read_table_if_exists(spark, curated_path)
    new = good
    if existing is not None:
        same_dates = existing.select("chart_date", "row_id").join(good.select("chart_date").distinct(), "chart_date", "left_semi")
        new = good.join(same_dates, ["chart_date", "row_id"], "left_anti")
    # Range-partitioning on (chart_date, row_id) gives each task a contiguous run of dates, so a date is
    # written as one or a few files, while a very large date is still split across tasks.
    (new.repartitionByRange("chart_date", "row_id").write.mode("append")
     .option("maxRecordsPerFile", 5_000_000).partitionBy("chart_date").parquet(curated_path))
    return spark.read.parquet(curated_path)
