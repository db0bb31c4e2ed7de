"""Alert and ingestion jobs: batch alert sweep, alert-state merge, curated measurement tables."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.operators import alerts as A
from clinrisk.operators import vitals as V
from clinrisk.session import workspace
from clinrisk.sources import ingest, sinks
from clinrisk.sources.tables import Tables
from clinrisk.streaming.tables import add_version, newest, versions


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical vitals, high-risk predictions and abnormal labs as pending alerts, appended to the alerts table."""
    t = Tables(spark, data_dir)
    alerts = A.threshold_alerts(t.chartevents, t.predictions, t.labevents)
    sinks.append_new_keys(spark, alerts, workspace(spark, data_dir, "tables", "alerts"), ["alert_type", "source_id"])
    return spark.read.parquet(workspace(spark, data_dir, "tables", "alerts")).select(*A.ALERT_COLUMNS)


def alert_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the alert event log into the current alert table (one row per alert).

    The stored state is mergeable (min / max / or per field), so merging the
    same events again, or events in another order or batching, gives the
    same table. Only alerts that an event changed are written.
    """
    base = workspace(spark, data_dir, "tables", "alert_state")
    partial = A.alert_partials(Tables(spark, data_dir).alert_log)
    _save_changes(spark, base, ["alert_id"], lambda current: A.merge_partials(
        partial if current is None else partial.unionByName(current.join(partial, "alert_id", "left_semi"))))
    return A.alert_view(newest(versions(spark, base), ["alert_id"]))


def _save_changes(spark: SparkSession, base: str, key: list[str], update: Callable[[DataFrame | None], DataFrame]) -> None:
    """Write the rows of ``update`` that differ from the table at ``base``, which it gets, or None the first time."""
    stored = versions(spark, base)
    current = None if stored is None else newest(stored, key)
    rows = update(current)
    add_version(rows if current is None else rows.subtract(current.select(*rows.columns)), base, int(time.time() * 1e6))


def acknowledge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch alert table with staff acknowledgements applied; the first acknowledgement of an alert counts."""
    base = workspace(spark, data_dir, "tables", "acknowledged_alerts")
    key = ["alert_type", "source_id"]
    alerts, acks = threshold_alerts(spark, data_dir), Tables(spark, data_dir).alert_acks

    def acknowledged(known: DataFrame | None) -> DataFrame:
        return A.acknowledge(alerts if known is None else alerts.join(known.select(*key, "acknowledged_at", "acknowledged_by"), key, "left"), acks)

    _save_changes(spark, base, key, acknowledged)
    return newest(versions(spark, base), key)


def ingest_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated chart measurements by chart date: valid rows once per row_id; invalid rows quarantined."""
    t = Tables(spark, data_dir)
    return ingest.ingest(spark, t.chartevents, t.d_items, workspace(spark, data_dir, "curated", "chartevents"),
                         workspace(spark, data_dir, "quarantine", "chartevents"), dedupe_copies=True)


def ingest_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated lab results by chart date with a numeric flag; invalid rows quarantined."""
    t = Tables(spark, data_dir)
    return ingest.ingest(spark, t.labevents, t.d_labitems, workspace(spark, data_dir, "curated", "labevents"),
                         workspace(spark, data_dir, "quarantine", "labevents"), dedupe_copies=False,
                         extra={"is_numeric": F.col("valuenum").isNotNull()})


def load_patient_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the application's vitals table up to date with the charted readings: one row per patient and time."""
    readings = V.vitals_by_time(Tables(spark, data_dir).chartevents)
    return V.append_vitals(spark, readings, workspace(spark, data_dir, "tables", "patient_vitals"))


def critical_vital_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the critical-vital stream: one alert per distinct row_id."""
    return A.critical_vital_alerts(Tables(spark, data_dir).chartevents)


def trend_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the trend stream over the whole predictions table."""
    return A.trend_alerts(Tables(spark, data_dir).predictions)
