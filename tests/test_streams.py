"""Streams equal their batch rules, survive a restart without loss or repeats, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinrisk.operators import alerts as A
from clinrisk.plans import alert_jobs
from clinrisk.session import workspace
from clinrisk.sources.tables import Tables
from clinrisk.streaming import jobs as SJ

TABLES = ("chartevents", "predictions", "d_items", "d_labitems", "labevents", "alert_log")


@pytest.fixture()
def landing(sf01):
    """A data folder whose chart and prediction tables are landing folders holding the first half of the rows."""
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    halves = {}
    for t in TABLES:
        table = pq.read_table(os.path.join(sf01, f"{t}.parquet"))
        if t in ("chartevents", "predictions"):
            os.makedirs(os.path.join(d, f"{t}.parquet"))
            half = table.num_rows // 2
            pq.write_table(table.slice(0, half), os.path.join(d, f"{t}.parquet", "part-0.parquet"))
            halves[t] = table.slice(half)
        else:
            pq.write_table(table, os.path.join(d, f"{t}.parquet"))
    return d, halves


def add_second_half(d, halves):
    for t, rest in halves.items():
        pq.write_table(rest, os.path.join(d, f"{t}.parquet", "part-1.parquet"))


def test_critical_vital_stream_restarts_without_loss_or_repeats(spark, landing):
    d, halves = landing
    first = SJ.critical_vital_alerts_stream(spark, d).count()
    add_second_half(d, halves)
    out = SJ.critical_vital_alerts_stream(spark, d)
    assert out.count() == out.select("row_id").distinct().count()
    batch = A.critical_vital_alerts(Tables(spark, d).chartevents)
    assert out.count() == batch.count() >= first
    assert sorted(out.collect()) == sorted(batch.select(*out.columns).collect())


def test_trend_stream_equals_batch_after_late_rows(spark, landing):
    d, halves = landing
    SJ.trend_alerts(spark, d).count()
    add_second_half(d, halves)
    out = SJ.trend_alerts(spark, d)
    batch = A.trend_alerts(Tables(spark, d).predictions)
    cols = ["patient_id", "id", "risk_probability", "previous_probability", "first_probability"]
    assert sorted(out.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_live_counts_are_the_same_in_one_or_two_runs(spark, landing, sf01):
    d, halves = landing
    SJ.live_risk_counts(spark, d).count()
    add_second_half(d, halves)
    two_runs = SJ.live_risk_counts(spark, d)
    one_run = SJ.live_risk_counts(spark, sf01)
    assert sorted(two_runs.collect()) == sorted(one_run.collect())


def test_live_counts_take_many_files_at_once_in_the_order_of_their_arrival(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(d, "predictions.parquet"))
    # Made up for the test: the largest file arrives second, with rows 19 days late, and names don't follow the arrival.
    files = {"z": [20], "m": [1] * 500, "a": [21, 18, 16]}
    first_id = 0
    for arrived, (name, days) in enumerate(files.items()):
        ids = list(range(first_id, first_id + len(days)))
        first_id += len(days)
        path = os.path.join(d, "predictions.parquet", f"{name}.parquet")
        pq.write_table(pa.table({"id": ids, "patient_id": ids, "prediction_timestamp": pa.array([dt.datetime(2130, 1, day) for day in days], pa.timestamp("us")),
                                 "risk_probability": pa.array([Decimal("0.5000")] * len(days), pa.decimal128(5, 4))}), path)
        os.utime(path, (1_700_000_000 + arrived, 1_700_000_000 + arrived))
    counts = SJ.live_risk_counts(spark, d)
    assert sorted((r["window_start"].day, r["predictions"]) for r in counts.collect()) == [(18, 1), (20, 1), (21, 1)]
    assert len(os.listdir(workspace(spark, d, "stream", "live_risk_counts", "counts"))) == 1


def test_alert_merge_and_ingest_reruns_add_nothing(spark, sf01):
    a1 = alert_jobs.alert_state_merge(spark, sf01).collect()
    a2 = alert_jobs.alert_state_merge(spark, sf01).collect()
    assert sorted(a1) == sorted(a2)
    c1 = alert_jobs.ingest_chart_events(spark, sf01).count()
    c2 = alert_jobs.ingest_chart_events(spark, sf01).count()
    assert c1 == c2
    l1 = alert_jobs.ingest_lab_events(spark, sf01)
    assert l1.count() == alert_jobs.ingest_lab_events(spark, sf01).count()
    assert l1.filter(F.col("is_numeric") != F.col("valuenum").isNotNull()).count() == 0


def test_alert_merge_is_order_independent(spark, sf01):
    events = Tables(spark, sf01).alert_log
    whole = A.alert_view(A.merge_partials(A.alert_partials(events)))
    early = events.filter(F.col("log_id") % 2 == 0)
    late = events.filter(F.col("log_id") % 2 == 1)
    parts = A.merge_partials(A.alert_partials(late).unionByName(A.alert_partials(early)))
    assert sorted(A.alert_view(parts).collect()) == sorted(whole.collect())
