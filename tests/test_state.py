"""State tables survive repeated micro-batches; jobs return what they saved; fitted values are exact."""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile

import pytest

from clinrisk.operators import alerts as A
from clinrisk.operators import predictions as P
from clinrisk.operators.transforms import exact_medians
from clinrisk.plans import alert_jobs, model_jobs, transform_jobs
from clinrisk.sources.tables import Tables
from clinrisk.streaming import jobs as SJ
from clinrisk.streaming import tables as ST


def test_a_repeated_batch_starts_from_what_earlier_batches_left(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = lambda *x: spark.createDataFrame(x, "k long, v long")
    assert ST.versions(spark, base) is None
    ST.add_version(rows((1, 10), (2, 20)), base, 0)
    for _ in range(2):  # the second time as after a stop between writing and committing
        before = ST.newest(ST.versions(spark, base, before=1), ["k"])
        assert sorted(map(tuple, before.collect())) == [(1, 10), (2, 20)]
        ST.add_version(before.where("k = 1").selectExpr("k", "v + 1 AS v"), base, 1)
    assert sorted(map(tuple, ST.newest(ST.versions(spark, base), ["k"]).collect())) == [(1, 11), (2, 20)]


@pytest.mark.parametrize("job, key", [("trend_alerts", "id"), ("live_risk_counts", "window_start")])
def test_stream_result_survives_a_stop_before_the_commit(spark, sf01, monkeypatch, job, key):
    """The first attempt fails after its state is written; the restart gives what an undisturbed run gives."""
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    Tables(spark, sf01).predictions.limit(400).coalesce(1).write.parquet(f"{source}/predictions.parquet")
    run = SJ.run_available

    def stopped(stream, checkpoint, merge):
        def fail_after(batch, batch_id):
            merge(batch, batch_id)
            raise RuntimeError("stopped before the commit")
        run(stream, checkpoint, fail_after)

    monkeypatch.setattr(SJ, "run_available", stopped)
    with pytest.raises(Exception, match="stopped before the commit"):
        getattr(SJ, job)(spark, source)
    monkeypatch.setattr(SJ, "run_available", run)
    again = getattr(SJ, job)(spark, source)
    if job == "trend_alerts":
        expected = A.trend_alerts(Tables(spark, source).predictions).select(*again.columns)
        assert sorted(again.collect()) == sorted(expected.collect())
    else:
        assert 0 < again.count() == again.select(key, "level").distinct().count()
        assert again.agg({"predictions": "sum"}).first()[0] <= Tables(spark, source).predictions.select("id").distinct().count()


def test_exact_medians(spark):
    values = {"a": [1.0, 2.0, 3.0, 4.0], "b": [5.0, 5.0, 5.0, -1.0], "c": [None, 7.0, None, 9.5], "d": [None] * 4}
    df = spark.createDataFrame(list(zip(*values.values(), strict=True)), "a double, b double, c double, d double")
    expected = {c: statistics.median(x for x in v if x is not None) if any(x is not None for x in v) else None for c, v in values.items()}
    assert exact_medians(df, list(values)) == expected
    assert exact_medians(df.limit(0), ["a"]) == {"a": None}


def test_encoded_columns_can_be_written(spark, sf01):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/encoded"
    encoded = transform_jobs.encode_by_cardinality(spark, sf01)
    encoded.write.parquet(path)
    assert spark.read.parquet(path).columns == encoded.columns


def test_recent_patients_keep_their_order_without_a_broadcast(spark, sf01):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    t = Tables(spark, sf01)
    times = [r["prediction_timestamp"] for r in P.recent_patients(t.patients, t.predictions).collect()]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(times) == 10 and times == sorted(times, reverse=True)


def test_first_acknowledgement_wins_in_any_order(spark):
    at = lambda hour: dt.datetime(2131, 1, 1, hour)
    alerts = spark.createDataFrame([("CRITICAL_VITAL", 1, "pending"), ("LAB_ABNORMALITY", 1, "pending"), ("HIGH_RISK_PREDICTION", 5, "pending")],
                                   "alert_type string, source_id long, status string")
    log = [(1, 1, None, None, at(3), 7), (2, 1, None, None, at(2), None), (3, 1, None, None, at(2), 9), (4, None, None, 99, at(1), 7), (5, None, 1, None, at(4), None)]
    acks = lambda rows: spark.createDataFrame(rows, "ack_id long, chart_row_id long, lab_row_id long, prediction_id long, acknowledged_at timestamp_ntz, acknowledged_by long")
    expected = [("CRITICAL_VITAL", 1, at(2), 9, "acknowledged"), ("HIGH_RISK_PREDICTION", 5, None, None, "pending"), ("LAB_ABNORMALITY", 1, at(4), None, "acknowledged")]
    in_parts = A.acknowledge(A.acknowledge(alerts, acks(log[2:])), acks(log[:2]))
    for found in (A.acknowledge(alerts, acks(log)), in_parts):
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected


def test_acknowledging_again_changes_nothing(spark, sf01):
    once = alert_jobs.acknowledge_alerts(spark, sf01).collect()
    assert sorted(once, key=str) == sorted(alert_jobs.acknowledge_alerts(spark, sf01).collect(), key=str)
    assert {r["status"] for r in once} == {"acknowledged", "pending"}


def test_scores_of_a_new_training_run_are_saved(spark, sf01, monkeypatch):
    first = model_jobs.score_admissions(spark, sf01).count()
    assert first == Tables(spark, sf01).admissions.select("hadm_id").distinct().count()
    monkeypatch.setattr(model_jobs.TRN, "latest_run", lambda *_: 1)
    assert model_jobs.score_admissions(spark, sf01).count() == first
