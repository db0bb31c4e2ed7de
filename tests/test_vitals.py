"""The vitals table: types and defaults of appended rows, late and re-sent readings, ids that stay. All readings are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from clinrisk.operators import vitals as V
from clinrisk.plans import alert_jobs
from clinrisk.sources.typed import conform
from tests.compare import assert_same, duck

AT = dt.datetime(2131, 1, 31, 23)
SCHEMA = "row_id long, subject_id long, itemid int, charttime timestamp_ntz, valuenum double, error int"
SQL = """
WITH r AS (
  SELECT subject_id, charttime, row_id, valuenum AS v, CASE WHEN itemid IN (211, 220045) THEN 'hr' WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN 'sys'
    WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN 'dia' WHEN itemid = 676 THEN 'temp' WHEN itemid IN (615, 618) THEN 'rr'
    WHEN itemid IN (646, 220277) THEN 'ox' WHEN itemid = 930007 THEN 'pain' END AS m
  FROM chartevents WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND error IS DISTINCT FROM 1
)
SELECT subject_id AS patient_id, charttime AS recorded_at,
  TRY_CAST(round(arg_max(v, row_id) FILTER (m = 'hr')) AS INT) AS heart_rate, TRY_CAST(round(arg_max(v, row_id) FILTER (m = 'sys')) AS INT) AS systolic_bp,
  TRY_CAST(round(arg_max(v, row_id) FILTER (m = 'dia')) AS INT) AS diastolic_bp, TRY_CAST(round(arg_max(v, row_id) FILTER (m = 'temp'), 2) AS DECIMAL(4, 2)) AS temperature,
  TRY_CAST(round(arg_max(v, row_id) FILTER (m = 'rr')) AS INT) AS respiratory_rate, TRY_CAST(round(arg_max(v, row_id) FILTER (m = 'ox'), 2) AS DECIMAL(5, 2)) AS oxygen_saturation,
  TRY_CAST(round(arg_max(v, row_id) FILTER (m = 'pain')) AS INT) AS pain_level
FROM r WHERE m IS NOT NULL GROUP BY ALL
"""


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vitals"


def load(spark, path, *readings):
    return V.append_vitals(spark, V.vitals_by_time(spark.createDataFrame(readings, SCHEMA)), path)


def test_types_round_and_values_that_do_not_fit_are_null(spark):
    rows = load(spark, fresh(), (1, 5, 211, AT, 80.5, None), (2, 5, 676, AT, 36.625, 0), (3, 5, 220277, AT, 98.0, 0), (4, 5, 930007, AT, -0.5, 0),
                (5, 5, 51, AT, 1e12, 0), (6, 6, 676, AT, 104.0, 0), (7, 7, 211, AT, None, 0), (8, 7, 211, AT, float("nan"), 0), (9, 7, 211, AT, 70.0, 1), (10, 7, 1, AT, 1.0, 0))
    found = {r["patient_id"]: r for r in rows.collect()}
    assert rows.dtypes[0] == ("id", "bigint") and [t for _, t in rows.dtypes[3:10]] == list(V.MEASURES.values())
    assert tuple(found[5])[3:] == (81, None, None, Decimal("36.63"), None, Decimal("98.00"), -1, None)
    assert set(found) == {5, 6} and found[6]["temperature"] is None


def test_missing_columns_get_their_defaults(spark):
    rows = conform(spark.createDataFrame([(5, None, "x")], "patient_id int, heart_rate double, other string"), V.COLUMNS).first()
    assert rows["patient_id"] == 5 and rows["heart_rate"] is None and rows["recorded_by"] is None
    assert abs(rows["recorded_at"] - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(days=1)
    supplied = conform(spark.createDataFrame([(None,)], "recorded_at timestamp_ntz"), V.COLUMNS).first()
    assert supplied["recorded_at"] is None


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_into_runs_gives_one_table_and_ids_stay(spark, seed):
    r = random.Random(seed)
    readings = [(i, r.randrange(4), r.choice([211, 220045, 51, 676, 646]), AT + dt.timedelta(hours=r.randrange(4)), float(r.randrange(40, 99)), None) for i in range(80)]
    whole = load(spark, fresh(), *readings)
    path, ids = fresh(), {}
    mixed = r.sample(readings, len(readings)) + r.choices(readings, k=20)  # late and re-sent
    for start in range(0, len(mixed), 35):
        for row in load(spark, path, *mixed[start : start + 35]).collect():
            key = row["patient_id"], row["recorded_at"]
            assert ids.setdefault(key, row["id"]) == row["id"] > 0
    assert len(set(ids.values())) == len(ids)
    again = load(spark, path, *readings)
    assert sorted(tuple(row)[1:] for row in again.collect()) == sorted(tuple(row)[1:] for row in whole.collect())
    n = spark.read.parquet(path).count()
    load(spark, path, *readings)
    assert spark.read.parquet(path).count() == n


def test_job_equals_sql_and_a_rerun_adds_nothing(spark, sf01):
    once = alert_jobs.load_patient_vitals(spark, sf01)
    assert_same(once.drop("id", "recorded_by"), duck(sf01), SQL, "load_patient_vitals")
    ids = sorted(once.select("id", "patient_id", "recorded_at").collect())
    again = alert_jobs.load_patient_vitals(spark, sf01)
    assert ids == sorted(again.select("id", "patient_id", "recorded_at").collect())
    assert again.select("id").distinct().count() == len(ids)
