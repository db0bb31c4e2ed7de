"""Laws of the approximate and partition-sensitive operators."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from clinrisk.operators import cohorts as C
from clinrisk.operators import quality as Q
from clinrisk.operators import text as TO
from clinrisk.sources.tables import Tables


def test_approx_quantiles_are_actual_values_within_rank_error(spark, sf01):
    valid = Q.valid_chart_values(Tables(spark, sf01).chartevents)
    got = {r["itemid"]: r for r in Q.approx_quantiles(valid, "itemid", "valuenum").collect()}
    values = {}
    for r in valid.collect():
        values.setdefault(r["itemid"], []).append(r["valuenum"])
    for item, vals in values.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        row = got[item]
        assert row["n"] == n
        assert row["p05"] <= row["p50"] <= row["p95"]
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = row[col]
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) > 0
            target = math.ceil(q * n)
            assert min(abs(ranks - target)) <= max(1, 0.001 * n)


def test_daily_patients_are_exact(spark, sf01):
    chart = Tables(spark, sf01).chartevents
    got = {r["chart_date"]: (r["patients"], r["rows"]) for r in Q.daily_patients(chart).collect()}
    want = {r["d"]: (r["p"], r["n"]) for r in chart.groupBy(F.to_date("charttime").alias("d"))
            .agg(F.count_distinct("subject_id").alias("p"), F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf01):
    t = Tables(spark, sf01)
    outs = []
    for n in (1, 7):
        chart = t.chartevents.repartition(n)
        notes = t.noteevents.repartition(n)
        outs.append((sorted(C.vitals_by_item(chart).collect()), sorted(TO.tfidf(notes).collect())))
    for r1, r7 in zip(outs[0][0], outs[1][0]):
        assert r1["subject_id"] == r7["subject_id"]
        for c in r1.asDict():
            assert (r1[c] is None and r7[c] is None) or abs(r1[c] - r7[c]) <= 1e-9 * max(1.0, abs(r1[c]))
    a = {(r["hadm_id"], r["term"]): r["weight"] for r in outs[0][1]}
    b = {(r["hadm_id"], r["term"]): r["weight"] for r in outs[1][1]}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
