"""Boundary cases of the row rules, on small rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from clinrisk.functions import clinical as K
from clinrisk.functions import requests as R
from clinrisk.functions import text as TX
from clinrisk.operators import evaluation as E
from clinrisk.operators import predictions as P


def one_col(spark, values, typ="double"):
    cast = float if typ == "double" else (lambda x: x)
    return spark.createDataFrame([(i, None if v is None else cast(v)) for i, v in enumerate(values)],
                                 f"i int, v {typ}")


def col_values(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_age_group_open_ended(spark):
    df = one_col(spark, [0, 30, 30.5, 65, 100, 101, None])
    assert col_values(df, K.age_group("v")) == [0, 0, 1, 2, 4, 4, None]


def test_flags_and_sirs_are_inclusive_differently(spark):
    df = spark.createDataFrame([(38.0, 90.0, 20.0, 12.0)], "temperature double, heart_rate double, "
                               "respiratory_rate double, wbc double")
    r = df.select(K.temp_abnormal(), K.hr_abnormal(), K.rr_abnormal(), K.sirs_score()).first()
    assert list(r) == [0, 0, 0, 4]


def test_platelet_score(spark):
    df = one_col(spark, [150, 149, 100, 50, 20, 19])
    assert col_values(df, K.platelet_score("v")) == [0, 1, 1, 2, 3, 4]
    assert col_values(one_col(spark, [None]), F.coalesce(K.platelet_score("v"), F.lit(0))) == [0]


def test_creatinine_and_bilirubin_gap_free(spark):
    assert col_values(one_col(spark, [1.19, 1.2, 1.95, 3.45, 5.0, 5.01]), K.creatinine_score("v")) == [0, 1, 2, 3, 4, 4]
    assert col_values(one_col(spark, [1.95, 5.95, 11.95, 12.0, None]), K.bilirubin_score("v")) == [2, 3, 4, 4, 0]


def test_qsofa_without_mental_status(spark):
    df = spark.createDataFrame([(22.0, 100.0)], "respiratory_rate double, systolic_bp double")
    cols = K.clinical_feature_columns(df.columns)
    assert df.select(cols["qsofa_score"]).first()[0] == 2


def test_risk_bands(spark):
    df = one_col(spark, [0.3, 0.4, 0.7])
    assert col_values(df, K.risk_level("v")) == ["Medium Risk", "Medium Risk", "High Risk"]
    assert col_values(df, K.triage_level("v")) == ["Low", "Medium", "High"]
    assert col_values(df, K.triage_confidence("v")) == ["Medium", "Low", "Medium"]


def test_whole_years_birthday_rules(spark):
    df = spark.createDataFrame([
        (0, "2000-02-29 00:00:00", "2001-02-28 00:00:00", 0),
        (1, "2000-02-29 00:00:00", "2001-03-01 00:00:00", 1),
        (2, "2000-03-01 10:00:00", "2001-03-01 09:00:00", 0),
        (3, "2001-03-01 10:00:00", "2000-03-01 09:00:00", -1),
        (4, "1836-05-01 00:00:00", "2136-01-01 00:00:00", 299),
    ], "i int, s string, e string, want int")
    got = df.select("want", K.whole_years(F.col("s").cast("timestamp_ntz"), F.col("e").cast("timestamp_ntz"))).collect()
    assert all(r[0] == r[1] for r in got)


def test_key_uniform_matches_md5(spark):
    import hashlib
    u = spark.range(1).select(K.key_uniform(F.lit(123))).first()[0]
    h = hashlib.md5(b"42:123").hexdigest()
    assert u == int(h[:8], 16) / 2 ** 32


def predictions_frame(spark, payloads):
    rows = [(i, 1, None, "2131-01-01 00:00:00", 0.5, None, True, None, "m", p, None, None)
            for i, p in enumerate(payloads)]
    schema = ("id long, patient_id long, clinician_id long, prediction_timestamp string, risk_probability double, "
              "risk_level string, prediction_result boolean, confidence_score double, model_version string, "
              "request_payload string, is_correct boolean, notes string")
    return (spark.createDataFrame(rows, schema)
            .withColumn("prediction_timestamp", F.col("prediction_timestamp").cast("timestamp_ntz"))
            .withColumn("risk_probability", F.col("risk_probability").cast("decimal(5,4)")))


def test_validation_errors_basic_and_strict(spark):
    # Requests made up for the test: an empty age string, an out-of-range heart rate, a cut-off payload.
    payloads = [json.dumps({"age": "", "heart_rate": 251, "temperature": 45}),
                json.dumps({"age": 50, "heart_rate": "80", "temperature": " 37.5", "respiratory_rate": 70,
                            "wbc": "n/a"}),
                '{"age": 50, "heart_rate": 8']
    df = predictions_frame(spark, payloads)
    basic = {r["id"]: r["errors"] for r in P.validate_records(df).collect()}
    assert basic[0] == ["age missing", "age not a number", "heart_rate out of range", "respiratory_rate missing"]
    assert basic[1] == []
    assert basic[2] == ["age missing", "heart_rate missing", "temperature missing", "respiratory_rate missing"]
    strict = {r["id"]: r["errors"] for r in P.validate_records(df, strict=True).collect()}
    assert strict[0] == ["age missing", "heart_rate out of range", "respiratory_rate missing"]
    assert strict[1] == ["respiratory_rate out of range", "wbc not a number"]


def test_request_features_of_empty_record_use_defaults(spark):
    # Only the required fields, with default values; everything else absent.
    df = predictions_frame(spark, [json.dumps({"age": 50, "heart_rate": 80, "temperature": 37,
                                               "respiratory_rate": 18})])
    r = P.request_features(df).first()
    assert abs(r["map"] - 93.333333333) < 1e-6
    assert r["age_group"] == 1
    assert all(r[c] == 0 for c in ("hr_abnormal", "temp_abnormal", "rr_abnormal", "wbc_abnormal",
                                   "lactate_abnormal", "qsofa_score", "sirs_score", "meets_sirs"))


def test_number_parsing(spark):
    df = spark.createDataFrame([(" 12.5",), ("n/a",), ("",), ("1e2",), ("nan",), (None,)], "t string")
    assert [r[0] for r in df.select(R.to_number("t")).collect()] == [12.5, None, None, 100.0, None, None]


def test_metrics_example(spark):
    df = spark.createDataFrame([("m", False, 0.1), ("m", False, 0.4), ("m", True, 0.35), ("m", True, 0.8)],
                               "model_version string, label boolean, score double")
    df = df.withColumn("predicted", F.col("score") >= 0.5)
    m = E.binary_metrics(df, ["model_version"]).first()
    assert m["accuracy"] == 0.75 and m["precision"] == 1.0 and m["recall"] == 0.5
    assert abs(m["f1"] - 2 / 3) < 1e-12 and abs(m["roc_auc"] - 0.75) < 1e-12
    assert abs(E.roc_curve(df, ["model_version"]).first()["area"] - 0.75) < 1e-12
    assert abs(E.pr_curve(df, ["model_version"]).first()["area"] - 19 / 24) < 1e-12


def test_calibration_bins(spark):
    df = spark.createDataFrame([("m", True, 0.3, True), ("m", False, 1.0, True)],
                               "model_version string, label boolean, score double, predicted boolean")
    assert sorted(r["bin"] for r in E.calibration(df, ["model_version"]).collect()) == [3, 9]


def test_text_rules(spark):
    # Chat and note snippets made up for the test.
    df = spark.createDataFrame([(0, "The WBC-count is 14!"), (1, "chills"), (2, "fever for 3 days, 120 bpm"),
                                (3, "Hi there"), (4, "his sign"), (5, None)], "i int, t string")
    assert col_values(df.filter("i = 0"), F.array_join(TX.clean_tokens("t"), " ")) == ["wbccount"]
    intents = col_values(df, TX.rule_intent("t"))
    assert intents == ["general_query", "general_query", "general_query", "greeting", "symptoms", "general_query"]
    r = df.filter("i = 2").select(TX.contained_words("t", TX.SYMPTOM_STEMS).alias("s"),
                                  TX.value_unit_matches("t", TX.MEASUREMENT_UNITS).alias("m"),
                                  TX.value_unit_matches("t", TX.TIME_UNITS).alias("p")).first()
    assert r["s"] == ["fever"]
    assert [(x["value"], x["unit"]) for x in r["m"]] == [("120", "bpm")]
    assert [(x["value"], x["unit"]) for x in r["p"]] == [("3", "days")]


def test_sanitize(spark):
    # Made-up note text with a tag, symbols and surrounding white space.
    df = spark.createDataFrame([("\t <b>Temp</b> 38° → µg naïve!\n",)], "t string")
    assert df.select(TX.sanitize("t")).first()[0] == "Temp 38  µg naïve!"
    long = spark.createDataFrame([("a" * 10005,)], "t string")
    out = long.select(TX.sanitize("t")).first()[0]
    assert len(out) == 10003 and out.endswith("...")


@pytest.mark.parametrize("p,level", [(0.0, "Low Risk"), (0.29999, "Low Risk"), (0.7, "High Risk")])
def test_risk_level_edges(spark, p, level):
    assert spark.range(1).select(K.risk_level(F.lit(p))).first()[0] == level
