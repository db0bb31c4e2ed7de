"""Declared schemas and readers for the hospital and application tables.

Every table is read with its declared schema, so that a drifting file fails
fast instead of silently changing types, and Parquet scans get column pruning
and predicate pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
_P = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", _L), ("gender", _S), ("dob", _TS), ("dod", _TS),
        ("expire_flag", _I)),
    "admissions": _schema(
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS),
        ("dischtime", _TS), ("deathtime", _TS), ("admission_type", _S),
        ("admission_location", _S), ("discharge_location", _S),
        ("insurance", _S), ("language", _S), ("religion", _S),
        ("marital_status", _S), ("ethnicity", _S), ("edregtime", _TS),
        ("edouttime", _TS), ("diagnosis", _S), ("hospital_expire_flag", _I),
        ("has_chartevents_data", _I)),
    "icustays": _schema(
        ("icustay_id", _L), ("subject_id", _L), ("hadm_id", _L),
        ("dbsource", _S), ("first_careunit", _S), ("last_careunit", _S),
        ("first_wardid", _I), ("last_wardid", _I), ("intime", _TS),
        ("outtime", _TS)),
    "diagnoses_icd": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("seq_num", _I),
        ("icd9_code", _S)),
    "chartevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L),
        ("icustay_id", _L), ("itemid", _I), ("charttime", _TS),
        ("storetime", _TS), ("value", _S), ("valuenum", _D),
        ("valueuom", _S), ("warning", _I), ("error", _I)),
    "labevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _I),
        ("charttime", _TS), ("value", _S), ("valuenum", _D),
        ("valueuom", _S), ("flag", _S)),
    "d_items": _schema(
        ("itemid", _I), ("label", _S), ("abbreviation", _S), ("dbsource", _S),
        ("linksto", _S), ("category", _S), ("unitname", _S)),
    "d_labitems": _schema(
        ("itemid", _I), ("label", _S), ("fluid", _S), ("category", _S),
        ("loinc_code", _S)),
    "noteevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L),
        ("chartdate", _DATE), ("charttime", _TS), ("storetime", _TS),
        ("category", _S), ("description", _S), ("cgid", _L), ("iserror", _S),
        ("text", _S)),
    "predictions": _schema(
        ("id", _L), ("patient_id", _L), ("clinician_id", _L),
        ("prediction_timestamp", _TS), ("risk_probability", _P),
        ("risk_level", _S), ("prediction_result", _B),
        ("confidence_score", _P), ("model_version", _S),
        ("request_payload", _S), ("is_correct", _B), ("notes", _S)),
    "chat_messages": _schema(
        ("id", _L), ("conversation_id", _L), ("sender_id", _L),
        ("message_text", _S), ("sent_at", _TS), ("message_type", _S),
        ("metadata", _S), ("intent", _S)),
    "alert_log": _schema(
        ("log_id", _L), ("alert_id", _L), ("patient_id", _L),
        ("alert_type", _S), ("severity", _S), ("message", _S),
        ("event_time", _TS), ("action", _S), ("actor_id", _L),
        ("resolution_status", _S)),
    "alert_acks": _schema(
        ("ack_id", _L), ("chart_row_id", _L), ("lab_row_id", _L), ("prediction_id", _L),
        ("acknowledged_at", _TS), ("acknowledged_by", _L)),
}

# Small, fixed-size dictionaries that are safe to broadcast.
DICTIONARIES = ("d_items", "d_labitems")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy, cached-by-name access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]
