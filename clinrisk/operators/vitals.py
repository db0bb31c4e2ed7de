"""The application's table of bedside vitals, kept up to date from charted readings.

The stored table is a log of versions. A row remembers which reading each of its measures comes from, and the reading with
the greatest row id counts, so versions merge in any order and re-sent readings change nothing. A row gets its id when its
patient and time first appear; later versions carry the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.operators import measurements as M
from clinrisk.operators.transforms import global_index
from clinrisk.sources.sinks import read_table_if_exists
from clinrisk.sources.typed import TableColumn, conform, fitted

MEASURES = {"heart_rate": "int", "systolic_bp": "int", "diastolic_bp": "int", "temperature": "decimal(4,2)", "respiratory_rate": "int",
            "oxygen_saturation": "decimal(5,2)", "pain_level": "int"}
COLUMNS = (TableColumn("id", "bigint"), TableColumn("patient_id", "bigint"), TableColumn("recorded_at", "timestamp_ntz", F.localtimestamp),
           *[TableColumn(name, kind) for name, kind in MEASURES.items()], TableColumn("recorded_by", "bigint"))
ITEMS = {**{name: config.ALERT_VITAL_ITEMS["spo2" if name == "oxygen_saturation" else name] for name in MEASURES if name != "pain_level"},
         "pain_level": config.PAIN_LEVEL_ITEMS}
_KEY = ["patient_id", "recorded_at"]


def vitals_by_time(chartevents: DataFrame) -> DataFrame:
    """One row per patient and time with any usable reading; each measure is a struct of the reading's row id and fitted value."""
    rows = M.valid_values(chartevents.filter(F.col("itemid").isin(M.all_ids(ITEMS))))
    latest = [F.max(F.when(F.col("itemid").isin(list(ITEMS[name])), F.struct("row_id", F.col("valuenum").alias("value")))).alias(name) for name in MEASURES]
    found = rows.groupBy(F.col("subject_id").alias("patient_id"), F.col("charttime").alias("recorded_at")).agg(*latest)
    return found.withColumns({name: F.when(F.col(name).isNotNull(), F.struct(F.col(f"{name}.row_id"), fitted(F.col(f"{name}.value"), kind).alias("value")))
                              for name, kind in MEASURES.items()})


def merged(versions: DataFrame) -> DataFrame:
    """The current row of every patient and time, measures still with their row ids."""
    return versions.groupBy(*_KEY).agg(F.min("id").alias("id"), *[F.max(name).alias(name) for name in MEASURES])


def as_table(rows: DataFrame) -> DataFrame:
    """Merged rows with the columns and types of the vitals table."""
    return conform(rows.withColumns({name: F.col(f"{name}.value") for name in MEASURES}), COLUMNS)


def append_vitals(spark: SparkSession, vitals: DataFrame, path: str) -> DataFrame:
    """Add new and changed rows of ``vitals`` to the table at ``path``; returns the whole table.

    Versions are stored by month, and only months that occur in ``vitals`` are compared. A version is written if it is new
    or one of its measures comes from a later reading than the stored one, so a rerun writes nothing.
    """
    month = F.date_format("recorded_at", "yyyy-MM").alias("month")
    vitals = vitals.withColumn("month", month)
    known = read_table_if_exists(spark, path)
    last_id = 0
    if known is not None:
        last_id = known.agg(F.max("id")).first()[0] or 0
        months = [r["month"] for r in vitals.select("month").distinct().collect()]
        stored = merged(known.filter(F.col("month").isin(months)).drop("month")).select(
            *_KEY, F.col("id").alias("_id"), *[F.col(f"{name}.row_id").alias(f"_{name}") for name in MEASURES])
        vitals = vitals.join(stored, _KEY, "left")
        later = [F.coalesce(F.col(f"{name}.row_id") > F.coalesce(f"_{name}", F.lit(-1)), F.lit(False)) for name in MEASURES]
        changed = vitals.filter(F.col("_id").isNotNull() & F.greatest(*later)).select(F.col("_id").alias("id"), *_KEY, *MEASURES, "month")
        vitals = vitals.filter(F.col("_id").isNull())
    new = global_index(vitals.select(*_KEY, *MEASURES, "month"), _KEY, "id").withColumn("id", F.col("id") + last_id + 1)
    versions = new if known is None else new.unionByName(changed)
    versions.repartitionByRange("month", *_KEY).write.mode("append").partitionBy("month").parquet(path)
    return as_table(merged(spark.read.schema(versions.schema).parquet(path)))
