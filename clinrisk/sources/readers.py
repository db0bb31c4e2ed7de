"""Readers for the other formats hospital extracts arrive in: CSV, JSON records and JDBC.

Each returns a DataFrame with the declared schema of ``clinrisk.sources.tables``,
so every job runs unchanged on tables from any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinrisk.sources.tables import SCHEMAS


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Lower-case column names, then every declared column cast with ``try_cast`` (bad text becomes NULL)."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    have = set(lowered.columns)
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in have:
            src = F.col(f.name)
            if isinstance(f.dataType, T.DoubleType):
                src = F.when(F.lower(F.trim(src.cast("string"))) != "nan", src)
            cols.append(src.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return lowered.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str, partitions: int | None = None) -> DataFrame:
    """A table from CSV files with a header (any case, gzip allowed), conformed to the declared schema.

    Every column is read as text and cast with ``try_cast``. Gzip files do not
    split, so the result is repartitioned to spread the rows.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    out = _conform(raw, name)
    n = partitions or spark.sparkContext.defaultParallelism
    return out.repartition(n)


def read_json_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table from JSON-lines records whose numbers may arrive as strings; conformed to the declared schema."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[name].fields])
    raw = spark.read.schema(text_schema).option("mode", "PERMISSIVE").json(path)
    return _conform(raw, name)


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A table read from a database in ``num_partitions`` parallel range queries on ``partition_column``."""
    raw = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                          numPartitions=num_partitions, properties=properties or {})
    return _conform(raw, name)
