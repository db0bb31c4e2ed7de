"""Writers for curated tables, quarantines, exports and reports.

Writes go through Spark's file commit protocol, so a failed or retried task
never leaves partial output, and reruns replace (``overwrite``) or merge by
key, so running a job twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and return what was written, so that later steps do not compute it again."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV folder with a header line."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, on any file system Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_table_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is none; a table that cannot be read is an error."""
    if not path_exists(spark, path):
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Re-running with the same input adds nothing. The anti-join against the
    existing keys is a shuffle join on the key, so it scales with the table.
    """
    existing = read_table_if_exists(spark, path)
    new = df
    if existing is not None:
        new = df.join(existing.select(*key), list(key), "left_anti")
    new.write.mode("append").parquet(path)
