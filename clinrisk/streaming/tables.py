"""Stream sources, and tables of versions in the shared output folder.

A table of versions is only added to: each micro-batch or run writes the rows that it changed, and the newest version of a
row counts. A retried micro-batch writes the same rows again, so what a failed attempt left behind does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.sources.sinks import path_exists
from clinrisk.sources.tables import SCHEMAS

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A table of ``data_dir`` read as a stream with the declared schema.

    A table stored as a folder is a landing folder: every file added to it
    later is picked up by the next run. A table stored as one file is read
    from ``data_dir`` with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    The checkpoint records which input was handled, so a later run (or a run
    after a failure) resumes where this one stopped.
    """
    q = (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


@contextmanager
def state_by_key(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, where a micro-batch reads only the keys it asks for."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def add_version(rows: DataFrame, base: str, version: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write changed rows as ``version`` of the table at ``base`` and return what was written."""
    path = f"{base}/version={version}/attempt={uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def versions(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """All rows ever written, with ``version`` and ``attempt``, or those of versions before ``before``; None if there is no table."""
    if not path_exists(spark, base):
        return None
    rows = spark.read.parquet(base)
    return rows if before is None else rows.filter(F.col("version") < before)


def newest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The newest version of every row."""
    columns = [c for c in rows.columns if c not in ("version", "attempt")]
    latest = F.max_by(F.struct(*columns), F.struct("version", "attempt")).alias("latest")
    return rows.groupBy(*key).agg(latest).select("latest.*")
