"""Shared steps of the text jobs: reading documents, byte-bounded batches, word hashes, saved tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
#: Text bytes that one step inside a task handles at once.
SLICE_BYTES = 2 << 20
#: Entries that a per-process word cache may hold before it starts anew.
CACHE_ENTRIES = 600_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see; a temporary one where none is configured (single-machine sessions)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or tempfile.mkdtemp(prefix="text-jobs-")


#: Folders that ``saved`` made in this process, by name.
_saved: dict[str, str] = {}


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so later steps neither recompute it nor depend on executors."""
    folder = f"{name}-{uuid.uuid4().hex}"
    path = _saved[folder] = f"{shared_folder(df.sparkSession)}/{folder}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete the saved tables that ``tables`` read, once their results are written. Only what ``saved`` made in this process goes."""
    for table in tables:
        for folder in {file.rsplit("/", 2)[-2] for file in table.inputFiles()} & _saved.keys():
            context = table.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(_saved.pop(folder))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the strings of ``column`` stay near ``limit`` bytes; a longer string comes alone."""
    for batch in batches:
        start, total = 0, 0
        for i, value in enumerate(batch.column(column)):
            length = len(value.as_buffer()) if value.is_valid else 0
            if i > start and total + length > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += length
        if batch.num_rows > start:
            yield batch.slice(start)


_kept: dict[str, tuple[str, object]] = {}


def kept_in_process(kind: str, version: str, make: Callable[[], T]) -> T:
    """What ``make`` returned when this Python process last asked for ``version``; tasks of one process share their caches."""
    if kind not in _kept or _kept[kind][0] != version:
        _kept[kind] = version, make()
    return _kept[kind][1]


def word_hashes() -> WordHashes:
    return kept_in_process("word hashes", "", WordHashes)


class WordHashes(dict):
    """64-bit hash of each word seen, kept for the words that come again."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value
