"""Generic, skew-aware building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], prefix: str = "") -> DataFrame:
    """The row with the greatest ``order`` tuple per ``keys``, as one aggregate.

    ``max(struct(order..., values...))`` is combined map-side, so a key holding
    a large share of all rows still yields one partial row per map task
    instead of one huge sorted group. Rows whose first order column is NULL
    never win over rows where it is set.
    """
    st = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    agg = df.filter(F.col(order[0]).isNotNull()).groupBy(*keys).agg(F.max(st).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{c}").alias(prefix + c) for c in values])


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  salt_buckets: int = 64, salt_of: Column | None = None) -> DataFrame:
    """The ``k`` first rows per key under ``order``, without one task per hot key.

    Stage one ranks within (key, salt) groups, where the salt is a hash of the
    row, and keeps ``k`` rows per group; stage two ranks the at most
    ``k * salt_buckets`` survivors per key. Each sort group stays bounded even
    if one key holds a third of all rows. Returns the rows with ``_rank``.
    """
    salt = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return stage1.withColumn("_rank", F.row_number().over(w2)).filter(F.col("_rank") <= k)


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key value, for tables where equal keys are exact copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))
