"""Measurement operators: validity filters, de-duplication, per-key means.

The chart and lab tables are the large fact tables. Every operator here
keeps the plan shuffle-light and skew-safe:

* item filters are ``itemid IN (...)`` predicates resolved from the small item
  dictionaries, so they are pushed into the Parquet scan;
* re-sent copies are removed with one shuffle on ``row_id`` (uniform keys);
* means are plain grouped aggregates, which Spark splits into a map-side
  partial and a final stage, so a patient holding a large share of all rows
  still produces one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.functions.clinical import nan_to_null


def valid_values(df: DataFrame, error_filter: bool = True) -> DataFrame:
    """Rows with a value present (NaN is missing) and, optionally, not marked as an error."""
    out = df.withColumn("valuenum", nan_to_null("valuenum")).filter(F.col("valuenum").isNotNull())
    if error_filter and "error" in df.columns:
        out = out.filter(~F.col("error").eqNullSafe(1))
    return out


def one_per_row_id(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Keep one row per ``key``; exact re-sent copies share it."""
    return df.dropDuplicates([key])


def items_matching_labels(
    dictionary: DataFrame, patterns: Mapping[str, Iterable[str]]
) -> dict[str, list[int]]:
    """Resolve measures to item ids by case-insensitive label substrings.

    A measure matches an item if every one of its patterns occurs in the
    label. The dictionary is small metadata; only the matching (itemid,
    measure) pairs reach the driver.
    """
    conds = []
    for measure, pats in patterns.items():
        cond = F.lit(True)
        for p in pats:
            cond = cond & F.lower(F.col("label")).contains(p.lower())
        conds.append(F.when(cond, F.lit(measure)))
    pairs = (dictionary.select("itemid", F.explode(F.array_compact(F.array(*conds))).alias("measure"))
             .distinct().collect())
    out: dict[str, list[int]] = {m: [] for m in patterns}
    for r in pairs:
        out[r["measure"]].append(int(r["itemid"]))
    for m in out:
        out[m].sort()
    return out


def items_with_label(dictionary: DataFrame, label: str) -> list[int]:
    rows = dictionary.filter(F.col("label") == label).select("itemid").distinct().collect()
    return sorted(int(r[0]) for r in rows)


def all_ids(item_sets: Mapping[str, Iterable[int]]) -> list[int]:
    return sorted({int(i) for ids in item_sets.values() for i in ids})


def mean_by_item_set(item_sets: Mapping[str, Iterable[int]], value: str = "valuenum") -> list[Column]:
    """One ``avg(CASE WHEN itemid IN set THEN value END)`` per measure."""
    out = []
    for measure, ids in item_sets.items():
        ids = list(ids)
        cond = F.col("itemid").isin(ids) if ids else F.lit(False)
        out.append(F.avg(F.when(cond, F.col(value))).alias(measure))
    return out


def means_by_items(
    events: DataFrame,
    key: str,
    item_sets: Mapping[str, Iterable[int]],
    value: str = "valuenum",
) -> DataFrame:
    """Per ``key``, the mean of ``value`` over each measure's item-id set.

    Only keys with at least one row in some set appear; a measure with no rows
    is NULL. The filter on the union of ids is pushed into the scan.
    """
    ids = all_ids(item_sets)
    return (events.filter(F.col("itemid").isin(ids))
            .groupBy(key).agg(*mean_by_item_set(item_sets, value)))


def chart_vitals_for_means(chartevents: DataFrame, item_ids: list[int], error_filter: bool = True,
                           positive_only: bool = False, require_hadm: bool = False) -> DataFrame:
    """Chart rows usable for per-key means: the item filter first (pushed to the
    scan), then validity, then one row per row_id."""
    df = chartevents.filter(F.col("itemid").isin(item_ids))
    if require_hadm:
        df = df.filter(F.col("hadm_id").isNotNull())
    df = valid_values(df, error_filter=error_filter)
    if positive_only:
        df = df.filter(F.col("valuenum") > 0)
    return one_per_row_id(df.select("row_id", "subject_id", "hadm_id", "itemid", "valuenum"))
