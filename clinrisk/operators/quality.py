"""Data-quality and profiling operators: constraint checks, profiles, quantiles, daily counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinrisk.operators import measurements as M
from clinrisk.operators.transforms import exact_medians


def violations(df: DataFrame, table: str, unique: Sequence[str] = (), required: Sequence[str] = (),
               references: Mapping[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """All violations of one table, from one scan and one aggregation over tagged keys.

    ``unique`` columns must not repeat a value, ``required`` ones must not be NULL, and each value of a ``references`` column
    must occur in the (parent, column) it names. One row per offending value, or per column for NULLs, with its rows.
    """
    references = references or {}
    tag = lambda check, column, key: F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"), key.cast("long").alias("key_value"))
    keys = [F.when(F.col(c).isNotNull(), tag("primary_key", c, F.col(c))) for c in unique]
    keys += [F.when(F.col(c).isNull(), tag("not_null", c, F.lit(None))) for c in required]
    keys += [F.when(F.col(c).isNotNull(), tag("foreign_key", c, F.col(c))) for c in references]
    counted = df.select(F.inline(F.array_compact(F.array(*keys)))).groupBy("check", "column_name", "key_value").agg(F.count("*").alias("violations"))
    counted = counted.filter((F.col("check") != "primary_key") | (F.col("violations") > 1))
    if references:
        known = [parent.select(F.lit("foreign_key").alias("check"), F.lit(c).alias("column_name"), F.col(key).cast("long").alias("key_value"))
                 for c, (parent, key) in references.items()]
        counted = counted.join(union_all(known), ["check", "column_name", "key_value"], "left_anti")
    return counted.select("check", F.lit(table).alias("table_name"), "column_name", "key_value", "violations")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: kind, NULL count and share, interpolated median (numeric) and distinct non-NULL count.

    Distinct numbers are told apart to 9 decimals, as sums in another order differ beyond. All columns are turned into
    (column, value) rows, so each distinct value is counted where it hashes to.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    text = lambda c: (F.round(F.col(c).cast("double"), 9) if c in numeric else F.col(c)).cast("string").alias("value")
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), text(c)) for c in df.columns])))
    distinct = values.filter(F.col("value").isNotNull()).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    medians = exact_medians(df, numeric)
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit("numeric" if c in numeric else "text").alias("kind"),
                              F.col(f"_n_{c}").alias("missing"), F.lit(medians.get(c)).cast("double").alias("median")) for c in df.columns])
    return (one.select("_rows", F.inline(rows)).join(distinct, "column_name", "left")
            .select("column_name", "kind", "missing", F.try_divide(F.col("missing").cast("double"), F.col("_rows")).alias("missing_share"),
                    "median", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))


def approx_quantiles(valid: DataFrame, key: str, value: str, qs: Sequence[float] = (0.05, 0.5, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Per key, n and approximate quantiles (actual values; rank error at most n / accuracy)."""
    names = [f"p{int(round(q * 100)):02d}" for q in qs]
    agg = valid.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx(value, list(qs), accuracy).alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def valid_chart_values(chartevents: DataFrame) -> DataFrame:
    return M.one_per_row_id(M.valid_values(chartevents).select("row_id", "itemid", "valuenum"))


def daily_patients(chartevents: DataFrame) -> DataFrame:
    """Per chart date: distinct patients and rows (copies included).

    Two-level aggregation: (date, patient) pairs are combined map-side first,
    so a patient charted thousands of times a day adds one pair per map task.
    """
    pairs = (chartevents.select(F.to_date("charttime").alias("chart_date"), "subject_id")
             .groupBy("chart_date", "subject_id").agg(F.count(F.lit(1)).alias("_rows")))
    return pairs.groupBy("chart_date").agg(F.count("subject_id").alias("patients"),
                                           F.sum("_rows").alias("rows"))
