"""CSV and JSON extracts of a table read back to the same rows as the Parquet table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clinrisk.sources import readers
from clinrisk.sources.tables import read_table


def test_csv_round_trip_with_upper_case_headers(spark, sf001):
    src = read_table(spark, sf001, "admissions")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upper = src.toDF(*[c.upper() for c in src.columns])
    (upper.write.mode("overwrite").option("header", True).option("compression", "gzip")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(os.path.join(out, "a")))
    back = readers.read_csv_table(spark, os.path.join(out, "a"), "admissions")
    assert back.schema == src.schema
    assert sorted(back.collect()) == sorted(src.collect())


def test_json_records_with_numbers_as_text(spark, sf001):
    src = read_table(spark, sf001, "chartevents").filter(F.col("valuenum").isNotNull() & ~F.isnan("valuenum"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    as_text = src.select(*[F.col(c).cast("string").alias(c) for c in src.columns])
    as_text.write.mode("overwrite").json(os.path.join(out, "c"))
    back = readers.read_json_records(spark, os.path.join(out, "c"), "chartevents")
    assert back.schema == src.schema
    assert sorted(back.collect()) == sorted(src.collect())
