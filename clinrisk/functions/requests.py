"""Scoring-request parsing: loosely typed JSON payloads to typed columns.

Payload fields arrive as JSON numbers or as strings with stray spaces, empty
strings or words such as 'n/a'. Every field is parsed as text first (a JSON
number keeps its digits), so "absent", "empty" and "not a number" stay
distinguishable; a payload that is not valid JSON has every field missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinrisk import config
from clinrisk.functions.clinical import col_

TEXT_FIELDS = ("gender", "admission_type")
PAYLOAD_FIELDS = config.REQUEST_NUMERIC_FIELDS + TEXT_FIELDS
_CORRUPT = "_corrupt_record"

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def payload_schema(fields: Iterable[str] = PAYLOAD_FIELDS) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields]
                        + [T.StructField(_CORRUPT, T.StringType())])


def parse_payload(df: DataFrame, payload: str = "request_payload", out: str = "req",
                  fields: Iterable[str] = PAYLOAD_FIELDS,
                  numeric: Iterable[str] = config.REQUEST_NUMERIC_FIELDS) -> DataFrame:
    """Adds ``out`` (the payload's fields as text, all NULL when the payload is not valid JSON) and
    ``<out>_num`` (the numeric fields parsed as numbers).

    Three projections, so the JSON is parsed once per row and each number once
    per field, however many rules read them afterwards.
    """
    fields = list(fields)
    parsed = df.withColumn("_json", F.from_json(F.col(payload), payload_schema(fields),
                                                {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}))
    bad = F.col("_json").isNull() | F.col(f"_json.{_CORRUPT}").isNotNull()
    texts = parsed.withColumn(out, F.struct(*[F.when(~bad, F.col(f"_json.{f}")).alias(f) for f in fields])).drop("_json")
    return texts.withColumn(f"{out}_num", F.struct(*[to_number(F.col(out)[f]).alias(f) for f in numeric]))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def to_number(text: str | Column) -> Column:
    """The trimmed text as a double if it is a decimal number, else NULL."""
    s = strip(text)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def is_blank_or_missing(text: str | Column) -> Column:
    t = col_(text)
    return t.isNull() | (t == "")


def numeric_fields(num: Column, fields: Iterable[str] = config.REQUEST_NUMERIC_FIELDS) -> dict[str, Column]:
    return {f: num[f] for f in fields}


def with_defaults(values: Mapping[str, Column], defaults: Mapping[str, float] = config.REQUEST_DEFAULTS) -> dict[str, Column]:
    return {f: F.coalesce(c, F.lit(float(defaults[f]))) for f, c in values.items()}


def validation_errors(parsed: Column, num: Column, strict: bool = False) -> Column:
    """Ordered error messages for one request (``parsed``: field texts, ``num``: parsed numbers).

    Basic rules: age, heart_rate, temperature and respiratory_rate are
    required (absent, null or empty is missing); age, heart_rate and
    temperature, when present (an empty string counts as present), must be
    numbers within inclusive ranges. Strict rules: the same required fields;
    then age, heart_rate, temperature, respiratory_rate, wbc and lactate
    are range-checked when non-empty, and a non-number is reported.
    """
    errs: list[Column] = []
    if strict:
        ranges = {**config.BASIC_RANGES, **config.STRICT_EXTRA_RANGES}
        order = ("age", "heart_rate", "temperature", "respiratory_rate", "wbc", "lactate")
    else:
        ranges = dict(config.BASIC_RANGES)
        order = config.REQUIRED_REQUEST_FIELDS
    for f in order:
        text = parsed[f]
        if f in config.REQUIRED_REQUEST_FIELDS:
            errs.append(F.when(is_blank_or_missing(text), F.lit(f"{f} missing")))
        if f in ranges:
            lo, hi = ranges[f]
            value = num[f]
            present = (text.isNotNull() & (text != "")) if strict else text.isNotNull()
            errs.append(F.when(present & value.isNull(), F.lit(f"{f} not a number"))
                        .when(present & ((value < lo) | (value > hi)), F.lit(f"{f} out of range")))
    return F.array_compact(F.array(*errs))
