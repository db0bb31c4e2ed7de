"""Row-level clinical rules as Spark ``Column`` expressions.

All of these are built-in expressions, so they stay inside whole-stage
codegen and work the same on batch and streaming DataFrames. A comparison with
a missing value counts as false: flags are 0, never NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinrisk import config


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 if ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that a missing value never compares as true."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def normalized_code(c: str | Column) -> Column:
    """ICD-9 code without dots or white space, upper case."""
    return F.upper(F.regexp_replace(col_(c), r"[.\s]", ""))


def is_code_in(c: str | Column, codes: Iterable[str] = config.SEPSIS_CODES) -> Column:
    return normalized_code(c).isin(list(codes))


_MDT = "MMddHHmmssSSSSSS"


def whole_years(start: str | Column, end: str | Column) -> Column:
    """Whole years from ``start`` to ``end``; a birthday not yet reached does not count.

    Calendar-year difference minus one when the (month, day, time of day) of
    ``end`` comes before that of ``start``; a 29 February birthday is reached on
    1 March in other years. Negative when ``end`` precedes ``start``, and
    antisymmetric.
    """
    s, e = col_(start), col_(end)
    fs, fe = F.date_format(s, _MDT), F.date_format(e, _MDT)
    fwd = F.year(e) - F.year(s) - F.when(fe < fs, 1).otherwise(0)
    back = -(F.year(s) - F.year(e) - F.when(fs < fe, 1).otherwise(0))
    return F.when(e >= s, fwd).otherwise(back).cast("int")


def key_uniform(key: str | Column, seed: int = config.SEED) -> Column:
    """Deterministic uniform [0, 1) number from a key.

    The first eight hex digits of md5('<seed>:<key>') read as an integer and
    divided by 2^32. Reproducible in any engine and independent of partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


# --- risk bands -----------------------------------------------------------

def risk_level(p: str | Column) -> Column:
    """< 0.3 Low Risk, < 0.7 Medium Risk, else High Risk."""
    p = col_(p)
    return (F.when(p < 0.3, "Low Risk").when(p < 0.7, "Medium Risk")
            .when(p.isNotNull(), "High Risk"))


def triage_level(p: str | Column) -> Column:
    """>= 0.7 High, >= 0.4 Medium, else Low."""
    p = col_(p)
    return F.when(p >= 0.7, "High").when(p >= 0.4, "Medium").when(p.isNotNull(), "Low")


def triage_confidence(p: str | Column) -> Column:
    """High if p > 0.8 or p < 0.2; Medium if p > 0.6 or p < 0.4; else Low."""
    p = col_(p)
    return (F.when((p > 0.8) | (p < 0.2), "High")
            .when((p > 0.6) | (p < 0.4), "Medium").when(p.isNotNull(), "Low"))


def summary_confidence(p: str | Column) -> Column:
    """High if p > 0.8, Medium if p > 0.6, else Low."""
    p = col_(p)
    return F.when(p > 0.8, "High").when(p > 0.6, "Medium").otherwise("Low")


def risk_action(level: str | Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in config.RISK_ACTIONS.items() for x in kv])
    return F.try_element_at(m, col_(level))


# --- clinical scores ------------------------------------------------------

def age_group(age: str | Column) -> Column:
    """<= 30 -> 0, <= 50 -> 1, <= 65 -> 2, <= 80 -> 3, else 4; NULL stays NULL."""
    a = col_(age)
    return (F.when(a.isNull(), F.lit(None).cast("int")).when(a <= 30, 0)
            .when(a <= 50, 1).when(a <= 65, 2).when(a <= 80, 3).otherwise(4))


def mean_arterial_pressure(systolic: str | Column, diastolic: str | Column) -> Column:
    d = col_(diastolic)
    return d + (col_(systolic) - d) / 3


def outside(c: str | Column, low: float, high: float) -> Column:
    c = col_(c)
    return (c < low) | (c > high)


def hr_abnormal(hr="heart_rate") -> Column:
    return flag(outside(hr, 60, 100))


def temp_abnormal(t="temperature") -> Column:
    return flag(outside(t, 36, 38))


def rr_abnormal(rr="respiratory_rate") -> Column:
    return flag(outside(rr, 12, 20))


def wbc_abnormal(w="wbc") -> Column:
    return flag(outside(w, 4, 11))


def lactate_abnormal(lac="lactate") -> Column:
    return flag(col_(lac) > 2)


def platelet_score(p: str | Column) -> Column:
    """>= 150 -> 0, >= 100 -> 1, >= 50 -> 2, >= 20 -> 3, else 4 (NULL stays NULL)."""
    p = col_(p)
    return (F.when(p.isNull(), F.lit(None).cast("int")).when(p >= 150, 0)
            .when(p >= 100, 1).when(p >= 50, 2).when(p >= 20, 3).otherwise(4))


def creatinine_score(c: str | Column) -> Column:
    """Gap-free bands: < 1.2 -> 0, <= 1.9 -> 1, <= 3.4 -> 2, <= 4.9 -> 3, else 4."""
    c = col_(c)
    return (F.when(c.isNull(), F.lit(None).cast("int")).when(c < 1.2, 0)
            .when(c <= 1.9, 1).when(c <= 3.4, 2).when(c <= 4.9, 3).otherwise(4))


def bilirubin_score(b: str | Column) -> Column:
    """Gap-free bands: < 1.2 -> 0, <= 1.9 -> 1, <= 5.9 -> 2, <= 11.9 -> 3, else 4; NULL -> 0."""
    b = col_(b)
    return (F.when(b.isNull(), 0).when(b < 1.2, 0).when(b <= 1.9, 1)
            .when(b <= 5.9, 2).when(b <= 11.9, 3).otherwise(4))


def qsofa_score(rr="respiratory_rate", sbp="systolic_bp") -> Column:
    """Respiratory rate >= 22 plus systolic <= 100 (two-term qSOFA)."""
    return flag(col_(rr) >= 22) + flag(col_(sbp) <= 100)


def sirs_score(t="temperature", hr="heart_rate", rr="respiratory_rate", w="wbc") -> Column:
    """Inclusive SIRS criteria count."""
    return (flag((col_(t) >= 38) | (col_(t) <= 36)) + flag(col_(hr) >= 90)
            + flag(col_(rr) >= 20) + flag((col_(w) >= 12) | (col_(w) <= 4)))


def clinical_feature_columns(df_columns: Iterable[str]) -> dict[str, Column]:
    """Derived clinical features over whichever input columns exist."""
    cols = set(df_columns)
    out: dict[str, Column] = {}
    if "age" in cols:
        out["age_group"] = age_group("age")
    if {"systolic_bp", "diastolic_bp"} <= cols:
        out["map"] = mean_arterial_pressure("systolic_bp", "diastolic_bp")
    if "heart_rate" in cols:
        out["hr_abnormal"] = hr_abnormal()
    if "temperature" in cols:
        out["temp_abnormal"] = temp_abnormal()
    if "respiratory_rate" in cols:
        out["rr_abnormal"] = rr_abnormal()
    if "wbc" in cols:
        out["wbc_abnormal"] = wbc_abnormal()
    if "lactate" in cols:
        out["lactate_abnormal"] = lactate_abnormal()
    if "platelets" in cols:
        out["platelet_score"] = F.coalesce(platelet_score("platelets"), F.lit(0))
    if "creatinine" in cols:
        out["creatinine_score"] = F.coalesce(creatinine_score("creatinine"), F.lit(0))
    if {"respiratory_rate", "systolic_bp"} <= cols:
        q = qsofa_score()
        if "mental_status" in cols:
            q = q + flag(F.col("mental_status") <= 13)
        out["qsofa_score"] = q
    if {"temperature", "heart_rate", "respiratory_rate", "wbc"} <= cols:
        out["sirs_score"] = sirs_score()
        out["meets_sirs"] = flag(sirs_score() >= 2)
    return out
