"""Text statistics against plain Python, and outliers among documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinrisk.llm import outliers

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, kept string"
ODD = [None, "", " \t\n\v\f\r", "\n\nline\nline\n line\nline", "a b c a b c", "a b c b c a b c d b c a", "a a a a", "x\x1cy z z  #*$%&|<> ##", "é\r\né\r\n\r\n",
       "日本語 " * 60, "one two three " * 4000, "w" * 5000]


def prose(r: random.Random, words: int) -> str:
    return "".join(f"{''.join(r.choices('abcdefghij', k=r.randint(2, 8)))}{r.choice('     ..') if i % 9 else chr(10)} " for i in range(words))


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for at in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Two large sources, one with a fifth of junk, a small source, missing languages, repeated rows and odd texts."""
    r = random.Random(2)
    rows = [(i, prose(r, r.randint(60, 200)), "en", "big") for i in range(240)]
    rows += [(1000 + i, " | ".join(prose(r, 120).split()), "en", "big") for i in range(60)]
    rows += [(2000 + i, prose(r, 80), "de", "other") for i in range(150)] + [(3000 + i, prose(r, 80), None if i % 2 else "", None) for i in range(9)]
    return rows + [(4000 + i, text, "en", "odd") for i, text in enumerate(ODD)] + [(0, rows[0][1], "en", "big")] * 2


@pytest.fixture(scope="module")
def found(spark, rows):
    return outliers.judge(spark.createDataFrame([(*row, 7, "no") for row in rows], SCHEMA)).collect()


def test_statistics_and_limits_equal_plain_python(rows, found):
    expected = [(i, *plain(text)) for i, text, *_ in rows]
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected)
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in found)
    assert all((r["distance"] is None) == r["base_failed"] and (r["kept"] is False or not r["base_failed"]) for r in found)


def test_junk_goes_and_usual_documents_stay(found):
    assert not any(r["kept"] for r in found if 1000 <= r["doc_id"] < 1060)
    assert all(r["kept"] for r in found if r["doc_id"] < 1000 or 2000 <= r["doc_id"] < 4000)


def test_estimate_is_as_concentrated_as_the_best_of_many_starts(spark):
    r = np.random.default_rng(4)
    clean, junk = r.multivariate_normal([0] * 4, np.diag([1, 2, 3, 4]) + 0.5, 400), r.normal(9, 1, (100, 4))
    x = np.vstack([clean, junk])
    ridge = np.diag([usual**2 for _, usual in outliers.MEASURES.values()])
    covariance = lambda subset: outliers.CONSISTENCY * np.cov(subset.T, bias=True) + ridge
    best = np.inf
    for _ in range(50):
        subset = x[r.choice(len(x), 6, replace=False)]
        for _ in range(20):
            away = x - subset.mean(0)
            subset = x[np.argsort((away @ np.linalg.inv(covariance(subset)) * away).sum(1))[: int(outliers.CENTRAL * len(x))]]
        best = min(best, np.linalg.slogdet(covariance(subset))[1])
    measured = spark.createDataFrame([("en", "a", *map(float, row)) for row in x], "lang_group string, source_group string, x_0 double, x_1 double, x_2 double, x_3 double")
    found = outliers.estimates(measured).first()
    assert found["log_determinant"] <= best + 0.05
    assert np.abs([found[f"centre_{i}"] for i in range(4)]).max() < 0.5


def test_empty_table(spark):
    assert outliers.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    assert outliers.judge(spark.createDataFrame([(1, None, None, None, 1, "")], SCHEMA)).where(~F.col("kept")).count() == 1
