"""Quality rules: fixed limits on simple text statistics, then robust outliers among documents of the same language and source.

What is usual in a group is its minimum-covariance-determinant estimate: the mean and covariance of the most concentrated
three quarters of its documents, so junk among them doesn't widen the limits. The subset is found by concentration steps:
keep the documents nearest to the last estimate, estimate again, until the determinant falls no further. All groups take
their steps together, as aggregates over one table of statistics; a group of any size is summed in parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import discard, saved

#: Documents under this many words fail, and those whose repeated words are more than this share in percent.
FEWEST_WORDS, REPEATED_PERCENT = 50, 50
#: Statistics by which a document can stand out, each with the deviation that is always taken as usual.
MEASURES = {
    "word_length": (lambda: F.ln(F.col("word_chars") / F.col("n_words")), 0.06),
    "symbols": (lambda: F.log1p(F.col("n_symbols") / F.col("n_words")), 0.03),
    "repeated_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.1),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.2),
}
#: Share of a group that its estimate rests on, and what the covariance of that share must be multiplied by if the data are normal.
CENTRAL, CONSISTENCY = 0.75, 1.49
#: Squared distance above which a document is an outlier: the 99.99 % quantile of chi-squared with 4 degrees of freedom.
OUTLYING = 23.51
#: Sources with fewer documents are judged together, per language.
SMALL_GROUP = 100
#: A step must lower the logarithm of some group's determinant by this much to be followed by another.
PROGRESS = 0.01
_GROUP = ["lang_group", "source_group"]
_SIZE = range(len(MEASURES))
_BELOW = [(i, j) for i in _SIZE for j in range(i + 1)]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
        twice = lambda ordered: F.filter(ordered, lambda one, i: (F.get(ordered, i - 1)["window"] == one["window"]) | (F.get(ordered, i + 1)["window"] == one["window"]))
        places = F.sort_array(F.transform(_with(ordered, twice), lambda one: one["at"]))
        reach = lambda places: F.aggregate(F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3)))), F.lit(0), lambda total, n: total + n)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_with(places, reach))
    return F.when(F.size(words) < 3, 0).otherwise(_with(windows, covered))


def statistics(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    of_words = lambda words: F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                                      _repeated_words(words).cast("long").alias("n_repeat_words"))
    return F.struct(_with(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), of_words).alias("words"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    _with(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Rows with their group: language and source, or language alone for small sources. Null and empty are the same."""
    name = lambda column: F.coalesce(F.col(column), F.lit(""))
    rows = rows.withColumns({"lang_group": name("lang"), "source_group": name("source")})
    large = saved(rows.where("NOT base_failed").groupBy(*_GROUP).count().where(F.col("count") >= SMALL_GROUP), "groups")
    rows = rows.join(large, _GROUP, "left")
    return rows.withColumn("source_group", F.when(F.col("count").isNotNull(), F.concat(F.lit("="), "source_group")).otherwise("")).drop("count")


def _estimate(sums: DataFrame) -> DataFrame:
    """Centre, whitening matrix and log determinant from the sums of a subset: the Cholesky factor of its covariance, inverted."""
    mean = lambda i: F.col(f"sum_{i}") / F.col("n")
    covariance = {f"c_{i}_{j}": CONSISTENCY * (F.col(f"sum_{i}_{j}") / F.col("n") - mean(i) * mean(j)) for i, j in _BELOW}
    for i, (_, usual) in enumerate(MEASURES.values()):  # keeps the matrix regular where a measure hardly varies
        covariance[f"c_{i}_{i}"] += usual**2
    out = sums.withColumns({f"centre_{i}": mean(i) for i in _SIZE} | covariance)
    for i, j in _BELOW:  # row by row, each entry from those before it
        rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in _SIZE:
        out = out.withColumns({f"w_{i}_{j}": (1 if i == j else -sum(F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i))) / F.col(f"l_{i}_{i}") for j in range(i + 1)})
    spread = 2 * sum(F.ln(f"l_{i}_{i}") for i in _SIZE)
    return out.select(*[c for c in sums.columns if c in (*_GROUP, "start")], spread.alias("log_determinant"),
                      *[f"centre_{i}" for i in _SIZE], *[f"w_{i}_{j}" for i, j in _BELOW])


def _distance() -> Column:
    """Squared Mahalanobis distance of the measures x_i under the estimate beside them."""
    away = [F.col(f"x_{i}") - F.col(f"centre_{i}") for i in _SIZE]
    return sum(F.pow(sum(F.col(f"w_{i}_{j}") * away[j] for j in range(i + 1)), F.lit(2)) for i in _SIZE)


def _concentrated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimates from the ``CENTRAL`` share of rows (x_i, distance) with the least distance, per ``keys``.

    What is known per group is saved before rows meet it: Spark then knows its size and need not bring a large group together.
    """
    limits = saved(rows.groupBy(*keys).agg(F.percentile_approx("distance", F.lit(CENTRAL), F.lit(10_000)).alias("limit")), "limits")
    x = lambda i: F.col(f"x_{i}")
    sums = rows.join(limits, keys).where("distance <= limit").groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.sum(x(i)).alias(f"sum_{i}") for i in _SIZE], *[F.sum(x(i) * x(j)).alias(f"sum_{i}_{j}") for i, j in _BELOW])
    return _estimate(sums)


def estimates(measured: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of every group in ``measured`` (group columns and x_i)."""
    quartiles = [F.percentile_approx(f"x_{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10_000)).alias(f"q_{i}") for i in _SIZE]
    scaled = [F.abs(F.col(f"x_{i}") - F.col(f"q_{i}")[1]) / (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0] + usual) for i, (_, usual) in enumerate(MEASURES.values())]
    starts = [sum(z * z for z in scaled), sum(scaled), F.greatest(*scaled)]
    started = measured.join(saved(measured.groupBy(*_GROUP).agg(*quartiles), "quartiles"), _GROUP).select(*_GROUP, *[f"x_{i}" for i in _SIZE], F.posexplode(F.array(*starts)).alias("start", "distance"))
    first = saved(_concentrated(started, [*_GROUP, "start"]), "estimates")
    second = _concentrated(measured.join(first, _GROUP).withColumn("distance", _distance()), [*_GROUP, "start"])
    best = saved(second.groupBy(*_GROUP).agg(F.min_by(F.struct(*second.drop(*_GROUP).columns), F.struct("log_determinant", "start")).alias("best")).select(*_GROUP, "best.*").drop("start"), "estimates")
    discard(first)
    while True:
        following = saved(_concentrated(measured.join(best, _GROUP).withColumn("distance", _distance()), _GROUP), "estimates")
        before = best.select(*_GROUP, F.col("log_determinant").alias("before"))
        moving = following.join(before, _GROUP).where(F.col("log_determinant") < F.col("before") - PROGRESS)
        done = moving.isEmpty()
        discard(best)
        best = following
        if done:
            return best


def judge(docs: DataFrame) -> DataFrame:
    """The statistics of every document's text, whether it fails the fixed limits, and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, distance, kept. A document is
    kept if it meets the limits and is no outlier of its group; ``distance`` is null if it doesn't meet them. Words are runs
    without ASCII white space. A null or empty text has no words and fails. Null and empty languages and sources are alike;
    repeated rows and ids are judged row by row; other columns are not read; an empty table gives no rows.
    """
    found = docs.select("doc_id", "lang", "source", statistics(F.col("text")).alias("found")).select(
        "doc_id", "lang", "source", "found.words.n_words", "found.words.word_chars", "found.n_symbols", "found.n_dup_lines", "found.words.n_repeat_words")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = saved(found.withColumn("base_failed", failed), "statistics")
    measures = {f"x_{i}": F.when(~F.col("base_failed"), measure()) for i, (measure, _) in enumerate(MEASURES.values())}
    grouped = saved(_grouped(rows).withColumns(measures), "measures")
    discard(rows)
    usual = estimates(grouped.where("NOT base_failed").select(*_GROUP, *measures))
    return grouped.join(usual, _GROUP, "left").withColumn("distance", _distance()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= OUTLYING)).alias("kept"))
