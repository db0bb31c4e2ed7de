"""Classifier evaluation over (group, label, score, predicted) tables.

Every metric is an aggregate grouped by the caller's group columns. Curves
are computed over distinct scores: rows are first counted per (group, score)
with a map-side combined aggregate, and those counts are range-partitioned by
score, so a group with many scores spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.session import ensure_checkpoint_dir


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1(p: Column, r: Column) -> Column:
    return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))


def confusion_counts(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """tn, fp, fn, tp and n per group (label and predicted are booleans)."""
    y, yhat = F.col("label"), F.col("predicted")
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~y & ~yhat).alias("tn"), F.count_if(~y & yhat).alias("fp"),
        F.count_if(y & ~yhat).alias("fn"), F.count_if(y & yhat).alias("tp"))


def score_counts(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return df.groupBy(*group, "score").agg(F.count_if(F.col("label")).alias("pos"),
                                           F.count_if(~F.col("label")).alias("neg"))


def running_counts(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per (group, distinct score): pos and neg, tp and fp (those of this score and above), and the group's totals P and N.

    Scores are dealt out by range and summed within each partition; the partitions' totals, one small row each, are added
    to that. So no task sorts all scores of a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = (score_counts(df, group).repartitionByRange(*group, F.desc("score"))
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    place = F.struct(*group, "_part")  # as a struct, so that NULL groups meet too
    parts = dealt.groupBy(*group, "_part").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n")).select(
        place.alias("_place"), F.coalesce(F.sum("_p").over(before), F.lit(0)).alias("_p0"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.sum("_p").over(whole).alias("P"), F.sum("_n").over(whole).alias("N"))
    upto = Window.partitionBy(*group, "_part").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.select(*group, "score", "pos", "neg", place.alias("_place"),
                         F.sum("pos").over(upto).alias("_tp"), F.sum("neg").over(upto).alias("_fp"))
    return local.join(parts, "_place").select(*group, "score", "pos", "neg", (F.col("_tp") + F.col("_p0")).alias("tp"),
                                              (F.col("_fp") + F.col("_n0")).alias("fp"), "P", "N")


def roc_auc(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Probability that a random positive outscores a random negative (ties count 1/2); NULL if a class is absent."""
    below = F.col("N") - F.col("fp") + F.col("neg") * 0.5
    return running_counts(df, group).groupBy(*group).agg(
        F.try_divide(F.sum(F.col("pos") * below), (F.sum("pos") * F.sum("neg")).cast("double")).alias("roc_auc"))


def binary_metrics(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Accuracy, positive-class precision, recall, F1, specificity and ROC area per group."""
    c = confusion_counts(df, group)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p, r = ratio(tp, tp + fp), ratio(tp, tp + fn)
    m = c.select(*group, "n", ratio(tp + tn, n).alias("accuracy"), p.alias("precision"), r.alias("recall"),
                 f1(p, r).alias("f1"), ratio(tn, tn + fp).alias("specificity"))
    return m.join(roc_auc(df, group), list(group), "left")


def confusion_matrix(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Four rows per group (actual x predicted), zero cells included."""
    c = confusion_counts(df, group)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(k).alias("count"))
                      for a, b, k in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*group, F.inline(cells))


def _class_rows(c: DataFrame, group: Sequence[str]) -> DataFrame:
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    return c.select(*group, n.alias("n"), p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1_"), s1.alias("s1"))


def classification_report(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and support-weighted averages."""
    k = _class_rows(confusion_counts(df, group), group)
    def w(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))
    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.alias("support"))
    c = F.col
    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1_"), c("s1")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1_")) / 2, c("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1_"), c("n")))
    return k.select(*group, F.inline(rows))


def _roc_points(pts: DataFrame, group: Sequence[str]) -> DataFrame:
    body = pts.select(*group, F.col("score").cast("double").alias("threshold"),
                      F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
                      F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))
    origin = pts.select(*group, "P", "N").distinct().select(
        *group, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(body)


def _pr_points(pts: DataFrame, group: Sequence[str]) -> DataFrame:
    body = pts.select(*group, F.col("score").cast("double").alias("threshold"),
                      F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"))
    anchor = pts.select(*group).distinct().select(*group, F.lit(None).cast("double").alias("threshold"),
                                                  F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return anchor.unionByName(body)


def roc_curve(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """One point per distinct score (rule score >= s) plus the origin; trapezoid area per group."""
    counts = running_counts(df, group)
    return _roc_points(counts, group).join(_areas(counts, group), list(group)).select(
        *group, "threshold", "fpr", "tpr", F.col("roc_auc").alias("area"))


def pr_curve(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Precision and recall per distinct score plus the anchor (recall 0, precision 1); trapezoid area over recall."""
    counts = running_counts(df, group)
    return _pr_points(counts, group).join(_areas(counts, group), list(group)).select(
        *group, "threshold", "precision", "recall", F.col("pr_auc").alias("area"))


def _areas(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Trapezoid areas under both curves; each score's counts also give the point before it. NULL if a rate is undefined."""
    pos, neg, tp, fp = (F.col(x).cast("double") for x in ("pos", "neg", "tp", "fp"))
    precision = F.try_divide(tp, tp + fp)
    earlier = F.coalesce(F.try_divide(tp - pos, tp + fp - pos - neg), F.lit(1.0))
    return counts.groupBy(*group).agg(
        F.sum(F.try_divide(neg, F.col("N")) * F.try_divide(tp + tp - pos, F.col("P")) / 2).alias("roc_auc"),
        F.sum(F.try_divide(pos, F.col("P")) * (precision + earlier) / 2).alias("pr_auc"))


def calibration(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Ten left-closed bins, 1.0 in the last; mean score, positive rate and count per non-empty bin."""
    b = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return (df.withColumn("bin", b).groupBy(*group, "bin")
            .agg(F.avg(F.col("score").cast("double")).alias("mean_score"),
                 F.avg(F.col("label").cast("double")).alias("positive_rate"),
                 F.count(F.lit(1)).alias("count")))


def target_check(metrics: DataFrame, group: Sequence[str],
                 targets: dict[str, float] = config.PERFORMANCE_TARGETS) -> DataFrame:
    """One row per group and metric with its target; met when value >= target (NULL if value NULL)."""
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                              F.lit(float(t)).alias("target")) for m, t in targets.items()])
    out = metrics.select(*group, F.inline(rows))
    return out.withColumn("met", F.when(F.col("value").isNotNull(), F.col("value") >= F.col("target")))


def evaluation_report(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Balance, accuracy, support-weighted precision/recall/F1, ROC and PR areas and confusion counts."""
    c = confusion_counts(df, group)
    k = _class_rows(c, group)
    def w(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))
    wm = k.select(*group, w("p0", "p1").alias("weighted_precision"), w("r0", "r1").alias("weighted_recall"),
                  w("f0", "f1_").alias("weighted_f1"))
    base = c.select(*group, "n", (F.col("tp") + F.col("fn")).alias("positives"),
                    ratio(F.col("tp") + F.col("fn"), F.col("n")).alias("positive_rate"),
                    ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"), "tn", "fp", "fn", "tp")
    g = list(group)
    out = base.join(wm, g).join(_areas(running_counts(df, group), group), g, "left")
    return out.select(*g, "n", "positives", "positive_rate", "accuracy", "weighted_precision", "weighted_recall",
                      "weighted_f1", "roc_auc", "pr_auc", "tn", "fp", "fn", "tp")
