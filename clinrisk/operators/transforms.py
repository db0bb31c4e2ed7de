"""Fitted column transforms, encodings, splits and weights.

Fitted transforms are Spark ML ``Estimator`` / ``Model`` pairs: ``fit`` runs
one aggregate over the training rows and keeps only the resulting statistics
(medians, modes, means), ``transform`` is a projection with those statistics
as literals (category codes are a saved table that is joined), and the models save and load with the ML persistence API, alone
or inside a ``PipelineModel``.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions.clinical import key_uniform
from clinrisk.session import ensure_checkpoint_dir, shared_root


class _HasFills(Params):
    fills = Param(Params._dummy(), "fills", "JSON object: column -> fitted value", TypeConverters.toString)

    def fill_values(self) -> dict:
        return json.loads(self.getOrDefault(self.fills))


class MedianImputerModel(Model, HasInputCols, _HasFills, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL in each input column with its fitted median (a column without values stays NULL)."""

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fill_values()
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills.get(c)).cast("double"))
                               for c in self.getInputCols()})


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the interpolated median of each column (1, 2, 3, 4 gives 2.5)."""

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        m = MedianImputerModel()
        m._set(inputCols=cols, fills=json.dumps(exact_medians(df, cols)))
        return m


class ModeImputerModel(Model, HasInputCols, _HasFills, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL in each text column with its fitted most frequent value."""

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fill_values()
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills.get(c))) for c in self.getInputCols()})


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each column's most frequent non-NULL value; ties go to the smallest; 'Unknown' if all NULL."""

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        cols = self.getInputCols()
        row = df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in cols]).first()
        m = ModeImputerModel()
        m._set(inputCols=cols, fills=json.dumps({c: (row[c] if row[c] is not None else "Unknown") for c in cols}))
        return m


class PopulationScalerModel(Model, HasInputCols, _HasFills, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population sd, 0 where the sd is 0; NULL stays NULL."""

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self.fill_values()
        out = {}
        for c in self.getInputCols():
            mean, sd = stats[c]
            x = F.col(c)
            if mean is None:
                out[c] = x.cast("double")
            elif not sd:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(mean)) / F.lit(sd)
        return df.withColumns(out)


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean and population standard deviation of each column."""

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        m = PopulationScalerModel()
        m._set(inputCols=cols, fills=json.dumps({c: [row[f"m_{c}"], row[f"s_{c}"]] for c in cols}))
        return m


class _CodesWriter(DefaultParamsWriter):
    """Saves the code table inside the model's own folder, so that a copied model is complete."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        _read_codes(self.sparkSession, self.instance.getOrDefault("codes")).write.parquet(f"{path}/codes")


class _CodesReader(DefaultParamsReader):
    def load(self, path: str) -> SortedCodesModel:
        model = super().load(path)
        return model._set(codes=f"{path}/codes")


def _read_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("name string, value string, code int").parquet(path)


class SortedCodesModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the code of each text column; NULL reads as 'Unknown'; unseen values give ``unseen``."""

    codes = Param(Params._dummy(), "codes", "folder of the saved table (name, value, code)", TypeConverters.toString)
    outputSuffix = Param(Params._dummy(), "outputSuffix", "suffix of the code columns", TypeConverters.toString)
    unseen = Param(Params._dummy(), "unseen", "code for values not seen in fitting", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(outputSuffix="_encoded", unseen=0)

    def write(self) -> _CodesWriter:
        return _CodesWriter(self)

    @classmethod
    def read(cls) -> _CodesReader:
        return _CodesReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        table = _read_codes(df.sparkSession, self.getOrDefault(self.codes))
        for c in self.getInputCols():
            own = table.filter(F.col("name") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
            code = F.coalesce("_code", F.lit(self.getOrDefault(self.unseen)))
            df = (df.join(own, F.coalesce(F.col(c).cast("string"), F.lit("Unknown")) == F.col("_value"), "left")
                  .withColumn(c + self.getOrDefault(self.outputSuffix), code).drop("_value", "_code"))
        return df


class SortedCodes(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Codes 0..k-1 for the distinct values of each column in binary string order (NULL as 'Unknown').

    The codes are written as a table to the shared folder, so a column may have any number of values.
    """

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> SortedCodesModel:
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias("value"))
                          for c in self.getInputCols()])
        values = global_index(df.select(F.inline(pairs)).distinct(), ["name", "value"], "_at")
        starts = values.groupBy("name").agg(F.min("_at").alias("_start"))
        path = f"{shared_root(df.sparkSession)}/clinrisk/category-codes/{uuid.uuid4().hex}"
        values.join(starts, "name").select("name", "value", (F.col("_at") - F.col("_start")).cast("int").alias("code")).write.parquet(path)
        m = SortedCodesModel()
        m._set(inputCols=self.getInputCols(), codes=path)
        return m


# --- order-based codes, splits and weights ----------------------------------------

def global_index(df: DataFrame, order: Sequence[str | Column], name: str = "_index") -> DataFrame:
    """Adds 0-based consecutive positions in ``order`` (which must be a total order), without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row gets a
    monotonically increasing id; the lineage is cut with ``checkpoint`` so the
    ids are stable; the per-partition row counts (one small row per
    partition) give each partition's offset.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted((r["_p"], r["n"]) for r in ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = {}, 0
    for p, n in counts:
        offsets[p] = acc
        acc += n
    if not offsets:
        return ordered.drop("_mid").withColumn(name, F.lit(None).cast("long"))
    starts = F.lit([offsets.get(p, 0) for p in range(max(offsets) + 1)]).cast("array<long>")
    local = F.col("_mid") - F.shiftleft(part, 33)
    return ordered.withColumn(name, (F.get(starts, part.cast("int")) + local).cast("long")).drop("_mid")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The interpolated median of each column, exactly; None for a column without values.

    All columns are counted by value in one pass and dealt out by range. Row counts per column and partition tell where
    the middle rows lie, and only the partitions that hold them are searched.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if not columns:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).filter(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    dealt = counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes: dict[str, list] = {}
    for r in sorted(dealt.groupBy("name", "part").agg(F.sum("n").alias("n")).collect(), key=lambda r: r["part"]):
        sizes.setdefault(r["name"], []).append((r["part"], r["n"]))
    wanted = []
    for name, parts in sizes.items():
        total, before = sum(n for _, n in parts), 0
        for part, n in parts:
            wanted += [(name, part, side, rank - before) for side, rank in enumerate(((total - 1) // 2, total // 2)) if before <= rank < before + n]
            before += n
    if not wanted:
        return dict.fromkeys(columns)
    places = df.sparkSession.createDataFrame(wanted, "name string, part int, side int, rank long")
    so_far = F.sum("n").over(Window.partitionBy("name", "part", "side").orderBy("value"))
    found = (dealt.join(F.broadcast(places), ["name", "part"]).withColumn("upto", so_far)
             .filter((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("n") <= F.col("rank"))))
    medians = {r["name"]: r["median"] for r in found.groupBy("name").agg(F.avg("value").alias("median")).collect()}
    return {c: medians.get(c) for c in columns}


def first_appearance_codes(df: DataFrame, value: str, order_key: str = "hadm_id", name: str = "code") -> DataFrame:
    """(value, code): code 0, 1, 2, ... in order of each value's first row by ``order_key``."""
    firsts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.min(order_key).alias("_first"))
    return global_index(firsts, ["_first"], name).select(value, F.col(name).cast("int").alias(name))


def factorize(df: DataFrame, column: str, order_key: str = "hadm_id", name: str | None = None) -> DataFrame:
    """Replaces ``column`` by its first-appearance code (NULL -> -1)."""
    name = name or column
    codes = first_appearance_codes(df, column, order_key, "_code")
    return (df.join(codes, column, "left")
            .withColumn(name, F.coalesce(F.col("_code"), F.lit(-1)).cast("int")).drop("_code"))


def half_up(x: float) -> int:
    return int(math.floor(x + 0.5))


def at_ranks(rows: DataFrame, group: str, value: str, key: str, share: float, ranks: Callable[[int], Sequence[int]]) -> dict:
    """Per group, the (value, key) at certain ranks, exactly, in the order of value and key.

    ``ranks`` gives 0-based ranks near ``share`` of a group's size, which it gets. A sketch of each group brackets the values
    in question, and only the rows between are sorted; should the bracket miss a rank, it is widened. Rows without a value
    don't count.
    """
    rows = rows.select(F.col(group).alias("_group"), F.col(value).alias("_value"), F.col(key).alias("_key")).filter("_value IS NOT NULL")
    width = 2e-4
    while True:
        edges = F.percentile_approx("_value", [max(share - width, 0.0), min(share + width, 1.0)], 10_000)
        brackets = {r["_group"]: r for r in rows.groupBy("_group").agg(F.count("*").alias("n"), edges.alias("edges")).collect()}
        if not brackets:
            return {}
        edge = lambda i: F.coalesce(*[F.when(F.col("_group").eqNullSafe(F.lit(g)), F.lit(r["edges"][i])) for g, r in brackets.items()])
        within = F.col("_value").between(edge(0), edge(1))
        counts = {r["_group"]: r for r in rows.groupBy("_group").agg(F.count_if(F.col("_value") < edge(0)).alias("below"), F.count_if(within).alias("within")).collect()}
        wanted = {g: [rank - counts[g]["below"] for rank in ranks(r["n"])] for g, r in brackets.items()}
        if all(0 <= rank < counts[g]["within"] for g, own in wanted.items() for rank in own):
            break
        width *= 10
    places, start = {}, 0
    for g in sorted(counts, key=lambda g: (g is not None, g)):  # as Spark sorts
        places |= {start + rank: g for rank in wanted[g]}
        start += counts[g]["within"]
    found: dict = {g: [] for g in brackets}
    picked = global_index(rows.filter(within), ["_group", "_value", "_key"], "_at").filter(F.col("_at").isin(list(places)))
    for r in sorted(picked.collect(), key=lambda r: r["_at"]):
        found[places[r["_at"]]].append((r["_value"], r["_key"]))
    return found


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.25,
                     seed: int = config.SEED) -> DataFrame:
    """Adds ``split``: per class, the round(test_share x size) rows with the smallest key hash are 'test'.

    The key hash is ``key_uniform(key, seed)``, ties broken by the key. Only labels and keys are read to find the last test
    row of each class.
    """
    u = key_uniform(key, seed)
    last = at_ranks(df.select(label, key, u.alias("_u")), label, "_u", key, test_share,
                    lambda n: [half_up(test_share * n) - 1] if half_up(test_share * n) else [])
    is_test = F.lit(False)
    for group, found in last.items():
        for cut, last_key in found:
            is_test |= F.col(label).eqNullSafe(F.lit(group)) & ((u < cut) | ((u == cut) & (F.col(key) <= last_key)))
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def class_weights(df: DataFrame, label: str, name: str = "weight") -> DataFrame:
    """Balanced weights n / (classes x class size); class counts are the only statistics collected."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(sizes.values()), len(sizes)
    wmap = F.create_map(*[x for c, s in sizes.items() for x in (F.lit(c), F.lit(n / (k * s)))])
    return df.withColumn(name, F.element_at(wmap, F.col(label)).cast("double"))


def exact_percentile(df: DataFrame, value: str, q: float, tiebreak: str) -> float | None:
    """Linearly interpolated ``q``-quantile of ``value`` (as numpy's default), computed distributedly.

    Only the count and the two bracketing values reach the driver.
    """
    middle = lambda n: q * (n - 1)
    rows = df.select(value, tiebreak, F.lit(0).alias("_all"))
    found = at_ranks(rows, "_all", value, tiebreak, q, lambda n: sorted({math.floor(middle(n)), math.ceil(middle(n))})).get(0)
    if not found:
        return None
    position = middle(df.filter(F.col(value).isNotNull()).count())
    low, high = found[0][0], found[-1][0]
    return float(low + (position - math.floor(position)) * (high - low))
