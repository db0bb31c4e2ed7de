"""The fitted admission feature build as one saved Spark ML pipeline.

Stages, in order: sorted category codes, clinical flags and scores computed on
the raw values (so a missing value gives flag 0), median fill of numeric
columns, TF-IDF weights of the admission's note terms, and a final stage that
packs every numeric feature, the note keyword flags and the term weights into
one ``features`` map. Applying the saved pipeline to the same rows reproduces
the output, and new notes get the weights of the fitted vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.functions.clinical import clinical_feature_columns
from clinrisk.operators.transforms import MedianImputer, SortedCodes


class ClinicalFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the clinical flags and scores that the frame's columns allow."""

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(clinical_feature_columns(df.columns))


class FeatureMap(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Packs numeric columns, and an optional term-weight map under a prefix, into one map column."""

    inputCols = Param(Params._dummy(), "inputCols", "numeric columns", TypeConverters.toListString)
    termsCol = Param(Params._dummy(), "termsCol", "map column of term weights ('' for none)", TypeConverters.toString)
    termPrefix = Param(Params._dummy(), "termPrefix", "prefix of term keys", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output map column", TypeConverters.toString)

    def __init__(self, inputCols: Sequence[str] | None = None, termsCol: str = "", termPrefix: str = "tfidf_",
                 outputCol: str = "features"):
        super().__init__()
        self._setDefault(termsCol="", termPrefix="tfidf_", outputCol="features")
        self._set(termsCol=termsCol, termPrefix=termPrefix, outputCol=outputCol)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        base = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                                 F.array(*[F.col(c).cast("double") for c in cols]))
        terms = self.getOrDefault(self.termsCol)
        if terms:
            prefix = self.getOrDefault(self.termPrefix)
            base = F.map_concat(base, F.transform_keys(F.col(terms), lambda k, v: F.concat(F.lit(prefix), k)))
        return df.withColumn(self.getOrDefault(self.outputCol), base)


class TermWeightsModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """TF-IDF weights of the fitted vocabulary from a map of term counts, L2-normalised; no counts give an empty map."""

    vocabulary = Param(Params._dummy(), "vocabulary", "terms, the most frequent first", TypeConverters.toListString)
    frequencies = Param(Params._dummy(), "frequencies", "documents that hold each term", TypeConverters.toListInt)
    documents = Param(Params._dummy(), "documents", "documents in fitting", TypeConverters.toInt)

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        n = self.getOrDefault(self.documents)
        rarity = {term: math.log((1 + n) / (1 + df_)) + 1 for term, df_ in zip(self.getOrDefault(self.vocabulary), self.getOrDefault(self.frequencies), strict=True)}
        known = F.map_from_arrays(F.lit(list(rarity)).cast("array<string>"), F.lit(list(rarity.values())).cast("array<double>"))
        counts = F.coalesce(F.col(self.getInputCol()), F.create_map().cast("map<string,bigint>"))
        weights = F.transform_values(F.map_filter(counts, lambda term, _: term.isin(list(rarity))), lambda term, count: count * F.element_at(known, term))
        length = lambda weights: F.sqrt(F.aggregate(F.map_values(weights), F.lit(0.0), lambda total, w: total + w * w))
        normal = F.transform(F.array(weights), lambda weights: F.transform_values(weights, lambda _, w: w / length(weights)))[0]
        return df.withColumn(self.getOutputCol(), normal)


class TermWeights(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the ``size`` most frequent terms and their document frequencies; rows without a map of counts are no documents."""

    size = Param(Params._dummy(), "size", "terms in the vocabulary", TypeConverters.toInt)

    def __init__(self, inputCol: str = "note_counts", outputCol: str = "terms", size: int = 100):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, size=size)

    def _fit(self, df: DataFrame) -> TermWeightsModel:
        counts = df.select(F.explode(self.getInputCol()).alias("term", "count"))
        top = (counts.groupBy("term").agg(F.sum("count").alias("total"), F.count("*").alias("documents"))
               .orderBy(F.desc("total"), "term").limit(self.getOrDefault(self.size)).collect())
        model = TermWeightsModel()
        return model._set(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), vocabulary=[r["term"] for r in top],
                          frequencies=[r["documents"] for r in top], documents=df.filter(F.col(self.getInputCol()).isNotNull()).count())


def build_pipeline(numeric: Sequence[str], text: Sequence[str], derived: Sequence[str],
                   extra_numeric: Sequence[str], terms_col: str = "terms") -> Pipeline:
    """Codes -> clinical features on raw values -> median fill -> term weights -> feature map."""
    numeric = list(numeric)
    codes = [f"{c}_encoded" for c in text]
    packed = codes + numeric + [d for d in derived if d not in numeric] + list(extra_numeric)
    return Pipeline(stages=[
        SortedCodes(list(text)),
        ClinicalFeatures(),
        MedianImputer(numeric),
        TermWeights(outputCol=terms_col),
        FeatureMap(inputCols=packed, termsCol=terms_col),
    ])
