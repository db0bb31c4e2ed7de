"""Chat intent classifiers trained on annotated messages.

Two Spark ML pipelines, each saved with its label order:

* a forest over TF-IDF of unigrams and bigrams of lightly normalized text
  (lower case, white space collapsed);
* multinomial naive Bayes over TF-IDF of fully normalized tokens.

Training rows are split per intent with the key-hashed stratified split
before anything is fitted; quality is reported on the held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import (IDF, CountVectorizer, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
                                StringIndexerModel)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk import config
from clinrisk.functions import text as TX
from clinrisk.operators import text as TO
from clinrisk.operators import transforms as TR
from clinrisk.session import workspace
from clinrisk.sources.sinks import path_exists

DEFAULT_INTENT = TX.DEFAULT_INTENT


class MessageTokens(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Normalized message tokens (lower case, alphanumerics, no stop words or digits, lemmatized)."""

    def __init__(self, inputCol: str = "text", outputCol: str = "tokens"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), TX.normalized_tokens(F.col(self.getInputCol())))


def examples(chat_messages: DataFrame) -> DataFrame:
    """Annotated user messages: (id, text, intent) with the intent trimmed and lower-cased."""
    return (TO.user_messages(chat_messages).filter(F.col("intent").isNotNull())
            .select("id", F.col("message_text").alias("text"), F.lower(F.trim("intent")).alias("intent"),
                    F.col("sent_at").alias("added_at")))


def forest_pipeline(vocab: int = 500, trees: int = 100, seed: int = config.SEED) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", gaps=True, toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=vocab),
        IDF(inputCol="tf", outputCol="features"),
        StringIndexer(inputCol="intent", outputCol="label"),
        RandomForestClassifier(numTrees=trees, seed=seed, featuresCol="features", labelCol="label"),
    ])


def naive_bayes_pipeline(vocab: int = 1000) -> Pipeline:
    return Pipeline(stages=[
        MessageTokens(inputCol="text", outputCol="tokens"),
        CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=vocab),
        IDF(inputCol="tf", outputCol="features"),
        StringIndexer(inputCol="intent", outputCol="label"),
        NaiveBayes(modelType="multinomial", smoothing=1.0, featuresCol="features", labelCol="label"),
    ])


def split_examples(ex: DataFrame, test_share: float = 0.2) -> DataFrame:
    return TR.stratified_split(ex, "intent", "id", test_share, config.SEED)


def labels_of(model: PipelineModel) -> list[str]:
    return [st for st in model.stages if hasattr(st, "labels")][0].labels


def predict(model: PipelineModel, rows: DataFrame, keep=("id",)) -> DataFrame:
    """(keep..., intent, probability, probs) with the most probable intent and all class probabilities."""
    labels = labels_of(model)
    p = vector_to_array("probability")
    scored = rows
    for st in model.stages:
        if not isinstance(st, StringIndexerModel):
            scored = st.transform(scored)
    names = F.array(*[F.lit(x) for x in labels])
    best = F.array_max(F.col("_p"))
    return (scored.select(*keep, p.alias("_p"))
            .select(*keep, F.element_at(names, F.array_position("_p", best).cast("int")).alias("intent"),
                    best.alias("probability"), F.col("_p").alias("probs")))


def per_class_report(pred: DataFrame, actual: str = "actual", predicted: str = "intent") -> DataFrame:
    """Precision, recall, F1, support per actual class on held-out rows, plus macro and weighted averages."""
    a = pred.groupBy(F.col(actual).alias("k")).agg(F.count(F.lit(1)).alias("support"))
    p = pred.groupBy(F.col(predicted).alias("k")).agg(F.count(F.lit(1)).alias("predicted"))
    tp = pred.filter(F.col(actual) == F.col(predicted)).groupBy(F.col(actual).alias("k")).agg(
        F.count(F.lit(1)).alias("tp"))
    j = a.join(p, "k", "left").join(tp, "k", "left").fillna(0, ["predicted", "tp"])
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = j.select(F.col("k").alias("intent"), prec.alias("precision"), rec.alias("recall"), "support")
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    avg = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").alias("n"))
    rows = avg.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("intent"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("intent"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")))))
    return per.select("intent", "precision", "recall", "f1", "support").unionByName(rows)


def train_forest(spark: SparkSession, data_dir: str, ex: DataFrame) -> DataFrame:
    """Fit the forest on the training split, save it, and return the held-out report."""
    split = split_examples(ex)
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    model = forest_pipeline().fit(train)
    model.write().overwrite().save(workspace(spark, data_dir, "models", "intent_forest"))
    pred = predict(model, test.withColumnRenamed("intent", "actual"), keep=("id", "actual"))
    return per_class_report(pred)


def load_forest(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The saved forest, or None if none has been trained."""
    path = workspace(spark, data_dir, "models", "intent_forest")
    return PipelineModel.load(path) if path_exists(spark, path) else None


def train_naive_bayes(spark: SparkSession, data_dir: str, ex: DataFrame) -> PipelineModel:
    split = split_examples(ex)
    model = naive_bayes_pipeline().fit(split.filter(F.col("split") == "train"))
    model.write().overwrite().save(workspace(spark, data_dir, "models", "intent_naive_bayes"))
    return model


def top_intents(model: PipelineModel, rows: DataFrame, threshold: float = 0.5, k: int = 3) -> DataFrame:
    """Best intent (or the default below ``threshold``), its confidence, and the top ``k`` candidates."""
    labels = labels_of(model)
    pred = predict(model, rows)
    names = F.array(*[F.lit(x) for x in labels])
    pairs = F.zip_with(names, F.col("probs"), lambda n, p: F.struct(n.alias("intent"), p.alias("probability")))
    ranked = F.array_sort(pairs, lambda l, r: F.when(l["probability"] > r["probability"], -1)
                          .when(l["probability"] < r["probability"], 1)
                          .when(l["intent"] < r["intent"], -1).when(l["intent"] > r["intent"], 1).otherwise(0))
    return pred.select("id", F.when(F.col("probability") >= threshold, F.col("intent"))
                       .otherwise(F.lit(DEFAULT_INTENT)).alias("intent"),
                       F.col("probability").alias("confidence"), F.slice(ranked, 1, k).alias("top3"))
