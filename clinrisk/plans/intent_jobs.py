"""Chat intent model jobs: training with a held-out report, prediction, top candidates, example table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.models import intents as I
from clinrisk.operators import text as TO
from clinrisk.session import workspace
from clinrisk.sources import sinks
from clinrisk.sources.tables import Tables


def intent_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest intent model on annotated messages; per-intent quality on held-out rows."""
    return I.train_forest(spark, data_dir, I.examples(Tables(spark, data_dir).chat_messages))


def _forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    forest = I.load_forest(spark, data_dir)
    if forest is None:
        intent_model_training(spark, data_dir).count()
        forest = I.load_forest(spark, data_dir)
    return forest


def _user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TO.user_messages(Tables(spark, data_dir).chat_messages).select("id", F.col("message_text").alias("text"))


def intent_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable intent and its probability for every user message, from the saved forest."""
    return I.predict(_forest(spark, data_dir), _user_rows(spark, data_dir)).select("id", "intent", "probability")


def top_intents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return I.top_intents(_forest(spark, data_dir), _user_rows(spark, data_dir), threshold)


def intent_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on normalized messages; label every user message, general_query unless p > 0.5."""
    model = I.train_naive_bayes(spark, data_dir, I.examples(Tables(spark, data_dir).chat_messages))
    pred = I.predict(model, _user_rows(spark, data_dir))
    return pred.select("id", F.when(F.col("probability") > 0.5, F.col("intent"))
                       .otherwise(F.lit(I.DEFAULT_INTENT)).alias("intent"), "probability")


def add_training_examples(spark: SparkSession, data_dir: str, retrain: bool = False) -> DataFrame:
    """Append newly annotated user messages to the example table (keyed by id); optionally retrain."""
    path = workspace(spark, data_dir, "tables", "intent_examples")
    new = I.examples(Tables(spark, data_dir).chat_messages)
    sinks.append_new_keys(spark, new, path, ["id"])
    table = spark.read.parquet(path).select("id", "text", "intent", "added_at")
    if retrain:
        I.train_forest(spark, data_dir, table).count()
    return table
