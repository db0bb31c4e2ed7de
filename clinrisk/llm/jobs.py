"""The text jobs over stored tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, fingerprints, language_model, line_templates, near_duplicates, outliers, packing, quality, repeats, top_k, toxicity
from .labelled import crc_remainder
from .rows import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer() -> str:
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces and placed in sequences of at most 1024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), read_tokenizer())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and of their decoding."""
    return byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors of highest inner product for every fiftieth vector."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for checking the scores."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scores = docs.select("doc_id", held_out.alias("held_out"), toxicity.scorer(spark, model)("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for checking the scores."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    model = quality.fit(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scores = docs.select("doc_id", held_out.alias("held_out"), quality.scorer(spark, model)("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document, compared with an edited copy and with the next document."""
    return fingerprints.fingerprint(read_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, by similarity of five-word n-grams of at least 0.8."""
    return near_duplicates.similar_documents(read_table(spark, data_dir, "documents")).drop("text_id", "keeps")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte passages that occur more than once."""
    return repeats.remove_recurring_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def documents_within_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document's text, and whether fixed limits and comparison with its language and source keep it."""
    return outliers.judge(read_table(spark, data_dir, "documents")).drop("distance")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the counts of all others."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))
