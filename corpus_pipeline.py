"""Corpus preparation from raw documents to packed training sequences.

Each stage gets all documents that the stage before it kept, and its result is written before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.llm import line_templates, near_duplicates, packing, repeats, toxicity
from clinrisk.llm.jobs import read_tokenizer
from clinrisk.llm.labelled import crc_remainder
from clinrisk.llm.rows import discard, read_table, shared_folder

#: Documents with at least this toxicity score go.
TOXIC = 0.7


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that a classifier, fitted on the labelled ones, finds toxic."""
    learn = F.coalesce(crc_remainder(F.col("doc_id"), 3) != 1, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"), learn)
    return docs.where(toxicity.scorer(spark, model)("text") < TOXIC)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines whose template recurs across documents."""
    return _documents(line_templates.drop_recurring_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return near_duplicates.one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out long passages that occur more than once."""
    return _documents(repeats.remove_recurring_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; results lie in the session's shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{name}")
        discard(result)
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
