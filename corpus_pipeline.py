"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents the stage before it kept and returns documents
again; the last returns their token ids. Every result is written before the
next stage reads it, so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.llm import bpe, credentials, language, mixing, simhash
from adspark.llm.storage import table
from adspark.session import scratch_dir


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose language cannot be told."""
    return language.accepted(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by the name of their kind."""
    return credentials.redacted(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as much of each source as its weight asks for."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encoded_documents(docs)


STAGES = [
    ("language", recognised_language),
    ("near_duplicates", one_per_group),
    ("secrets", without_secrets),
    ("mixture", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
