"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language_id import UNKNOWN, identify_language, labelled_sample
from tessera.llm.near_copies import keep_one_of_each
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import keep_good
from tessera.llm.secret_scan import redact_secrets
from tessera.llm.subwords import tokenizer_path
from tessera.session import scratch_path
from tessera.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language; a missing ``lang`` is filled with the predicted one.

    Nothing is dropped when no document is labelled.
    """
    samples = labelled_sample(docs)
    if not samples:
        return docs
    found = identify_language(docs, samples).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by placeholders; ``n_chars`` follows the text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into pieces that fill sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the session's shared scratch folder and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
