"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns documents
again; the last one returns where their tokens lie in the packed sequences. Between
stages the documents are written as Parquet, so a stopped run loses one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jaccard, language, mixing, secret_scan, sequence_packing
from ledgerlens.session import cut_lineage


def _with_small_batches(spark: SparkSession) -> None:
    """Whole documents reach the Python workers a thousand at a time, which keeps long ones from filling an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without letters, or that could as well be in another language, go."""
    _with_small_batches(spark)
    return language.keep_identified(docs, language.fit_dictionaries(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents only the first by doc_id stays."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are cut out of the texts; all documents stay."""
    _with_small_batches(spark)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeat or go until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 1024 tokens."""
    _with_small_batches(spark)
    return sequence_packing.packed_layout(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate join", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
