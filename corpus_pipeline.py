"""Prepare a text corpus for training: each stage filters, cleans or weighs what the one before kept.

Every stage's result is written below the cluster's checkpoint folder and read
again, so a later failure never repeats earlier stages' work within a run, and
each stage plans with the true size of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import decontaminate, jaccard_join, mixing, quality_rules, secrets
from paddock.session import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents free of benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact(docs, f"{run_folder(spark, 'secrets')}/ledger")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents the mix takes, with the number of words taken from each."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    kept = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{kept}/{number}")
        docs = spark.read.parquet(f"{kept}/{number}")
    return docs
