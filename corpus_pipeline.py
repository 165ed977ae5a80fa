"""From landed documents to packed training sequences, one written table after each stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagstream.llm.decontaminate import remove_benchmark
from tagstream.llm.jobs import TOKENIZER
from tagstream.llm.language_crf import fit_on_sample, keep_identified
from tagstream.llm.near_duplicates import drop_near_duplicates
from tagstream.llm.packing import pack_documents
from tagstream.llm.secret_scan import redact_secrets
from tagstream.session import run_dir
from tagstream.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that can be told."""
    return keep_identified(docs, fit_on_sample(docs))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets blanked out."""
    return redact_secrets(docs, run_dir(spark, "secret-ledger"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), keep_ids=True)


STAGES = [("language", identified), ("near duplicates", distinct), ("benchmark", decontaminated),
          ("secrets", without_secrets), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before has written."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
