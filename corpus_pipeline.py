"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet in the shared
folder that ``spark.checkpoint.dir`` names.  All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.llm.exact_dedup import drop_copies
from bookguard.llm.jaccard_join import drop_near_duplicates
from bookguard.llm.line_quality import keep_good_documents
from bookguard.llm.packing import WORD_TOKENIZER, pack_documents
from bookguard.llm.pii import redact_documents
from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that repeat across a host's documents from the others."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    out = redact_documents(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; TOKENIZER_DIR names the tokenizer's folder."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_result(stage(spark, docs, sf_dir), name)
    return docs
