"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and pack documents for training.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from delayflow.llm import decontamination, packing, quality, sanitising, text_dedup
from delayflow.llm.plans import in_fold, table
from delayflow.llm.tokenizing import word_vocabulary
from delayflow.sources.scratch import materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled input, excluding a 20% holdout fold."""
    labels = table(spark, sf_dir, "labels").filter(~in_fold(5, 0))
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(table(spark, sf_dir, "documents"), labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return text_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that reveal it, and recompute ``n_chars`` if present. No documents are dropped."""
    sanitised = sanitising.sanitise(docs)
    return (
        sanitised.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else sanitised
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document segment with its token ids."""
    return packing.explode_sequences(
        packing.build_packed_sequences(docs, word_vocabulary())
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
