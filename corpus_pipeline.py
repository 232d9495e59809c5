"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. The four filter stages preserve all input columns, regardless of their names,
and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehouse.llm import recipe
from tradehouse.llm.exact_dedup import drop_exact_duplicates
from tradehouse.llm.jaccard_join import drop_near_duplicates
from tradehouse.llm.quality_rules import drop_low_quality
from tradehouse.llm.sources import read_table
from tradehouse.llm.toxicity import drop_toxic
from tradehouse.runtime import drop_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or beyond their language's certified cutoffs."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on labeled documents and drop toxic rows. No-op without labels."""
    return drop_toxic(
        docs, recipe.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep the longest document in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 2048-token sequence."""
    return recipe.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir), name), docs
        drop_materialized(previous_docs)
    return docs
