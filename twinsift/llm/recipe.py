"""Settings and helpers shared by the predefined jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from twinsift.llm import mixing, quality
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.training import fold_id

SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE, MIX_MAX_COPIES = 1.5, 2


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the quality model."""
    return fold_id(5) == 0


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the toxicity model."""
    return fold_id(4) == 2


def train_corpus_quality_model(
    spark: SparkSession, folder: str
) -> quality.QualityModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").where(~is_quality_holdout())
    return quality.train_quality_model(
        read_corpus_table(spark, folder, "documents"), labels
    )


def plan_source_mix(documents: DataFrame, size: Column) -> DataFrame:
    """Plan a mix of 1.5 times the input size, with cyclic source weights 5, 2, 1 and up to two copies per document."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        documents,
        weights,
        size,
        budget_share=MIX_BUDGET_SHARE,
        max_copies=MIX_MAX_COPIES,
    )
