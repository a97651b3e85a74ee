"""Random forest models for defect scoring and adversarial validation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import quote_identifiers, array_of, quote_identifier
from twinsift.functions.pairs import changed_positions
from twinsift.learning.features import change_features, value_feature
from twinsift.operators.comparison import SIDE_NAME, Comparison
from twinsift.operators.crowding import repartition_for_fanout
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.pairing import unambiguous_changes
from twinsift.sources.scratch import checkpointed

# Each task sends histograms for every node of the forest, so smaller tasks are not worth the overhead.
_MIN_ROWS_PER_TASK = 10_000


def score_defect_probability(
    comparison: Comparison, labels_df: DataFrame, held_out: Column
) -> DataFrame:
    """Predict a defect probability (``score``) for every unambiguous change from its left and right rows.

    Args:
        labels_df: The key columns and a ``label``, 1 for a defect and 0 otherwise. Conflicting labels resolve to 1.
        held_out: A predicate on the keys that selects the holdout set. Its labels are returned but not trained on.
    """
    keys = quote_identifiers(comparison.keys)
    features = [f"double(size({changed_positions(comparison.values)}))"]
    for name in comparison.values:
        features += change_features(name, comparison.type_of(name))
    changes_df = unambiguous_changes(comparison).selectExpr(
        *keys, f"{array_of(features)} AS features"
    )
    deduped_labels_df = (
        labels_df.where("label IS NOT NULL")
        .groupBy(keys)
        .agg(F.max("label").alias("label"))
    )
    examples_df = checkpointed(
        null_safe_lookup(changes_df, deduped_labels_df, comparison.keys).withColumn(
            "held_out", held_out
        )
    )
    train_df = examples_df.where("label IS NOT NULL AND NOT held_out")
    return _score_with_random_forest(examples_df, train_df, comparison.keys).select(
        *keys, "label", "held_out", "score"
    )


def run_adversarial_validation(comparison: Comparison, held_out: Column) -> DataFrame:
    """Predict the probability (``score``) that each distinct holdout row comes from the right ``side``.

    Only value columns are used. If the scores separate the sides better than chance, the data has systematic drift.
    """
    keys = quote_identifiers(comparison.keys)
    features = array_of(
        value_feature(quote_identifier(name), comparison.type_of(name))
        for name in comparison.values
    )
    digest_exprs = digest_select_exprs(comparison.rows.schema, comparison.values)
    examples_df = checkpointed(
        comparison.without_null_keys()
        .rows.selectExpr(
            f"{SIDE_NAME} AS side", *keys, *digest_exprs, f"{features} AS features"
        )
        .dropDuplicates(["side", *comparison.keys, *DIGEST_COLUMNS])
        .withColumn("held_out", held_out)
    )
    train_df = examples_df.where("NOT held_out").withColumn(
        "label", F.expr("int(side = 'right')")
    )
    return _score_with_random_forest(
        examples_df.where("held_out"), train_df, comparison.keys
    ).select("side", *keys, "score")


def count_trainable_examples(train_df: DataFrame) -> int:
    """Return the number of training rows, or 0 if ``label`` has fewer than two classes."""
    return train_df.selectExpr("if(min(label) < max(label), count(*), 0)").first()[0]


def _score_with_random_forest(
    examples_df: DataFrame, train_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, or 0.5 if the training set lacks either class.

    On 0/1 labels, a regression forest makes the same splits as a classifier and predicts the probability directly.
    """
    train_count = count_trainable_examples(train_df)
    if not train_count:
        return examples_df.withColumn("score", F.lit(0.5))
    vector_columns = {"features": array_to_vector("features")}
    # Bagging samples by row position, so partition and sort deterministically to make the model reproducible.
    sorted_train_df = checkpointed(
        repartition_for_fanout(
            train_df,
            [*keys, "features"],
            max_tasks=math.ceil(train_count / _MIN_ROWS_PER_TASK),
        )
        .sortWithinPartitions(*quote_identifiers(keys), "label", "features")
        .select("label", "features")
        .withColumns(vector_columns)
    )
    forest = RandomForestRegressor(
        numTrees=32, maxDepth=7, minInstancesPerNode=3, seed=0, predictionCol="score"
    )
    return forest.fit(sorted_train_df).transform(
        examples_df.withColumns(vector_columns)
    )
