"""Telling ordinary keys, whose rows one task can hold, from crowded ones, whose rows must be spread."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, exprs, working_name
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.joins import (
    broadcast_if_small,
    null_safe_lookup,
    estimated_bytes_sql,
)
from twinsift.session import shuffle_partitions
from twinsift.sources.scratch import checkpointed

ROWS_PER_KEY_SETTING = "spark.twinsift.rowsPerKey"
LEFT_SIZE = working_name("left_size")
RIGHT_SIZE = working_name("right_size")

_DEFAULT_SKEW_THRESHOLD = 1000
# Expected number of sampled rows for a key that is exactly at the skew threshold.
_SAMPLES_AT_THRESHOLD = 20


def get_skew_threshold(comparison: Comparison) -> int:
    """Return the row count above which a key is skewed. This affects the query plan, never the result."""
    return int(
        comparison.rows.sparkSession.conf.get(
            ROWS_PER_KEY_SETTING, str(_DEFAULT_SKEW_THRESHOLD)
        )
    )


def detect_skew(comparison: Comparison) -> Comparison:
    """Populate ``comparison.crowded``, if unset, with a short job that samples the key columns and counts rows per key.

    A key with five times the threshold row count is missed with probability below 10^-20, and would still be
    compared in full.
    """
    if comparison.crowded is not None:
        return comparison
    threshold = get_skew_threshold(comparison)
    sample_threshold = min(threshold, _SAMPLES_AT_THRESHOLD)
    keys = quote_identifiers(comparison.keys)
    sample_df = comparison.rows.selectExpr(*keys).sample(
        sample_threshold / threshold, seed=0
    )
    is_skewed = working_name("is_crowded")
    skew_flags_df = sample_df.groupBy(keys).agg(
        F.expr(f"count(*) > {sample_threshold} AS {is_skewed}")
    )
    return replace(comparison, crowded=not skew_flags_df.where(is_skewed).isEmpty())


def repartition_if_unskewed(comparison: Comparison) -> Comparison:
    """Repartition by key if no key is skewed, so that all later per-row and per-key operations share one shuffle."""
    comparison = detect_skew(comparison)
    if comparison.crowded:
        return comparison
    return comparison.with_rows(
        comparison.rows.repartition(*quote_identifiers(comparison.keys))
    )


def split_skewed_keys(comparison: Comparison) -> tuple[Comparison, Comparison | None]:
    """The rows of ordinary keys, and those of crowded keys if there are any.

    Unless the comparison is known to have no crowded key, its rows are stored and counted exactly. The rows
    of crowded keys carry their key's number of rows per side, ``LEFT_SIZE`` and ``RIGHT_SIZE``.
    """
    if comparison.crowded is False:
        return comparison, None
    df = checkpointed(comparison.rows)
    key_counts_df = df.groupBy(quote_identifiers(comparison.keys)).agg(
        *exprs(
            f"count_if({IS_LEFT}) AS {LEFT_SIZE}",
            f"count_if(NOT {IS_LEFT}) AS {RIGHT_SIZE}",
        )
    )
    key_counts_df = checkpointed(
        key_counts_df.where(
            f"{LEFT_SIZE} + {RIGHT_SIZE} > {get_skew_threshold(comparison)}"
        )
    )
    [estimated_bytes] = key_counts_df.selectExpr(
        estimated_bytes_sql(key_counts_df.schema)
    ).first()
    if not estimated_bytes:
        return replace(comparison, rows=df, crowded=False), None
    key_counts_df = broadcast_if_small(key_counts_df, estimated_bytes)
    return (
        replace(
            comparison,
            rows=null_safe_lookup(df, key_counts_df, comparison.keys, "left_anti"),
            crowded=False,
        ),
        replace(
            comparison,
            rows=null_safe_lookup(df, key_counts_df, comparison.keys, "inner"),
            crowded=True,
        ),
    )


def repartition_for_fanout(
    df: DataFrame, partition_columns: Sequence[str], max_tasks: int | None = None
) -> DataFrame:
    """Repartition before a fan-out. A fixed count stops AQE from coalescing partitions while they are still small."""
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartition(
        min(num_partitions, max_tasks or num_partitions),
        *quote_identifiers(partition_columns),
    )
