"""Validate that each parent entity, such as a customer, was migrated with all of its child records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from twinsift.functions.names import (
    all_not_null,
    quote_identifiers,
    exprs,
    quote_identifier,
    working_name,
)
from twinsift.operators.comparison import Comparison
from twinsift.operators.key_counts import (
    KEY_DIFFERS,
    LEFT_ONLY,
    RIGHT_ONLY,
    SHARED,
    key_counts,
)
from twinsift.sources.frames import union_all

_DATASET = working_name("dataset")


def sign_off(comparisons: Mapping[str, Comparison]) -> DataFrame:
    """Return each parent key's ``verdict`` and its count of distinct unmatched rows per dataset (``open_NAME``).

    The first dataset is the parent table and determines the key column names; the others are keyed by their foreign
    key to it. The verdict is the first that applies of 'unknown' (a null or orphaned key), 'lost', 'new', 'differs'
    and 'intact'. Only keys and digests are shuffled, and rows are counted per key before the datasets are combined.
    """
    keys = next(iter(comparisons.values())).keys
    counts_df = union_all(
        key_counts(comparison)
        .toDF(*keys, LEFT_ONLY, RIGHT_ONLY, SHARED)
        .selectExpr("*", f"{index} AS {_DATASET}")
        for index, comparison in enumerate(comparisons.values())
    )
    in_left, in_right = (
        f"bool_or({_DATASET} = 0 AND {column} + {SHARED} > 0)"
        for column in (LEFT_ONLY, RIGHT_ONLY)
    )
    verdict_expr = f"""CASE WHEN NOT ({all_not_null(keys)} AND ({in_left} OR {in_right})) THEN 'unknown'
        WHEN NOT {in_right} THEN 'lost' WHEN NOT {in_left} THEN 'new'
        WHEN bool_or({KEY_DIFFERS}) THEN 'differs' ELSE 'intact' END AS verdict"""
    unmatched_count_exprs = (
        f"sum(if({_DATASET} = {index}, {LEFT_ONLY} + {RIGHT_ONLY}, 0)) AS {quote_identifier(f'open_{name}')}"
        for index, name in enumerate(comparisons)
    )
    return counts_df.groupBy(quote_identifiers(keys)).agg(
        *exprs(verdict_expr, *unmatched_count_exprs)
    )
