"""Low-cost estimates with known error, for deciding whether and how to run a full comparison."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.digests import digest_hash_exprs
from twinsift.functions.names import quote_identifiers, array_of, exprs, literal
from twinsift.functions.pairs import left_value, right_value
from twinsift.functions.scalars import is_finite
from twinsift.functions.types import with_comparable_types
from twinsift.operators.comparison import SIDE_NAME, Comparison
from twinsift.operators.key_counts import KEY_DIFFERS, key_counts
from twinsift.operators.pairing import unambiguous_changes

ALL_PERIODS = "all"

# Each task emits one sketch per group. Pre-merge them in this many buckets so no single task has to read them all.
_MERGE_BUCKETS = 256


def _add_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)


def build_row_sketches(
    df: DataFrame, period: Column, lg_nom_entries: int = 14
) -> DataFrame:
    """Build a Theta ``sketch`` of the distinct rows per ``period``, plus an overall sketch labelled 'all'.

    ``period`` must be a non-null string column. A sketch retains about ``2 ** lg_nom_entries`` hashes; the default
    gives a standard error under 1%.
    """
    df = with_comparable_types(df)
    row_hash, _ = digest_hash_exprs(df.schema, df.columns)
    return (
        _add_merge_bucket(
            df.select(period.alias("period"), F.expr(row_hash).alias("row_hash"))
        )
        .groupBy("period", "lane")
        .agg(F.expr(f"theta_sketch_agg(row_hash, {lg_nom_entries}) AS sketch"))
        .selectExpr(f"explode(array(period, '{ALL_PERIODS}')) AS period", "sketch")
        .groupBy("period")
        .agg(F.expr(f"theta_union_agg(sketch, {lg_nom_entries}) AS sketch"))
    )


def estimate_sketch_overlap(
    left_df: DataFrame, right_df: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimate the distinct row counts of each side and their union, and their Jaccard similarity.

    Only the output of ``build_row_sketches`` for each side is needed.
    """
    joined_df = left_df.selectExpr("period", "sketch AS a").join(
        right_df.selectExpr("period", "sketch AS b"), "period", "full"
    )
    intersection_size = "coalesce(theta_sketch_estimate(theta_intersection(a, b)), 0)"
    union_size = (
        f"theta_sketch_estimate(coalesce(theta_union(a, b, {lg_nom_entries}), a, b))"
    )
    return joined_df.selectExpr(
        "period",
        "coalesce(theta_sketch_estimate(a), 0) AS left_rows",
        "coalesce(theta_sketch_estimate(b), 0) AS right_rows",
        f"{union_size} AS union_rows",
        f"least({intersection_size} / {union_size}, 1D) AS similarity",
    )


def estimate_diff_rate(comparison: Comparison, fraction: float = 0.1) -> DataFrame:
    """Estimate the ``rate`` of differing keys and its ``standard_error`` from a sample of the non-null keys.

    Keys are sampled by hash before the shuffle, so both sides and all reruns select the same keys.
    """
    key_hash, _ = digest_hash_exprs(comparison.rows.schema, comparison.keys)
    num_buckets = 1 << 32
    sample = comparison.without_null_keys().where(
        f"pmod({key_hash}, {num_buckets}) < {round(fraction * num_buckets)}"
    )
    return (
        key_counts(sample)
        .selectExpr(
            "count(*) AS sampled_keys", f"count_if({KEY_DIFFERS}) AS differing_keys"
        )
        .withColumn("rate", F.expr("try_divide(differing_keys, sampled_keys)"))
        .withColumn(
            "standard_error",
            F.expr("sqrt(try_divide(rate * (1 - rate), sampled_keys))"),
        )
    )


def get_finite_value_pairs(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to ``column_name``, ``old`` and ``new``, keeping rows where both values are finite."""
    cells = (
        f"{literal(name)}, double({left_value(name)}), double({right_value(name)})"
        for name in columns
    )
    unpivoted_df = pairs_df.selectExpr(
        f"stack({len(columns)}, {', '.join(cells)}) AS (column_name, old, new)"
    )
    return unpivoted_df.where(f"{is_finite('old')} AND {is_finite('new')}")


def estimate_change_percentiles(
    comparison: Comparison,
    columns: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the absolute change in each numeric column, with a rank error of at most 0.05%.

    Only keys with one row per side are included. ``change_count`` is exact.
    """
    quantiles = array_of(f"{percentile / 100}D" for percentile in percentiles)
    sizes_by_percentile = f"arrays_zip({array_of(map(str, percentiles))}, sizes)"
    changes_df = get_finite_value_pairs(
        unambiguous_changes(comparison.digested(keep=columns)), columns
    ).where("old != new")
    return (
        _add_merge_bucket(
            changes_df.selectExpr("column_name", "abs(new - old) AS size")
        )
        .repartition("column_name", "lane")
        .groupBy("column_name")
        .agg(
            *exprs(
                "count(*) AS change_count",
                f"percentile_approx(size, {quantiles}, 2000) AS sizes",
            )
        )
        .selectExpr("*", f"inline({sizes_by_percentile}) AS (percentile, change_size)")
        .select("column_name", "percentile", "change_count", "change_size")
    )


def find_frequent_values(
    comparison: Comparison, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find, per side and column, all values with a frequency of at least ``share``, and none below half of that.

    The columns must have the same type; null counts as a value. Each task builds a fixed-size frequent-items
    sketch, and only the sketches are shuffled. The error in ``estimated_rows`` is less than ``share / 4`` times
    the row count.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    unpivoted_df = comparison.rows.unpivot(
        F.expr(SIDE_NAME).alias("side"),
        quote_identifiers(columns),
        "column_name",
        "value",
    )
    sketch = f"approx_top_k_accumulate(value, {max_items_tracked}) FILTER (WHERE value IS NOT NULL) AS sketch"
    top_items = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    null_item = "named_struct('item', NULL, 'count', sum(null_rows))"
    return (
        _add_merge_bucket(unpivoted_df)
        .groupBy("side", "column_name", "lane")
        .agg(*exprs("count(*) AS rows", "count_if(value IS NULL) AS null_rows", sketch))
        .groupBy("side", "column_name")
        .agg(
            *exprs(
                "sum(rows) AS rows",
                f"concat({top_items}, array({null_item})) AS frequent",
            )
        )
        .selectExpr(
            "side",
            "column_name",
            "rows",
            "inline(frequent) AS (key_value, estimated_rows)",
        )
        .where(f"estimated_rows >= {0.75 * share}D * rows")
        .drop("rows")
    )
