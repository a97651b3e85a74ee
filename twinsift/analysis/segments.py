"""Breakdown of differences by segment. Dimensions are low-cardinality value columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.names import (
    NAME_SEPARATOR,
    quote_identifiers,
    exprs,
    literal,
    quote_identifier,
)
from twinsift.operators.cancellation import (
    COUNT_ROWS_PER_SIDE,
    LEFT_ROW_COUNT,
    ON_LEFT,
    ON_RIGHT,
    RIGHT_ROW_COUNT,
    drop_matching_rows,
    count_row_occurrences,
)
from twinsift.operators.comparison import IS_LEFT, SIDE_NAME, Comparison
from twinsift.operators.key_counts import LEFT_ONLY, RIGHT_ONLY
from twinsift.operators.ordered import top_n_per_group
from twinsift.sources.scratch import checkpointed


def rollup(comparison: Comparison, dimensions: Sequence[str]) -> DataFrame:
    """Count ``inserted``, ``deleted`` and ``changed`` diff rows per segment, with subtotals.

    The grand total has ``depth`` 0. A change is attributed to the segment of its left row. Each left row counts
    as one change per right row with the same key, so row pairs are never materialized, and rows are
    pre-aggregated by key and segment before the window over the key.
    """
    keys = quote_identifiers(comparison.keys)
    quoted_dimensions = quote_identifiers(dimensions)
    key_window = Window.partitionBy(keys)
    key_counts = {
        LEFT_ONLY: F.sum(LEFT_ROW_COUNT).over(key_window),
        RIGHT_ONLY: F.sum(RIGHT_ROW_COUNT).over(key_window),
    }
    return (
        drop_matching_rows(comparison.digested(keep=dimensions))
        .rows.groupBy(*keys, *quoted_dimensions)
        .agg(*exprs(*COUNT_ROWS_PER_SIDE))
        .withColumns(key_counts)
        .where(f"{ON_LEFT} OR {LEFT_ONLY} = 0")
        .rollup(*quoted_dimensions)
        .agg(
            *exprs(
                f"{len(quoted_dimensions)} - bit_count(grouping_id()) AS depth",
                f"sum(if({LEFT_ONLY} = 0, {RIGHT_ROW_COUNT}, 0)) AS inserted",
                f"sum(if({RIGHT_ONLY} = 0, {LEFT_ROW_COUNT}, 0)) AS deleted",
                f"sum({LEFT_ROW_COUNT} * {RIGHT_ONLY}) AS changed",
            )
        )
        .select("depth", *quoted_dimensions, "inserted", "deleted", "changed")
    )


def find_high_lift_segments(
    comparison: Comparison,
    dimensions: Sequence[str],
    min_rows: int = 10,
    min_lift: float = 2.0,
) -> DataFrame:
    """Find segments whose distinct left rows are deleted or changed at least ``min_lift`` times as often as overall.

    A segment groups by any subset of the dimensions. The ``dimensions`` column lists that subset; the rest are null.
    """
    quoted_dimensions = quote_identifiers(dimensions)
    segment_counts_df = checkpointed(
        count_row_occurrences(comparison.digested(keep=dimensions))
        .where(ON_LEFT)
        .groupBy(quoted_dimensions)
        .agg(*exprs("count(*) AS row_count", f"count_if(NOT {ON_RIGHT}) AS affected"))
    )
    overall_rate = segment_counts_df.selectExpr(
        "sum(affected) / sum(row_count)"
    ).scalar()
    dimension_name_exprs = (
        f"if(grouping({quote_identifier(name)}) = 0, {literal(name)}, NULL)"
        for name in dimensions
    )
    return (
        segment_counts_df.cube(*quoted_dimensions)
        .agg(
            *exprs(
                f"concat_ws({literal(NAME_SEPARATOR)}, {', '.join(dimension_name_exprs)}) AS dimensions",
                "sum(row_count) AS row_count",
                "sum(affected) AS affected",
            )
        )
        .withColumn("lift", F.try_divide(F.expr("affected / row_count"), overall_rate))
        .where(f"dimensions != '' AND row_count >= {min_rows} AND lift >= {min_lift}")
        .select("dimensions", *quoted_dimensions, "row_count", "affected", "lift")
    )


def detect_change_points(
    comparison: Comparison,
    dimensions: Sequence[str],
    date_column: str,
    significance: float = 0.001,
) -> DataFrame:
    """Find each segment's ``onset``: the ``date_column`` value from which more left rows are deleted or changed.

    Uses the standard cumulative sum (CUSUM) estimate: the date before which the affected row count falls furthest
    below what a constant rate predicts, taking the earliest on a tie. The result includes the distinct and affected
    row counts before and since the onset, and ``p_value``: the probability of a deviation this large under a
    constant rate, from the one-sided Kolmogorov-Smirnov test. Segments whose p-value exceeds ``significance`` are
    omitted. Only one row per date and segment is sorted.
    """
    quoted_dimensions = quote_identifiers(dimensions)
    quoted_date = quote_identifier(date_column)
    segment_window = Window.partitionBy(quoted_dimensions)
    preceding_window = segment_window.orderBy(quoted_date).rowsBetween(
        Window.unboundedPreceding, -1
    )
    metrics = {
        f"{name}_before": F.sum(name).over(preceding_window)
        for name in ("rows", "affected")
    }
    metrics |= {
        f"{name}_since": F.sum(name).over(segment_window) - metrics[f"{name}_before"]
        for name in ("rows", "affected")
    }
    rows_before, rows_since = (
        F.col(name).cast("decimal(19, 0)") for name in ("rows_before", "rows_since")
    )
    cusum = rows_before * F.col("affected_since") - rows_since * F.col(
        "affected_before"
    )
    total_rows, total_affected = (
        F.expr(f"double({name}_before + {name}_since)") for name in ("rows", "affected")
    )
    p_value = F.exp(
        F.try_divide(
            -2 * F.pow(cusum, 2),
            total_rows * total_affected * (total_rows - total_affected),
        )
    )
    candidates_df = (
        count_row_occurrences(
            comparison.where(f"{quoted_date} IS NOT NULL").digested(
                keep=[*dimensions, date_column]
            )
        )
        .where(ON_LEFT)
        .groupBy(*quoted_dimensions, quoted_date)
        .agg(*exprs("count(*) AS rows", f"count_if(NOT {ON_RIGHT}) AS affected"))
        .withColumns(metrics)
        .where(cusum > 0)
    )
    change_points_df = top_n_per_group(
        candidates_df, dimensions, [cusum.desc(), date_column], 1
    ).selectExpr(*quoted_dimensions, f"{quoted_date} AS onset", *metrics)
    return change_points_df.withColumn("p_value", p_value).where(
        F.col("p_value") <= significance
    )


def find_mismatched_loads(comparison: Comparison, load_column: str) -> DataFrame:
    """Count distinct and unmatched (``unconfirmed``) rows per ``side`` and load, for loads with unmatched rows.

    ``load_column`` is a value column that identifies the load that wrote each row, and is not itself compared.
    Rows are deduplicated per side and load before they are matched.
    """
    digested = comparison.digested(keep=[load_column])
    row_window = Window.partitionBy(
        quote_identifiers(name for name in digested.columns if name != load_column)
    )
    return (
        digested.rows.distinct()
        .withColumn(
            "is_unconfirmed",
            F.bool_and(IS_LEFT).over(row_window) == F.bool_or(IS_LEFT).over(row_window),
        )
        .groupBy(F.expr(f"{SIDE_NAME} AS side"), quote_identifier(load_column))
        .agg(*exprs("count(*) AS row_count", "count_if(is_unconfirmed) AS unconfirmed"))
        .where("unconfirmed > 0")
        .withColumn("share", F.expr("unconfirmed / row_count"))
    )
