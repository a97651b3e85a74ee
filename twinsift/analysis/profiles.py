"""Column-level profiling of two tables, with no join key required.

All columns are unpivoted and counted by value in a single aggregation, so a wide table is scanned once and
skewed values are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import array_of, exprs, literal, quote_identifier
from twinsift.functions.scalars import is_finite
from twinsift.functions.types import as_text, is_floating, with_comparable_types
from twinsift.operators.cancellation import (
    COUNT_ROWS_PER_SIDE,
    LEFT_ROW_COUNT,
    RIGHT_ROW_COUNT,
)
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.ordered import with_running_totals
from twinsift.sources.scratch import checkpointed


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per value: the column ``position``, plus ``number`` for floats or ``text`` otherwise."""
    numeric_structs, text_structs = [], []
    for position, name in enumerate(columns):
        if name in df.columns:
            column_sql = quote_identifier(name)
            data_type = df.schema[name].dataType
            if is_floating(data_type):
                numeric_structs.append(
                    f"struct({position} AS position, double({column_sql}) AS number)"
                )
            else:
                text_structs.append(
                    f"struct({position} AS position, {as_text(column_sql, data_type)} AS text)"
                )

    # Each branch of the union scans only its own columns. The casts set the type when a branch has no columns.
    numeric_df, text_df = (
        df.selectExpr(
            IS_LEFT,
            f"inline(CAST({array_of(structs)} AS array<struct<position int, {field}>>))",
        )
        for structs, field in (
            (numeric_structs, "number double"),
            (text_structs, "text string"),
        )
    )
    return numeric_df.unionByName(text_df, allowMissingColumns=True)


def _count_values(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.groupBy("position", "number", "text").agg(
        *exprs(*COUNT_ROWS_PER_SIDE)
    )


def _column_name_sql(columns: Sequence[str]) -> str:
    return f"{array_of(map(literal, columns))}[position] AS column_name"


def compare_column_statistics(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each side's null count, exact distinct count, min, max and mean for every column in either table.

    Min, max and mean use only the finite values of floating-point columns. Statistics are null for a side that
    lacks the column.
    """
    columns = list(dict.fromkeys(left.columns + right.columns))
    sides = {"left": (left, LEFT_ROW_COUNT), "right": (right, RIGHT_ROW_COUNT)}
    left_unpivoted_df, right_unpivoted_df = (
        _unpivot_columns(
            with_comparable_types(df).withColumn(IS_LEFT, F.lit(side == "left")),
            columns,
        )
        for side, (df, _) in sides.items()
    )
    metrics = {}
    for side, (df, count_column) in sides.items():
        has_column = (
            f"{array_of(str(name in df.columns) for name in columns)}[position]"
        )
        finite_filter = f"FILTER (WHERE {count_column} > 0 AND {is_finite('number')})"
        for metric, metric_sql in {
            "nulls": f"coalesce(sum({count_column}) FILTER (WHERE number IS NULL AND text IS NULL), 0)",
            "distinct": f"count_if({count_column} > 0 AND (number IS NOT NULL OR text IS NOT NULL))",
            "min": f"min(number) {finite_filter}",
            "max": f"max(number) {finite_filter}",
            "mean": f"sum(number * {count_column}) {finite_filter} / sum({count_column}) {finite_filter}",
        }.items():
            metrics.setdefault(metric, []).append(
                F.expr(f"if({has_column}, {metric_sql}, NULL) AS {side}_{metric}")
            )

    positions_df = left.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return (
        _count_values(left_unpivoted_df.union(right_unpivoted_df))
        .unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(*(column for side_exprs in metrics.values() for column in side_exprs))
        .selectExpr(_column_name_sql(columns), "* EXCEPT (position)")
    )


def compute_distribution_distances(comparison: Comparison) -> DataFrame:
    """Compute the exact ``distance`` (0 to 1) between the left and right distributions of each value column.

    The ``measure`` is Kolmogorov-Smirnov ('ks') over the finite values of floating-point columns, and total
    variation ('tv'), counting null as a value, for all other columns. The distance is null if a side has no values.
    """
    columns = comparison.values
    floating_flags = [is_floating(comparison.type_of(name)) for name in columns]
    is_numeric = f"{array_of(map(str, floating_flags))}[position]"
    unpivoted_df = _unpivot_columns(comparison.rows, columns).where(
        f"NOT {is_numeric} OR {is_finite('number')}"
    )
    counts_df = checkpointed(_count_values(unpivoted_df))

    positions_df = counts_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS position")
    totals_df = (
        counts_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            *exprs(
                f"coalesce(sum({LEFT_ROW_COUNT}), 0) AS left_values",
                f"coalesce(sum({RIGHT_ROW_COUNT}), 0) AS right_values",
            )
        )
    )

    def proportion_diff_sql(left_count: str, right_count: str) -> str:
        return f"abs(try_divide({left_count}, left_values) - try_divide({right_count}, right_values))"

    running_counts = {"left_so_far": LEFT_ROW_COUNT, "right_so_far": RIGHT_ROW_COUNT}
    distance_sql = f"if({is_numeric}, max({proportion_diff_sql(*running_counts)}), sum({proportion_diff_sql(LEFT_ROW_COUNT, RIGHT_ROW_COUNT)}) / 2) AS distance"
    # Totals and distances have one row per column, so both are small enough to broadcast.
    distances_df = (
        with_running_totals(counts_df, ["position"], ["number", "text"], running_counts)
        .join(F.broadcast(totals_df), "position")
        .groupBy("position")
        .agg(F.expr(distance_sql))
    )
    return totals_df.join(F.broadcast(distances_df), "position", "left").selectExpr(
        _column_name_sql(columns),
        f"if({is_numeric}, 'ks', 'tv') AS measure",
        "left_values",
        "right_values",
        "distance",
    )
