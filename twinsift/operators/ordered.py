"""Compute top-N rows and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from twinsift.functions.names import (
    quote_identifiers,
    struct_of,
    quote_identifier,
    working_name,
)
from twinsift.operators.joins import null_safe_lookup
from twinsift.session import shuffle_partitions
from twinsift.sources.scratch import checkpointed

# Up to this rank, Spark by default applies a window group limit within each task before the shuffle.
MAX_RANK = 1000
RANK = working_name("rank")

_SLICE = working_name("slice")
_PLACE = working_name("place")
_NEXT_CUT = working_name("next_cut")
# Same sample size per partition as Spark's range partitioning. A single task sorts the sample, so the
# sampling fraction is capped for small inputs.
_DRAWS_PER_SLICE, _MAX_SHARE_DRAWN = 300, 0.05


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str = RANK,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the ``rank`` column."""
    if not 1 <= count <= MAX_RANK:
        raise ValueError(f"Can keep 1 to {MAX_RANK} rows per group, not {count}")
    order = [
        quote_identifier(column) if isinstance(column, str) else column
        for column in order
    ]
    row_number = F.row_number().over(
        Window.partitionBy(quote_identifiers(group)).orderBy(order)
    )
    return rows.withColumn(rank, row_number).where(
        f"{quote_identifier(rank)} <= {count}"
    )


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    *,
    small_groups: bool = False,
) -> DataFrame:
    """Add running totals per group. ``totals`` maps output column names to the SQL expressions to sum.

    The expressions must be non-null, and ``order`` must have no ties.

    A regular window sorts each group in a single task, which is only suitable for ``small_groups``. Otherwise, the
    rows are range-partitioned evenly by the global sort order, summed within each partition, and offset by their
    group's total from earlier partitions. Either way, the rows are shuffled once.
    """
    if small_groups:
        return _with_window_sums(rows, group, order, totals)
    num_partitions = shuffle_partitions(rows.sparkSession)
    observation = Observation()
    checkpointed_df = checkpointed(
        rows.observe(observation, F.expr("count(*) AS size"))
    )
    keyed_df = checkpointed_df.withColumn(
        _PLACE, F.expr(struct_of(dict.fromkeys([*group, *order])))
    )
    assigned_df = _assign_slices(
        keyed_df,
        _sample_range_bounds(keyed_df, observation.get["size"], num_partitions),
        num_partitions,
    )
    partition_columns = [_SLICE, *group]
    offset_columns = {
        name: working_name(f"carry_{index}") for index, name in enumerate(totals)
    }
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets_df = F.broadcast(
        _compute_slice_offsets(
            assigned_df,
            group,
            {offset_columns[name]: expr for name, expr in totals.items()},
        )
    )

    # Hash partitioning would assign several ranges to some tasks and none to others.
    repartitioned_df = assigned_df.drop(_PLACE, _NEXT_CUT).repartitionById(
        num_partitions, _SLICE
    )
    partial_sums_df = null_safe_lookup(
        _with_window_sums(repartitioned_df, partition_columns, order, totals),
        offsets_df,
        partition_columns,
    )
    adjusted_totals = {
        name: F.expr(f"{quote_identifier(name)} + coalesce({offset}, 0)")
        for name, offset in offset_columns.items()
    }
    return partial_sums_df.withColumns(adjusted_totals).drop(
        _SLICE, *offset_columns.values()
    )


def _sample_range_bounds(rows: DataFrame, size: int, num_partitions: int) -> Column:
    """Return sorted, distinct range bounds on the sort key ``_PLACE`` that partition ``size`` rows evenly.

    The bounds come from a sample. They affect which task sums a row, never the result.
    """
    sample_df = rows.select(_PLACE).sample(
        min(num_partitions * _DRAWS_PER_SLICE / max(size, 1), _MAX_SHARE_DRAWN), seed=0
    )
    quantiles_df = sample_df.selectExpr(
        _PLACE, f"ntile({num_partitions}) OVER (ORDER BY {_PLACE}) AS {_SLICE}"
    )
    is_boundary = " AND ".join(
        f"{name} > lag({name}) OVER (ORDER BY {_PLACE})" for name in (_SLICE, _PLACE)
    )
    bounds_df = quantiles_df.selectExpr(f"if({is_boundary}, {_PLACE}, NULL) AS cut")
    return checkpointed(
        bounds_df.selectExpr("sort_array(collect_list(cut)) AS cuts")
    ).scalar()


def _assign_slices(rows: DataFrame, bounds: Column, num_partitions: int) -> DataFrame:
    """Add each row's partition id (``_SLICE``) and upper bound (``_NEXT_CUT``) using binary search.

    The partition id is the number of bounds at or below the row's ``_PLACE``. ``repartitionByRange`` only exposes
    the id after a shuffle, and a window over each partition would then shuffle again.
    """
    rows = rows.withColumn(_SLICE, F.lit(0))
    for bit in reversed(range((num_partitions - 1).bit_length())):
        # The optimizer inlines each reference to the previous step; a third would slow planning with many partitions.
        is_at_or_above_bound = F.try_element_at(
            bounds, F.col(_SLICE) + 2**bit
        ) <= F.col(_PLACE)
        rows = rows.withColumn(
            _SLICE, F.col(_SLICE) + F.when(is_at_or_above_bound, 2**bit).otherwise(0)
        )
    return rows.withColumn(_NEXT_CUT, F.get(bounds, F.col(_SLICE)))


def _compute_slice_offsets(
    assigned_df: DataFrame, group: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Return the first group of each partition (``_SLICE``) with that group's totals over all earlier partitions.

    Rows whose group does not span the next bound are set to null, so they aggregate into one row before the shuffle.
    """
    same_group_conditions = (
        f"{name} <=> {_NEXT_CUT}.{name}" for name in quote_identifiers(group)
    )
    spans_boundary = " AND ".join([f"{_NEXT_CUT} IS NOT NULL", *same_group_conditions])
    column_exprs = {
        _SLICE: f"{_SLICE} + 1",
        **{name: quote_identifier(name) for name in group},
        **totals,
    }
    carryover_df = assigned_df.selectExpr(
        *(
            f"if({spans_boundary}, {expr}, NULL) AS {quote_identifier(name)}"
            for name, expr in column_exprs.items()
        )
    )
    subtotals_df = carryover_df.groupBy(quote_identifiers([_SLICE, *group])).agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    return _with_window_sums(
        subtotals_df, group, [_SLICE], {name: name for name in totals}
    )


def _with_window_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    ordered_window = Window.partitionBy(quote_identifiers(group)).orderBy(
        quote_identifiers(order)
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumns(
        {
            name: F.expr(f"sum({expr})").over(cumulative_window)
            for name, expr in totals.items()
        }
    )
