"""Point-in-time alignment of both sides, for comparing exports taken at different times."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, quote_identifier, working_name
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.crowding import detect_skew
from twinsift.operators.joins import null_safe_lookup

_LATEST = working_name("latest")


def as_of(comparison: Comparison, loaded_at: str, cutoff: Column) -> Comparison:
    """Keep the latest rows loaded at or before the cutoff for each side and fully non-null key, including ties.

    The ``loaded_at`` column is excluded from the resulting comparison. A window function finds the latest load time
    by reusing the diff's shuffle, but sends all rows for a key to one task. If any key is skewed, the latest load
    times are instead aggregated separately and joined back.
    """
    load_time = F.col(quote_identifier(loaded_at))
    is_left = F.col(IS_LEFT)
    filtered = detect_skew(comparison.without_null_keys().where(load_time <= cutoff))
    if filtered.crowded:
        join_keys = [*filtered.keys, IS_LEFT]
        latest_loads = filtered.rows.groupBy(quote_identifiers(join_keys)).agg(
            F.max(load_time).alias(_LATEST)
        )
        rows = null_safe_lookup(filtered.rows, latest_loads, join_keys)
    else:
        key_window = Window.partitionBy(quote_identifiers(filtered.keys))
        left_latest, right_latest = (
            F.max(F.when(on_side, load_time)).over(key_window)
            for on_side in (is_left, ~is_left)
        )
        rows = filtered.rows.withColumn(
            _LATEST, F.when(is_left, left_latest).otherwise(right_latest)
        )
    value_columns = (name for name in filtered.values if name != loaded_at)
    return filtered.with_rows(rows.where(load_time >= F.col(_LATEST))).only(
        *value_columns
    )
