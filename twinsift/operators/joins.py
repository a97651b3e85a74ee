"""Join large DataFrames to lookup tables that have one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from twinsift.functions.names import quote_identifier, working_name
from twinsift.functions.types import as_text

BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row and per-field overhead in a join's hash table, excluding variable-length values.
_ROW_BYTES, _FIELD_BYTES = 48, 8


def null_safe_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table using null-safe equality. ``how`` is any join type driven by the left side.

    Spark reshuffles both inputs of a null-safe join, even if the lookup table was just aggregated by the same
    key. This plan shape lets adaptive query execution (AQE) split a hot key's rows across many tasks, which it
    cannot do for a regular join that shares a stage with the aggregation.
    """
    key_aliases = {
        key: working_name(f"fact_key_{index}") for index, key in enumerate(join_keys)
    }
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def estimated_bytes_sql(schema: StructType) -> str:
    """Build a SQL aggregate that estimates the in-memory broadcast size in bytes, or 0 for empty input."""
    fixed_bytes = f"{_ROW_BYTES + _FIELD_BYTES * len(schema)}L"
    length_exprs = (
        f"coalesce(octet_length({as_text(quote_identifier(field.name), field.dataType)}), 0)"
        for field in schema
        if not isinstance(field.dataType, NumericType)
    )
    return f"coalesce(sum({' + '.join([fixed_bytes, *length_exprs])}), 0)"


def broadcast_if_small(lookup_df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its ``size`` is at most ``BROADCAST_BYTES``.

    If omitted, ``size`` is computed with ``estimated_bytes_sql``. Larger DataFrames use a shuffle join. AQE would
    also detect a small input, but only after shuffling the large side of the join.
    """
    if size is None:
        [size] = lookup_df.selectExpr(estimated_bytes_sql(lookup_df.schema)).first()
    return F.broadcast(lookup_df) if size <= BROADCAST_BYTES else lookup_df
