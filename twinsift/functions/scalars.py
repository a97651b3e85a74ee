"""Numeric and datetime SQL helpers shared by several jobs."""

from __future__ import annotations

from pyspark.sql.types import DataType, TimestampType


def is_finite(value: str) -> str:
    """Return SQL that is true for a finite number, false for NaN or infinity, and null for null input."""
    return f"(abs(CAST({value} AS double)) < CAST('Infinity' AS double))"


def to_year_month(value: str) -> str:
    """Return SQL that formats a date or timestamp as ``yyyy-MM``."""
    return f"date_format(CAST({value} AS date), 'yyyy-MM')"


def to_epoch_micros(value: str, data_type: DataType) -> str:
    """Return SQL that converts a date or timestamp to epoch microseconds, independent of the session time zone."""
    if isinstance(data_type, TimestampType):
        return f"unix_micros({value})"
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', CAST({value} AS timestamp_ntz))"


def varies(value: str) -> str:
    """Return aggregate SQL that checks whether a group has multiple distinct values, counting null as a value."""
    return f"(NOT min({value}) <=> max({value}) OR count({value}) NOT IN (0, count(*)))"
