"""Shared test helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from twinsift import Comparison, Rules

NAN, INF = math.nan, math.inf


def data_folder(scale: str) -> str:
    """Return the directory of exported tables for a scale factor.

    The 'odd' dataset, a copy with extra nulls and duplicates, is optional; the test is skipped if it is missing.
    """
    folder = Path(os.environ["TEST_DATA_DIR"], scale)
    if scale == "odd" and not folder.exists():
        pytest.skip("There is no odd copy of the tables")
    return str(folder)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so Spark can read it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    rows = list(rows)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = [
        pa.array([row[index] for row in rows], field.type)
        for index, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(columns, schema=arrow_schema), spark_schema
    )


def create_comparison(
    spark: SparkSession, schema: str, left: Iterable[tuple], right: Iterable[tuple]
) -> Comparison:
    """Create a Comparison from literal rows, using the first column as the key."""
    left_df = create_df(spark, schema, left)
    right_df = create_df(spark, schema, right)
    return Comparison.of(left_df, right_df, Rules(left_df.columns[:1]))


def plain(value):
    """Normalize a value to a hashable form in which null equals null, NaN equals NaN and -0.0 equals 0.0."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    if isinstance(value, Decimal):
        return value.normalize() + 0
    if isinstance(value, dict):
        return plain(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the normalized rows as a multiset."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def assert_close_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Like ``assert_rows``, but with a tolerance for computed doubles, whose rounding depends on summation order."""

    def sort_rows(rows) -> list[tuple]:
        return sorted(
            to_multiset(rows).elements(),
            key=lambda row: [repr(v) for v in row if not isinstance(v, float)],
        )

    def is_close(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


# Result columns that hold computed doubles. Results without any of them must match the reference SQL exactly.
_COMPUTED_DOUBLES = {"left_mean", "distance", "slope", "p_value"}


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the result has the same schema and rows as ``query`` run in DuckDB over the same tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        schema = from_arrow_schema(
            pa.table(expected.limit(0)).schema, prefer_timestamp_ntz=True
        )
        assert result_df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        compare = (
            assert_close_rows
            if _COMPUTED_DOUBLES & set(result_df.columns)
            else assert_rows
        )
        compare(result_df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def roc_auc(examples: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one, counting ties as half."""
    examples = list(examples)
    positives, negatives = (
        [score for label, score in examples if bool(label) == is_positive]
        for is_positive in (True, False)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
