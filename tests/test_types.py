"""Tests for comparing columns of mixed, nested and uncommon types, by value and by digest."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DataType

from tests.support import assert_rows
from twinsift import Comparison, IncomparableTypes, Rules, diff, diff_rows
from twinsift.functions.types import common_type
from twinsift.operators.key_counts import diff_counts


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("int", "bigint", "bigint"),
        ("float", "int", "double"),
        ("double", "decimal(18,2)", "double"),
        ("bigint", "decimal(5,2)", "decimal(21,2)"),
        ("decimal(10,1)", "decimal(6,4)", "decimal(13,4)"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("timestamp", "timestamp_ntz", "timestamp"),
        ("int", "string", "string"),
        ("void", "array<int>", "array<int>"),
        (
            "map<int,array<int>>",
            "map<bigint,array<string>>",
            "map<bigint,array<string>>",
        ),
        ("struct<a:int>", "struct<a:double>", "struct<a:double>"),
    ],
)
def test_type_widening_is_symmetric(spark, left, right, expected):
    left = DataType.fromDDL(left)
    right = DataType.fromDDL(right)
    assert (
        common_type(left, right).simpleString()
        == common_type(right, left).simpleString()
        == expected
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("true", "1"),
        ("array(1)", "1"),
        ("array(1L)", "array(1D)"),
        ("array(1)", "'[1]'"),
        ("struct(1 AS a)", "struct(1 AS b)"),
        ("INTERVAL 1 DAY", "INTERVAL 1 MONTH"),
    ],
)
def test_incomparable_types_raise_with_column_name(spark, left, right):
    with pytest.raises(IncomparableTypes, match="Column v"):
        diff(spark.sql(f"SELECT {left} AS v"), spark.sql(f"SELECT {right} AS v"))


def make_single_row_comparison(spark, cases: list[tuple[str, str]]) -> Comparison:
    left, right = (
        spark.range(1).selectExpr(
            "id", *(f"{case[side]} AS c{index}" for index, case in enumerate(cases))
        )
        for side in (0, 1)
    )
    return Comparison.of(left, right, Rules(["id"]))


EQUAL_CASES = [
    ("1", "1L"),
    ("1.5D", "1.50BD"),
    ("9007199254740992L", "9007199254740992D"),
    ("0L", "-0.0F"),
    ("CAST(100 AS decimal(38,0))", "CAST(100 AS decimal(38,18))"),
    ("CAST(0 AS decimal(38,2))", "CAST(0 AS decimal(38,18))"),
    ("CAST(1e-8 AS decimal(38,8))", "CAST(1e-8 AS decimal(38,18))"),
    ("42", "'42'"),
    ("DATE '2024-03-31'", "TIMESTAMP_NTZ '2024-03-31 00:00:00'"),
    ("array(0.0D, double('NaN'))", "array(-0.0D, -double('NaN'))"),
    ("struct(-0.0F AS x)", "struct(0.0F AS x)"),
    ("map('a', 1, 'b', NULL)", "map('b', NULL, 'a', 1)"),
    (
        "array(struct(map(1, map(2, 0, 3, 0)) AS m))",
        "array(struct(map(1, map(3, 0, 2, 0)) AS m))",
    ),
    ("""parse_json('{"a": 1, "b": 2}')""", """parse_json('{"b":2,"a":1}')"""),
    ("X'00ff'", "X'00ff'"),
    ("INTERVAL 1 DAY", "INTERVAL 1 DAY"),
]
UNEQUAL_CASES = [
    ("9007199254740993L", "9007199254740992D"),
    ("9223372036854775807L", "9223372036854775808D"),
    ("1L", "double('NaN')"),
    (f"{10**37}BD", "CAST(1 AS decimal(38,18))"),
    ("CAST(1 AS decimal(38,0))", "CAST(1.000000000000000001BD AS decimal(38,18))"),
    ("42", "'0042'"),
    ("42", "'n/a'"),
    ("''", "string(NULL)"),
    ("array(1, 2)", "array(2, 1)"),
    ("array(1, NULL)", "array(NULL, 1)"),
    ("CAST(array() AS array<int>)", "CAST(NULL AS array<int>)"),
    ("array(array(1), array(2))", "array(array(1, 2), array())"),
    ("struct(int(NULL) AS a)", "CAST(NULL AS struct<a: int>)"),
    ("struct('ab' AS a, 'c' AS b)", "struct('a' AS a, 'bc' AS b)"),
    ("struct(1 AS a, int(NULL) AS b)", "struct(int(NULL) AS a, 1 AS b)"),
    ("map('a', int(NULL))", "CAST(map() AS map<string, int>)"),
    ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
]


@pytest.mark.parametrize("ansi", [True, False])
def test_equal_values_match_by_row_and_by_digest(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    comparison = make_single_row_comparison(spark, EQUAL_CASES)
    assert diff_rows(comparison).isEmpty()
    assert diff_counts(comparison).isEmpty()


def test_unequal_values_are_reported_in_changed_columns(spark):
    comparison = make_single_row_comparison(spark, UNEQUAL_CASES)
    assert_rows(
        diff_rows(comparison).select("changed_columns"),
        [("::".join(comparison.values),)],
    )


def test_unequal_values_have_different_digests(spark):
    comparison = make_single_row_comparison(spark, UNEQUAL_CASES)
    for column_name, case in zip(comparison.values, UNEQUAL_CASES):
        hashed_comparison = comparison.only(column_name).digested()
        left, right = hashed_comparison.rows.select(*hashed_comparison.values).collect()
        assert left[0] != right[0] and left[1] != right[1], case
