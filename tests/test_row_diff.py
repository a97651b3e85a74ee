"""Tests for the row diff and its underlying set operations."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from tests import brute_force
from tests.brute_force import SCHEMA, make_edge_case_rows
from tests.support import NAN, assert_rows, create_comparison, create_df, plain
from twinsift import Comparison, Labels, Rules, diff, diff_rows
from twinsift.operators import cancellation
from twinsift.operators.first_differences import first_differences
from twinsift.operators.key_counts import diff_counts, diff_sizes, key_states
from twinsift.operators.row_diff import diff_without_values

TEXT_SCHEMA = "key string, value string"
NUMBERED_LEFT = [(digit, digit) for digit in "123456"]
NUMBERED_RIGHT = [
    ("2", "3"),
    ("2", "4"),
    ("2", "2"),
    ("1", "3"),
    ("1", "6"),
    ("6", "6"),
]


def count_diff_types(diff_df) -> Counter:
    return Counter(row[0] for row in diff_df.collect())


def test_common_rows_are_removed_before_pairing_duplicate_keys(spark):
    diff_df = diff(
        create_df(spark, TEXT_SCHEMA, NUMBERED_LEFT),
        create_df(spark, TEXT_SCHEMA, NUMBERED_RIGHT),
        ["key"],
    )
    assert diff_df.columns == [
        "diff_type",
        "changed_columns",
        "key",
        "left_value",
        "right_value",
    ]
    changed = [("C", "value", "1", "1", new) for new in "36"]
    inserted = [("I", "", "2", None, new) for new in "34"]
    assert_rows(
        diff_df, changed + inserted + [("D", "", old, old, None) for old in "345"]
    )


def test_changed_columns_has_one_position_per_value_column(spark):
    schema = "key string, anotherKey string, anyValue string, anotherValue string"
    left = [
        (f"key{'1' * n}", f"key{'2' * n}", f"value{'1' * n}", f"value{'2' * n}")
        for n in range(1, 6)
    ]
    right = [
        left[0],
        ("key1", "key2", "value11", "value22"),
        ("key1", "key3", "value1", "value2"),
        ("key2", "key1", "value1", "value2"),
        ("key11111", "key22222", "DIFF", "value22222"),
    ]
    diff_df = diff(
        create_df(spark, schema, left), create_df(spark, schema, right), ["key"]
    )
    assert count_diff_types(diff_df) == {"I": 3, "D": 3, "C": 1}
    assert_rows(
        diff_df.where("diff_type = 'C'").select("changed_columns"), [("::anyValue::",)]
    )


def test_columns_missing_from_one_side_can_be_excluded(spark):
    left = [
        ("t1", "a", "x", "p"),
        ("t2", "b", "x", "q"),
        ("t3", "c", "x", "r"),
        ("t6", "same", "x", "s"),
    ]
    right = [("t5", "d"), ("t4", "e"), ("t3", "f"), ("t3", "g"), ("t6", "same")]
    left_df = create_df(
        spark, f"{TEXT_SCHEMA}, ignorableColumn string, ignorable string", left
    )
    diff_df = diff(
        left_df,
        create_df(spark, TEXT_SCHEMA, right),
        ["key"],
        exclude=["ignorable", "ignorableColumn"],
    )
    assert count_diff_types(diff_df) == {"I": 2, "D": 2, "C": 2}


def test_diff_without_key_reports_only_inserts_and_deletes(spark):
    diff_df = diff(
        create_df(spark, TEXT_SCHEMA, NUMBERED_LEFT),
        create_df(spark, TEXT_SCHEMA, NUMBERED_RIGHT),
    )
    assert diff_df.columns == ["diff_type", "changed_columns", "key", "value"]
    assert count_diff_types(diff_df) == {"I": 4, "D": 4}


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ([(None, None), (1, 1.0)], [(1, 1.0)], [("D", "", None, None, None)]),
        ([(None, 5.0)], [(None, None)], [("C", "v", None, 5.0, None)]),
        ([(1, 1.0)] * 3, [(1, 1.0)], []),
        ([(1, NAN), (2, 0.0)], [(1, NAN), (2, -0.0)], []),
        ([], [(1, 1.0)], [("I", "", 1, None, 1.0)]),
        ([], [], []),
    ],
    ids=[
        "null row deleted",
        "changed to null row",
        "repeats",
        "NaN and zeros",
        "no left rows",
        "no rows",
    ],
)
def test_edge_cases(spark, left, right, expected):
    assert_rows(
        diff_rows(create_comparison(spark, "k int, v double", left, right)), expected
    )


@pytest.mark.parametrize("key_width", [1, 2, 3, 4])
def test_diff_matches_brute_force(spark, either_plan, key_width):
    left, right = make_edge_case_rows(seed=key_width)
    columns = ["k", *brute_force.VALUE_COLUMNS]
    diff_df = diff(
        create_df(spark, SCHEMA, left),
        create_df(spark, SCHEMA, right),
        columns[:key_width],
    )
    assert_rows(diff_df, brute_force.diff(left, right, columns[key_width:]))


def test_diff_handles_unbalanced_and_one_sided_hot_keys(spark, either_plan):
    left = [(1, n) for n in range(30)] + [(2, n) for n in range(30)] + [(3, 0)]
    right = [(1, -1)] + [(3, n) for n in range(1, 30)] + [(None, n) for n in range(30)]
    assert_rows(
        diff_rows(create_comparison(spark, "k int, v int", left, right)),
        brute_force.diff(left, right, ["v"]),
    )


@pytest.mark.parametrize("crowded", [True, False])
def test_incorrect_skew_hint_does_not_change_result(spark, crowded):
    left, right = make_edge_case_rows(seed=5)
    comparison = replace(create_comparison(spark, SCHEMA, left, right), crowded=crowded)
    assert_rows(diff_rows(comparison), brute_force.diff(left, right))


def test_swapping_the_sides_swaps_inserts_and_deletes(spark):
    left, right = (
        create_df(spark, SCHEMA, rows) for rows in make_edge_case_rows(seed=6)
    )
    forward = count_diff_types(diff(left, right, ["k"]))
    reverse = count_diff_types(diff(right, left, ["k"]))
    assert (forward["I"], forward["D"], forward["C"]) == (
        reverse["D"],
        reverse["I"],
        reverse["C"],
    )


def test_both_sides_can_derive_from_same_dataframe(spark):
    df = spark.range(4).selectExpr("id", "id * 2 AS v")
    assert diff(df, df, ["id"]).isEmpty()
    diff_df = diff(df.where("id < 3"), df.where("id > 0"), ["id"])
    assert_rows(diff_df, [("D", "", 0, 0, None), ("I", "", 3, None, 6)])


def test_key_columns_follow_requested_order(spark):
    df = create_df(spark, "a int, b int, c int", [])
    assert diff(df, df, ["c", "a"]).columns[2:] == ["c", "a", "left_b", "right_b"]


def test_diff_supports_special_column_names_and_custom_labels(spark, either_plan):
    names = ["entry.key", "it's {`odd`}\\", "diff", "count"]
    left = create_df(
        spark,
        "a int, b int, c int, d int",
        [(1, n, 0, 0) for n in range(5)] + [(2, 0, 0, 0)],
    ).toDF(*names)
    right = create_df(
        spark, "a int, b int, c int, d int", [(1, 9, 1, 0), (3, 0, 0, 0)]
    ).toDF(*names)
    diff_df = diff(
        left,
        right,
        names[:1],
        labels=Labels("diff", "what.changed", "old", "new", "+", "-", "'"),
    )
    assert diff_df.columns[:5] == [
        "diff",
        "what.changed",
        "entry.key",
        f"old_{names[1]}",
        f"new_{names[1]}",
    ]
    expected = [("'", f"{names[1]}::diff::", 1)] * 5 + [("-", "", 2), ("+", "", 3)]
    assert_rows([row[:3] for row in diff_df.collect()], expected)


def test_shared_columns_are_aligned_by_name(spark):
    left = create_df(
        spark, "k int, a int, b int, gone int", [(1, 1, 2, 0), (2, 1, 2, 0)]
    )
    right = create_df(
        spark,
        "added int, b int, k int, a int",
        [(0, 2, 1, 1), (0, 3, 2, 4), (0, 0, 3, 0)],
    )
    diff_df = diff_without_values(
        Comparison.of_shared_columns(left, right, Rules(["k"]))
    )
    assert_rows(diff_df, [("C", "a::b", 2, 2), ("I", "", 3, 0)])


def test_set_operations_match_spark_builtins(spark):
    left, right = (
        create_df(spark, SCHEMA, rows) for rows in make_edge_case_rows(seed=7)
    )
    comparison = Comparison.of(left, right)
    assert_rows(cancellation.common_rows(comparison), left.intersect(right))
    assert_rows(cancellation.left_only_rows(comparison), left.subtract(right))
    assert_rows(cancellation.right_only_rows(comparison), right.subtract(left))


def test_duplicate_count_mismatches_are_reported(spark):
    left, right = make_edge_case_rows(seed=8)
    left_counts = Counter(map(plain, left))
    right_counts = Counter(map(plain, right))
    expected = [
        (*row, left_counts[row], right_counts[row])
        for row in left_counts | right_counts
        if left_counts[row] != right_counts[row]
    ]
    assert_rows(
        cancellation.multiplicity_mismatches(
            create_comparison(spark, SCHEMA, left, right)
        ),
        expected,
    )


def test_diff_counts_and_sizes_match_full_diff(spark):
    left, right = make_edge_case_rows(seed=9)
    comparison = create_comparison(spark, SCHEMA, left, right)
    expected_diff = brute_force.diff(left, right)
    assert_rows(
        diff_counts(comparison), Counter(row[0] for row in expected_diff).items()
    )
    counts_by_key = Counter((row[2], row[0]) for row in expected_diff)
    sizes_df = diff_sizes(comparison).select("k", "diff_type", "diff_rows")
    assert_rows(sizes_df, [(*key, count) for key, count in counts_by_key.items()])


def test_key_with_added_row_is_marked_changed(spark):
    comparison = create_comparison(
        spark,
        "k int, v int",
        [(1, 0), (2, 0), (3, 0)],
        [(1, 0), (2, 0), (2, 1), (None, 0)],
    )
    assert_rows(key_states(comparison), [(1, None), (2, "C"), (3, "D"), (None, "I")])


@pytest.mark.parametrize(
    ("key_width", "count"), [(1, 1), (1, 6), (1, 40), (1, 1000), (4, 7)]
)
def test_first_differences_match_prefix_of_sorted_diff(spark, key_width, count):
    left, right = make_edge_case_rows(seed=10)
    left, right = (
        [(None if row[0] == 7 else row[0], *row[1:]) for row in rows]
        for rows in (left, right)
    )
    columns = ["k", *brute_force.VALUE_COLUMNS]
    expected_diff = brute_force.diff(left, right, columns[key_width:])
    sorted_diff = sorted(
        expected_diff, key=lambda row: brute_force.spark_order(row[:1] + row[2:])
    )
    comparison = create_comparison(spark, SCHEMA, left, right).keyed_by(
        *columns[:key_width]
    )
    assert_rows(first_differences(comparison, count), sorted_diff[:count])
