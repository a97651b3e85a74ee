"""Tests for root cause analysis: change points, mismatched loads, shifted text and constraint violations."""

from __future__ import annotations

import math
import random
from datetime import date

from tests.support import INF, NAN, assert_close_rows, assert_rows, create_comparison
from twinsift.analysis.constraints import compare_constraint_violations
from twinsift.analysis.contents import find_shifted_text
from twinsift.analysis.segments import find_mismatched_loads, detect_change_points
from twinsift.queries.causes import POSTING_CONSTRAINTS


def test_change_point_is_first_day_of_higher_mismatch_rate(spark):
    missing_days = {None: {2, 7, 8, 10}, "mended": {1, 2}, "sound": set()}
    left = [
        (key, kind, date(2024, 5, 1 + key // 5))
        for kind in missing_days
        for key in range(50)
    ]
    right = [row for row in left if row[2].day not in missing_days[row[1]]]
    comparison = create_comparison(
        spark, "k int, kind string, day date", left * 2 + [(0, "sound", None)], right
    )
    p_value = math.exp(-2 * (25 / 30 - 5 / 20) ** 2 * 20 * 30 / 50)
    assert_close_rows(
        detect_change_points(comparison, ["kind"], "day"),
        [(None, date(2024, 5, 7), 30, 5, 20, 15, p_value)],
    )


def test_randomly_missing_rows_have_no_change_point(spark):
    rng = random.Random(1)
    left = [
        (key, key % 10, date(2024, rng.randint(1, 12), rng.randint(1, 28)))
        for key in range(20_000)
    ]
    right = [row for row in left if rng.random() > 0.1]
    assert detect_change_points(
        create_comparison(spark, "k int, kind int, day date", left, right),
        ["kind"],
        "day",
    ).isEmpty()


def test_unmatched_rows_are_attributed_to_every_source_load(spark):
    left = [
        (1, NAN, "a"),
        (2, 1.0, "a"),
        (2, 1.0, "a"),
        (2, 1.0, None),
        (None, None, "b"),
    ]
    right = [(1, NAN, "x"), (None, None, "x"), (2, 2.0, "y")]
    loads_df = find_mismatched_loads(
        create_comparison(spark, "k int, v double, load string", left, right), "load"
    )
    assert_rows(
        loads_df,
        [
            ("left", "a", 2, 1, 0.5),
            ("left", None, 1, 1, 1.0),
            ("right", "y", 1, 1, 1.0),
        ],
    )


def test_detects_text_shifted_between_adjacent_columns_in_either_direction(spark):
    left = [
        (1, "ab🧾", "c", "", 0),
        (2, "a", None, "bc", 0),
        (3, "a", "b", "", 0),
        (4, "", None, "", 0),
    ]
    right = [
        (1, "a", "b🧾c", "", 0),
        (2, "a", "bc", None, 1),
        (3, "b", "a", "", 0),
        (4, None, "", "", 0),
    ]
    comparison = create_comparison(
        spark, "k int, x string, y string, z string, n int", left, right
    )
    assert_rows(
        find_shifted_text(comparison), [(1, "x", "y", "b🧾"), (2, "z", "y", "bc")]
    )
    assert find_shifted_text(comparison.only("z", "n")).isEmpty()


def test_detects_shifted_text_with_null_and_duplicate_keys(spark):
    left = [
        (None, "ab", "c"),
        (None, "x", "y"),
        (1, "de", "f"),
        (1, "g", "h"),
        (2, "ij", "k"),
        (2, "i", "jk"),
    ]
    right = [
        (None, "a", "bc"),
        (None, "x", "z"),
        (1, "def", None),
        (1, "", "gh"),
        (2, "ij", "k"),
        (3, "d", "ef"),
    ]
    expected = [(None, "x", "y", "b"), (1, "y", "x", "f"), (1, "x", "y", "g")]
    assert_rows(
        find_shifted_text(
            create_comparison(spark, "k int, x string, y string", left * 2, right)
        ),
        expected,
    )


def test_nan_or_infinite_rate_violates_constraint(spark):
    right = list(enumerate([NAN, INF, -0.0, 2.0, None]))
    comparison = create_comparison(
        spark, "k int, fx_rate double", [(key, 1.0) for key, _ in right], right
    )
    violations_df = compare_constraint_violations(
        comparison, {"rate": POSTING_CONSTRAINTS["has a finite, positive rate"]}
    )
    assert_rows(violations_df, [("rate", 0, 3, 3, 0)])


def test_new_and_resolved_violations_require_key_on_both_sides(spark):
    left = [(1, 1), (2, -1), (3, -1), (3, -2), (None, 1), (5, 1)]
    right = [(1, 1), (1, -1), (2, 1), (4, -1), (None, -1), (5, None)]
    constraints = {"positive": "v > 0", "isn't null": "v IS NOT NULL", "small": "v < 9"}
    expected = [
        ("positive", 2, 3, 2, 1),
        ("isn't null", 0, 1, 1, 0),
        ("small", 0, 0, 0, 0),
    ]
    assert_rows(
        compare_constraint_violations(
            create_comparison(spark, "k int, v int", left, right), constraints
        ),
        expected,
    )
