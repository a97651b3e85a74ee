"""Tests for tolerance-based, positional, as-of, normalized text and JSON value diffs."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import SCHEMA, VALUE_COLUMNS, make_edge_case_rows
from tests.support import INF, NAN, assert_rows, create_comparison, plain
from twinsift import diff_rows
from twinsift.functions.tolerances import (
    AbsoluteTolerance,
    RelativeTolerance,
    TimeTolerance,
)
from twinsift.operators.as_of import as_of
from twinsift.operators.crowding import ROWS_PER_KEY_SETTING
from twinsift.operators.equivalence import diff_by_json_value, diff_by_normalized_text
from twinsift.operators.one_to_one import diff_by_position
from twinsift.operators.tolerance import diff_within_tolerance

TOLERANCES = {
    "amount": AbsoluteTolerance(Decimal("0.01")),
    "moment": TimeTolerance(timedelta(seconds=1)),
    "rate": RelativeTolerance(1e-9),
}


def agree(name: str, old, new) -> bool:
    if old == new or None in (old, new) or "NaN" in (old, new):
        return old == new
    if name == "rate":
        return math.isclose(old, new, rel_tol=1e-9)
    return (
        abs(old - new) <= Decimal("0.01")
        if name == "amount"
        else abs(old - new) < timedelta(seconds=1)
    )


def test_diff_within_tolerance_matches_brute_force(spark, either_plan):
    rng = random.Random(1)

    def make_row() -> tuple:
        # The value ranges cross a cell boundary of the search grid in all three columns.
        amount = rng.choice([None, *(Decimal(cents) / 100 for cents in range(14, 19))])
        timestamp = datetime(1970, 1, 1) + timedelta(
            milliseconds=rng.randrange(7000, 9500, 500)
        )
        rate = rng.choice(
            [None, NAN, INF, 0.0, -1.0, *(1 + step * 7e-10 for step in range(21, 26))]
        )
        return rng.choice([None, 1, 1]), amount, timestamp, rate

    left, right = ([make_row() for _ in range(90)] for _ in range(2))

    def find_unmatched(rows, candidates) -> set:
        def is_match(row, candidate) -> bool:
            return row[0] == candidate[0] and all(
                map(agree, TOLERANCES, row[1:], candidate[1:])
            )

        return {
            row
            for row in plain(rows)
            if not any(is_match(row, candidate) for candidate in plain(candidates))
        }

    unmatched_left = find_unmatched(left, right)
    unmatched_right = find_unmatched(right, left)
    assert (
        len(unmatched_left) < len(brute_force.get_unmatched_rows(left, right)[0]) - 10
    )
    pairs = brute_force.pairs(unmatched_left, unmatched_right)
    expected = [
        brute_force.build_diff_row(*pair, list(TOLERANCES), agree) for pair in pairs
    ]
    comparison = create_comparison(
        spark,
        "k int, amount decimal(18,2), moment timestamp_ntz, rate double",
        left,
        right,
    )
    assert_rows(diff_within_tolerance(comparison, TOLERANCES), expected)


@pytest.mark.parametrize(
    ("kind", "tolerance", "close", "apart"),
    [
        (
            "decimal(18,2)",
            AbsoluteTolerance(Decimal("0.01")),
            [(Decimal("9999999999999999.99"), Decimal("9999999999999999.98"))],
            [(Decimal("9999999999999999.99"), Decimal("-9999999999999999.99"))],
        ),
        (
            "bigint",
            AbsoluteTolerance(Decimal(1)),
            [(2**63 - 1, 2**63 - 2)],
            [(2**63 - 1, -(2**63))],
        ),
        (
            "double",
            AbsoluteTolerance(Decimal("0.5")),
            [(7.75, 8.25)],
            [(1e300, -1e300), (NAN, 0.0), (INF, -INF)],
        ),
        (
            "double",
            RelativeTolerance(1e-9),
            [(1e308, 1.0000000001e308)],
            [(0.0, 5e-324), (INF, 1e308), (1.0, -1.0)],
        ),
        (
            "timestamp_ntz",
            TimeTolerance(timedelta(seconds=1)),
            [(datetime(9999, 12, 31), datetime(9999, 12, 31, 0, 0, 0, 999999))],
            [(datetime(1900, 1, 1), datetime(1900, 1, 1, 0, 0, 1))],
        ),
    ],
)
def test_tolerances_handle_extreme_values(spark, kind, tolerance, close, apart):
    left, right = (list(enumerate(side)) for side in zip(*close, *apart))
    diff_df = diff_within_tolerance(
        create_comparison(spark, f"k int, v {kind}", left, right), {"v": tolerance}
    )
    assert_rows(diff_df.select("k"), [(len(close) + i,) for i in range(len(apart))])


def test_tolerance_search_in_dense_cell_matches_brute_force(spark, configure):
    configure(ROWS_PER_KEY_SETTING, 50)
    rng = random.Random(2)
    rates = [None, NAN, -1.0, 1.0, 1.01, 1.02, 1.12, 1.13]
    left, right = (
        [(0, start + rng.randrange(40), rng.choice(rates)) for _ in range(200)]
        for start in (0, 28)
    )

    def is_close(name: str, old, new) -> bool:
        if name == "n":
            return abs(old - new) <= 20
        return old == new or (
            isinstance(old, float)
            and isinstance(new, float)
            and math.isclose(old, new, rel_tol=0.1)
        )

    def find_unmatched(rows, candidates) -> set:
        return {
            row
            for row in rows
            if not any(
                all(map(is_close, "nr", row[1:], candidate[1:]))
                for candidate in candidates
            )
        }

    pairs = brute_force.pairs(
        find_unmatched(plain(left), plain(right)),
        find_unmatched(plain(right), plain(left)),
    )
    tolerances = {"n": AbsoluteTolerance(20), "r": RelativeTolerance(0.1)}
    diff_df = diff_within_tolerance(
        create_comparison(spark, "k int, n int, r double", left, right), tolerances
    )
    assert_rows(
        diff_df, [brute_force.build_diff_row(*pair, "nr", is_close) for pair in pairs]
    )


def test_matching_is_exact_near_tolerance_boundary_for_hot_key(spark, configure):
    configure(ROWS_PER_KEY_SETTING, 16)
    rng = random.Random(3)
    x_values = [rng.randrange(900) for _ in range(600)]
    left = {(0, x, rng.randrange(3) - x) for x in x_values[:300]}
    right = {(0, 1000 + x, 1000 + rng.randrange(3) - x) for x in x_values[300:]}

    def find_unmatched(rows, candidates) -> set:
        return {
            (x, y)
            for _, x, y in rows
            if all(max(abs(x - a), abs(y - b)) > 1000 for _, a, b in candidates)
        }

    tolerances = dict.fromkeys("xy", AbsoluteTolerance(1000))
    rows = diff_within_tolerance(
        create_comparison(spark, "k int, x int, y int", left, right), tolerances
    ).collect()
    assert 20 < len(find_unmatched(left, right)) < len(left) - 20
    assert {(row.left_x, row.left_y) for row in rows} == find_unmatched(left, right)
    assert {(row.right_x, row.right_y) for row in rows} == find_unmatched(right, left)


def test_rejects_tolerance_on_key_column(spark):
    with pytest.raises(ValueError, match="outside the key"):
        diff_within_tolerance(
            create_comparison(spark, "k double, v int", [], []),
            {"k": RelativeTolerance(0.1)},
        )


def test_diff_by_position_matches_brute_force(spark, either_plan, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)

    def add_row_numbers(rows: set) -> set:
        key_counts, result = Counter(), set()
        for key, *values in sorted(rows, key=brute_force.spark_order):
            key_counts[key] += 1
            result.add((key, key_counts[key], *values))
        return result

    left, right = make_edge_case_rows(seed=2)
    pairs = brute_force.pairs(
        *map(add_row_numbers, brute_force.get_unmatched_rows(left, right)), width=2
    )
    expected = [brute_force.build_diff_row(*pair, VALUE_COLUMNS) for pair in pairs]
    assert_rows(
        diff_by_position(create_comparison(spark, SCHEMA, left, right)), expected
    )


def test_as_of_keeps_latest_records_per_side_up_to_cutoff(spark, either_plan):
    left = [
        (1, "old", 1),
        (1, "a", 5),
        (1, "tie", 5),
        (1, "late", 6),
        (2, "b", 1),
        (3, "c", None),
        (None, "d", 1),
    ]
    right = [(1, "a", 2), (1, "older", 1), (2, "b", 5), (4, "e", 6)]
    comparison = as_of(
        create_comparison(spark, "k int, v string, loaded int", left, right),
        "loaded",
        F.lit(5),
    )
    assert_rows(diff_rows(comparison), [("D", "", 1, "tie", None)])


def test_normalized_text_ignores_case_whitespace_and_unicode_form(spark):
    equivalent_pairs = [
        ("Ann  Lee", " ann\t\r\nLEE "),
        ("René", "RENÉ"),
        (" ", None),
        ("ΟΔΟΣ", "οδος"),
    ]
    different_pairs = [("rené", "rene"), ("a b", "a b")]
    left, right = (
        list(enumerate(side)) for side in zip(*equivalent_pairs, *different_pairs)
    )
    diff_df = diff_by_normalized_text(
        create_comparison(spark, "k int, v string", left, right)
    )
    assert_rows(diff_df.select("left_v", "right_v"), different_pairs)


# Synthetic test data, including intentionally malformed JSON.
SAME_JSON = [
    ('{"a": 1, "b": [true, null]}', '\n{"b":[true,null],"a":1} '),
    ('{"n": [5, 100, 0, 0.5]}', '{"n": [5.0, 1e2, -0.0, 50E-2]}'),
    ('{"s": "é/🧾"}', r'{"s": "é\/🧾"}'),
    ('{"cut": ', '{"cut": '),
    (None, None),
]
DIFFERENT_JSON = [
    ('{"a": 5}', '{"a": "5"}'),
    ('{"a": 1}', '{"a": true}'),
    ('{"a": null}', "{}"),
    ('{"a": [1, 2]}', '{"a": [2, 1]}'),
    ('{"a": [1]}', '{"a": {"0": 1}}'),
    ('{"a": 1}', '{"a": 1.00000000000000000000000000000000000000001}'),
    ('{"a": 1e400}', '{"a": 1e401}'),
    ('{"a": 1}', '{"a": 1, "a": 1}'),
    ('{"a": 1}', '{"a": 1} x'),
    ('{"a": NaN}', '{"a":NaN}'),
    ("[1]", "[ 1 ]"),
    ("", None),
]


def test_json_objects_are_compared_by_value_and_other_text_verbatim(spark):
    left, right = (list(enumerate(side)) for side in zip(*SAME_JSON, *DIFFERENT_JSON))
    diff_df = diff_by_json_value(
        create_comparison(spark, "k int, v string", left, right), "v"
    )
    assert_rows(diff_df.select("left_v", "right_v"), DIFFERENT_JSON)


def test_equivalent_json_documents_are_deduplicated_and_matched(spark, either_plan):
    left = [(1, '{"a":1}'), (1, '{"a": 1.0}'), (1, '{"b":2}'), (1, '{"b": 2}')]
    right = [(1, '{"a":1}'), (1, '{"c":3}')]
    diff_df = diff_by_json_value(
        create_comparison(spark, "k int, v string", left, right), "v"
    )
    assert_rows(diff_df, [("C", "v", 1, '{"b": 2}', '{"c":3}')])
