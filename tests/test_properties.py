"""Property-based tests on nested rows: diffs, counts and patches must agree with the brute-force reference."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import NAN, assert_rows, create_df, plain
from twinsift import Comparison, Rules, diff_rows
from twinsift.operators.key_counts import diff_counts
from twinsift.operators.patch import apply_diff

SCHEMA = "k array<double>, items array<array<string>>, site struct<x: double, tags: array<int>>"


def nullable(strategy: st.SearchStrategy) -> st.SearchStrategy:
    return st.none() | strategy


def short_lists(elements: st.SearchStrategy) -> st.SearchStrategy:
    return nullable(st.lists(elements, max_size=2))


# Use few distinct values so rows often collide, or differ only in null positions or array boundaries.
NUMBERS = st.sampled_from([None, NAN, 0.0, -0.0])
ROWS = st.tuples(
    short_lists(NUMBERS),
    short_lists(short_lists(st.sampled_from([None, "", "a"]))),
    nullable(st.tuples(NUMBERS, short_lists(st.sampled_from([None, 0])))),
)
TABLES = st.lists(ROWS, min_size=30, max_size=60)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(TABLES, TABLES)
def test_diff_counts_and_patch_match_brute_force(spark, left_rows, right_rows):
    left = create_df(spark, SCHEMA, left_rows)
    right = create_df(spark, SCHEMA, right_rows)
    rules = Rules(["k"])
    comparison = Comparison.of(left, right, rules)
    expected = brute_force.diff(left_rows, right_rows, ["items", "site"])
    diff_df = diff_rows(comparison)
    assert_rows(diff_df, expected)
    assert_rows(diff_counts(comparison), Counter(row[0] for row in expected).items())
    assert_rows(apply_diff(left, diff_df, rules), set(plain(right_rows)))
