"""Tests for table-level analysis: totals, profiles, schemas, keys and fingerprints."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import (
    INF,
    NAN,
    assert_close_rows,
    assert_rows,
    create_comparison,
    create_df,
)
from twinsift import Comparison, Dataset, Rules, SchemaMismatch
from twinsift.analysis import keys, totals
from twinsift.analysis.fingerprints import compare_fingerprints, fingerprints
from twinsift.analysis.profiles import (
    compute_distribution_distances,
    compare_column_statistics,
)
from twinsift.analysis.schemas import (
    summarize_schema_drift,
    count_lossy_casts,
    find_rename_candidates,
)
from twinsift.plans.scorecard import build_scorecard

LARGE_DECIMAL = Decimal("9999999999999999.99")


@pytest.fixture
def ledger(spark):
    left = [
        (1, "x", 1, 1, 10),
        (1, "x", 1, 1, 10),
        (2, "x", 1, 2, 5),
        (3, "x", 2, 1, 7),
        (5, None, None, 1, None),
    ]
    right = [
        (1, "x", 1, 1, 10),
        (2, "x", 1, 2, 15),
        (4, "x", 3, 1, 7),
        (6, "y", 1, 1, LARGE_DECIMAL),
        (6, "y", 1, 1, LARGE_DECIMAL),
    ]
    return create_comparison(
        spark,
        "id int, unit string, account int, day int, amount decimal(18,2)",
        left,
        right,
    )


def test_control_totals(ledger):
    expected = [
        ("x", 4, 3, 2, 2, 32, 32, False),
        ("y", 0, 2, 0, 1, 0, 2 * LARGE_DECIMAL, False),
        (None, 1, 0, 0, 0, 0, 0, False),
    ]
    assert_rows(totals.reconcile(ledger, ["unit"], "account", "amount"), expected)
    assert (
        totals.reconcile(ledger.where("id IN (3, 4)"), ["unit"], "account", "amount")
        .first()
        .balanced
    )


def test_variance_bridge_reconciles_totals_exactly(ledger):
    expected = [
        ("x", 32, 7, 7, 10, -10, 32),
        ("y", 0, 0, LARGE_DECIMAL, 0, LARGE_DECIMAL, 2 * LARGE_DECIMAL),
        (None, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(totals.compute_variance_bridge(ledger, ["unit"], "amount"), expected)


def test_discrepancy_ranking_breaks_ties_by_account_and_excludes_balanced_accounts(
    ledger,
):
    expected = [
        ("x", 1, 2, 7, 0, -7),
        ("y", 1, 1, 0, 2 * LARGE_DECIMAL, 2 * LARGE_DECIMAL),
    ]
    assert_rows(
        totals.rank_account_discrepancies(
            ledger, ["unit"], "account", "amount", count=1
        ),
        expected,
    )


def test_running_balances_diverge_and_reconverge(ledger):
    breaks_df = totals.find_running_balance_breaks(
        ledger.where("unit = 'x' AND account = 1"), ["account"], "day", "amount"
    )
    assert_rows(breaks_df, [(1, 1, 1, 20, 10, -10), (1, 2, 2, 25, 25, 0)])


def test_statistics_cover_finite_values_and_unmatched_columns(spark):
    left = create_df(
        spark,
        "x double, old string",
        [(0.0, ""), (-0.0, None), (3.0, "a"), (NAN, "a"), (-INF, "A")],
    )
    right = create_df(
        spark, "new map<int,int>, x double", [({1: 1, 2: 2}, None), ({2: 2, 1: 1}, NAN)]
    )
    expected = [
        ("x", 0, 1, 4, 1, 0.0, None, 3.0, None, 1.0, None),
        ("old", 1, None, 3, None, *[None] * 6),
        ("new", None, 0, None, 1, *[None] * 6),
    ]
    assert_rows(compare_column_statistics(left, right), expected)


def test_distribution_distances(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    left = [(0, float(n), "a" if n < 50 else None, None) for n in range(100)]
    right = [(0, float(n) if n < 80 else INF, "a", 1.0) for n in range(30, 90)]
    comparison = create_comparison(
        spark, "k int, x double, s string, unused double", left, right
    )
    expected = [
        ("x", "ks", 100, 50, 0.3),
        ("s", "tv", 100, 60, 0.5),
        ("unused", "ks", 0, 60, None),
    ]
    assert_close_rows(compute_distribution_distances(comparison), expected)


def test_schema_drift_reports_first_matching_drift_type_per_column(spark):
    left = create_df(
        spark,
        "gone int, same array<int>, a int, b int",
        [(1, [1], None, 1), (None, [], 1, 1)],
    )
    right = spark.sql("SELECT array(1) AS same, 1L AS b, 1 AS a, 1 AS Gone")
    expected = [
        ("t", "gone", "removed", 1, None, 1, None),
        ("t", "Gone", "added", None, 4, None, 1),
        ("t", "b", "retyped", 4, 2, 2, 1),
        ("t", "a", "moved", 3, 3, 1, 1),
    ]
    assert_rows(
        summarize_schema_drift(
            spark, [Dataset("t", left, right), Dataset("steady", left, left)]
        ),
        expected,
    )


def test_detects_renamed_columns_by_value(spark):
    left = create_df(
        spark, "k int, old string", [(1, "a"), (2, "b"), (3, None), (4, "x"), (4, "y")]
    )
    right = create_df(
        spark,
        "k int, new string, other string",
        [(1, "a", "a"), (2, "b", None), (3, None, "c"), (4, "", "")],
    )
    expected = [("old", "new", 2, 2, 1.0, True), ("old", "other", 3, 1, 1 / 3, False)]
    assert_rows(find_rename_candidates(left, right, ["k"]), expected)
    assert find_rename_candidates(left, left, ["k"]).isEmpty()


def test_cast_is_lossy_unless_value_round_trips(spark):
    left = create_df(
        spark,
        "code int, price double, odd array<int>, same int",
        [(42, 0.125, [1], 1), (7, NAN, None, 1)],
    )
    codes = ("42", "042", "")
    right = create_df(
        spark,
        "code string, price int, odd int, same int",
        [(code, 1, None, 1) for code in codes],
    )
    expected = [("code", "left", 2, 0), ("price", "left", 2, 2), ("odd", "left", 1, 1)]
    expected += [
        ("code", "right", 3, 2),
        ("price", "right", 3, 0),
        ("odd", "right", 0, 0),
    ]
    assert_rows(count_lossy_casts(left, right), expected)
    assert count_lossy_casts(left, left).isEmpty()


def test_detects_key_format_changes_only_among_unmatched_keys(spark):
    left = [("a b", 1), ("A b", 1), ("A b", 1), (None, 1), ("kept", 1), ("c", 1)]
    right = [(" a\tB", 1), ("", 1), ("kept", 1), ("KEPT", 1), ("C", 2)]
    result = keys.find_key_format_changes(
        create_comparison(spark, "name string, n int", left, right).keyed_by(
            "name", "n"
        )
    )
    assert_rows(result, [("A b", " a\tB", 1, 1, 2, 1), (None, "", 1, 1, 1, 1)])


def test_reports_duplicate_and_null_keys_per_side(spark, either_plan):
    left = [
        (1, NAN, "a"),
        (1, NAN, None),
        (1, NAN, None),
        (2, 0.0, "a"),
        (2, -0.0, "a"),
        (3, 1.0, "a"),
    ]
    right = [(1, 1.0, "a"), (1, NAN, "b"), (3, 1.0, "a"), (None, 1.0, "a")]
    expected = [
        ("left", 1, 3, 2, "s"),
        ("left", 2, 2, 1, ""),
        ("right", 1, 2, 2, "x::s"),
        ("right", None, 1, 1, ""),
    ]
    assert_rows(
        keys.find_duplicate_or_null_keys(
            create_comparison(spark, "k int, x double, s string", left, right)
        ),
        expected,
    )


def test_candidate_keys_count_null_as_a_value(spark):
    left = [(1, None, 0), (1, None, 0), (None, 1, 0), (1, 1, 0), (1, 1, 1)]
    comparison = create_comparison(spark, "a int, b int, v int", left, [(1, None, 5)])
    expected = [
        ("a", 2, 1, 1, 0.5, 1.0),
        ("b", 2, 1, 1, 0.5, 1.0),
        ("a::b", 3, 1, 1, 0.75, 1.0),
    ]
    assert_rows(keys.score_candidate_keys(comparison, ["a", "b"]), expected)


@pytest.mark.parametrize(
    ("value", "count"), [("make_interval(0, int(id % 2))", 2), ("struct()", 1)]
)
def test_candidate_keys_allow_types_unsupported_by_parquet(spark, value, count):
    df = spark.range(4).selectExpr("id", f"{value} AS v")
    scores_df = keys.score_candidate_keys(Comparison.of(df, df, Rules(["id"])), ["v"])
    assert_rows(scores_df, [("v", count, count, count, count / 4, count / 4)])


def test_candidate_keys_with_no_rows_or_no_columns(spark):
    comparison = create_comparison(spark, "a int, b int", [], [])
    scores_df, empty_scores_df = (
        keys.score_candidate_keys(comparison, columns) for columns in (["a"], [])
    )
    assert_rows(scores_df, [("a", 0, 0, 0, None, None)])
    assert_rows(empty_scores_df, [])
    assert empty_scores_df.dtypes == scores_df.dtypes


def test_unmatched_key_runs_span_key_gaps_and_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    left = [-(2**63), *range(0, 600, 3), 700, 702, 702, None]
    right = [300, 701, 800, 2**63 - 1]
    expected = [
        ("D", -(2**63), 297, 101),
        ("D", 303, 700, 100),
        ("I", 701, 701, 1),
        ("D", 702, 702, 1),
        ("I", 800, 2**63 - 1, 2),
    ]
    assert_rows(
        keys.find_unmatched_key_runs(
            create_comparison(spark, "k long", zip(left), zip(right))
        ),
        expected,
    )


def test_range_starts_round_down_for_negative_keys(spark):
    comparison = create_comparison(
        spark,
        "k long, v int",
        [(-1, 0), (-9, 0), (5, 0), (None, 0)],
        [(-1, 1), (-9, 0), (5, 0)],
    )
    assert_rows(
        keys.find_differing_key_ranges(comparison, [16, 4]),
        [(16, -16, 2, 2), (4, -4, 1, 1)],
    )
    with pytest.raises(ValueError, match="multiple"):
        keys.find_differing_key_ranges(comparison, [10, 4])


def test_reports_foreign_keys_orphaned_on_only_one_side(spark):
    children = create_comparison(
        spark,
        "k int, parent int",
        [(0, 1), (0, 2), (0, 3), (0, None)],
        [(0, 1), (0, 1), (0, 3)],
    )
    parents = create_comparison(spark, "id int", [(1,), (1,)], [(2,)])
    expected = [(1, "OK", "ORPHAN", 1, 2), (2, "ORPHAN", "UNUSED", 1, 0)]
    assert_rows(keys.diff_orphaned_foreign_keys(children, "parent", parents), expected)


def test_fingerprints_ignore_row_order_and_duplicates_but_detect_swapped_values(spark):
    left = [
        (1, "a", "b"),
        (1, "c", "d"),
        (1, "a", "b"),
        (2, "a", None),
        (3, "a", "b"),
        (3, "c", "d"),
        (None, "", ""),
    ]
    right = [
        (1, "c", "d"),
        (1, "a", "b"),
        (2, None, "a"),
        (3, "a", "d"),
        (3, "c", "b"),
        (4, "", ""),
        (None, "", ""),
    ]
    fingerprint_dfs = (
        fingerprints(create_df(spark, "day int, s string, t string", rows), ["day"])
        for rows in (left, right)
    )
    result = compare_fingerprints(*fingerprint_dfs, ["day"]).select(
        "day", "left_rows", "right_rows", "same"
    )
    assert_rows(
        result,
        [
            (1, 2, 2, True),
            (2, 1, 1, False),
            (3, 2, 2, False),
            (4, 0, 1, False),
            (None, 1, 1, True),
        ],
    )


def test_scorecard_applies_and_validates_rules_per_dataset(spark):
    left = create_df(spark, "a int, b int", [(1, 1), (2, 2), (3, 3)])
    right = create_df(spark, "a int, b int", [(1, 1), (2, 3), (4, 2)])
    empty_df = left.limit(0)
    datasets = [
        Dataset("by_a", left, right),
        Dataset("by_b", left, right),
        Dataset("void", empty_df, empty_df),
    ]
    rules = {"by_a": Rules(["a"]), "by_b": Rules(["b"], exclude=["a"]), "void": Rules()}
    expected = [
        ("by_a", 1, 1, 1, 1, 0.25),
        ("by_b", 0, 0, 3, 0, 1.0),
        ("void", 0, 0, 0, 0, None),
    ]
    assert_rows(build_scorecard(datasets, rules), expected)
    with pytest.raises(SchemaMismatch):
        build_scorecard(datasets, rules | {"void": Rules(["c"])})
