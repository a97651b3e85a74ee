"""Tests that check approximate statistics against exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_rows, create_comparison, create_df
from twinsift import Comparison, Rules
from twinsift.analysis import estimates
from twinsift.analysis.key_filter import build_bloom_filter, find_keys_not_in_filter


def test_small_sketches_are_exact(spark):
    left_df = create_df(
        spark,
        "p string, x double",
        [("a", NAN), ("a", NAN), ("a", 0.0), ("a", None), ("b", 1.0)],
    )
    right_df = create_df(
        spark, "p string, x double", [("a", NAN), ("a", -0.0), ("a", 2.0)]
    )
    overlap_df = estimates.estimate_sketch_overlap(
        *(estimates.build_row_sketches(df, F.col("p")) for df in (left_df, right_df))
    )
    assert_rows(
        overlap_df, [("a", 3, 3, 4, 0.5), ("b", 1, 0, 1, 0.0), ("all", 4, 3, 5, 0.4)]
    )


def test_large_sketches_have_bounded_error_and_size(spark):
    left_sketch_df, right_sketch_df = (
        estimates.build_row_sketches(spark.range(start, start + 600_000), F.lit("p"))
        for start in (0, 200_000)
    )
    assert left_sketch_df.agg(F.max(F.length("sketch"))).first()[0] < 300_000
    for row in estimates.estimate_sketch_overlap(
        left_sketch_df, right_sketch_df
    ).collect():
        assert row[1:] == pytest.approx((600_000, 600_000, 800_000, 0.5), rel=0.04)


def test_sampled_diff_rate_is_accurate_and_deterministic(spark):
    left_df = spark.range(0, 400_000, 10).selectExpr("id", "0 AS v")
    comparison = Comparison.of(
        left_df, left_df.selectExpr("id", "int(id % 40 = 0) AS v"), Rules(["id"])
    )
    estimate = estimates.estimate_diff_rate(comparison).first()
    assert estimate.sampled_keys == pytest.approx(4000, abs=300)
    assert estimate.standard_error == pytest.approx(
        math.sqrt(0.25 * 0.75 / 4000), rel=0.1
    )
    assert estimate.rate == pytest.approx(0.25, abs=4 * estimate.standard_error)
    assert (
        estimates.estimate_diff_rate(
            comparison.with_rows(comparison.rows.repartition(3))
        ).first()
        == estimate
    )


def test_diff_rate_is_null_for_empty_sample(spark):
    assert_rows(
        estimates.estimate_diff_rate(
            create_comparison(spark, "k int", [(None,)], []), 1.0
        ),
        [(0, 0, None, None)],
    )


def test_change_percentiles_use_only_finite_changed_values_of_unique_keys(spark):
    left_edge_cases = [(-1, NAN), (-2, None), (-3, 0.0), (-3, 1.0), (-4, 0.0)]
    right_edge_cases = [(-1, 1.0), (-2, 1.0), (-3, 9.0), (-4, INF)]
    left = [(key, 0.0) for key in range(10_001)] + left_edge_cases
    right = [(key, -float(key)) for key in range(10_001)] + right_edge_cases
    rows = estimates.estimate_change_percentiles(
        create_comparison(spark, "k int, x double", left, right), ["x"]
    ).collect()
    assert [row[:3] for row in rows] == [
        ("x", percentile, 10_000) for percentile in (50, 90, 99)
    ]
    assert [row.change_size for row in rows] == pytest.approx(
        [5000, 9000, 9900], abs=10
    )


def test_finds_frequent_values_in_high_cardinality_columns(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 < 5 THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    left_df = spark.range(300_000).selectExpr(
        f"{value_expr} AS a", "nullif(id % 50, 0) * id AS b"
    )
    comparison = Comparison.of(left_df, left_df.limit(0))
    actual = {
        row[:3]: row.estimated_rows
        for row in estimates.find_frequent_values(comparison, ["a", "b"]).collect()
    }
    expected = {
        ("left", "a", -1): 100_000,
        ("left", "a", -2): 3000,
        ("left", "b", None): 6000,
    }
    assert actual == pytest.approx(expected, abs=750)


def test_bloom_filter_reports_only_missing_keys_with_high_recall(spark):
    right_df = spark.range(0, 100_000, 2).selectExpr("id * 1000003 AS k")
    left_df = spark.range(100_000).selectExpr(
        "explode(array(id * 1000003, id * 1000003, NULL)) AS k"
    )
    bloom_filter_df = build_bloom_filter(right_df, ["k"])
    assert bloom_filter_df.count() < 50_000 / 25
    missing_keys_df = find_keys_not_in_filter(left_df, ["k"], bloom_filter_df)
    reported_count, all_missing, all_counts_correct = missing_keys_df.selectExpr(
        "count(*)", "every(k % 2 <=> 1)", "every(row_count = 2)"
    ).first()
    assert reported_count > 0.995 * 50_000 and all_missing and all_counts_correct


def test_empty_bloom_filter_reports_all_keys_missing(spark):
    bloom_filter_df = build_bloom_filter(create_df(spark, "k string", [(None,)]), ["k"])
    assert_rows(
        find_keys_not_in_filter(
            create_df(spark, "k string", [("",)]), ["k"], bloom_filter_df
        ),
        [("", 1)],
    )
