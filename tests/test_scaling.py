"""Tests for operator scalability: minimal shuffles, pruned scans and distribution of hot keys across tasks."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_rows,
    create_comparison,
    data_folder,
    get_final_plan,
    create_df,
)
from twinsift import Comparison, Rules, diff, diff_rows
from twinsift.analysis.columns import count_column_changes
from twinsift.analysis.keys import score_candidate_keys
from twinsift.analysis.patterns import summarize_change_patterns
from twinsift.analysis.totals import find_running_balance_breaks
from twinsift.functions.tolerances import AbsoluteTolerance
from twinsift.operators import joins, ordered
from twinsift.operators.checksums import unequal_groups
from twinsift.operators.crowding import ROWS_PER_KEY_SETTING, detect_skew
from twinsift.operators.first_differences import first_differences
from twinsift.operators.key_counts import diff_counts
from twinsift.operators.narrowing import narrow_to_differing_keys
from twinsift.operators.ordered import top_n_per_group, with_running_totals
from twinsift.operators.tolerance import diff_within_tolerance
from twinsift.queries import breakdowns, row_diffs


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_comparison(spark, num_rows: int) -> Comparison:
    """Build a comparison whose sides share only a single hot key and the values of column ``b``."""
    left, right = (
        spark.range(num_rows).selectExpr(
            "0 AS k", f"2 * id + {side} AS a", "id % 2 AS b"
        )
        for side in (0, 1)
    )
    return Comparison.of(left, right, Rules(["k"]))


@pytest.mark.parametrize(
    "check",
    [
        row_diffs.diff_composite_key,
        row_diffs.diff_without_key,
        row_diffs.diff_as_of_load_time,
        row_diffs.diff_one_to_one,
    ],
)
def test_diff_without_skew_shuffles_once(spark, check):
    plan = get_final_plan(check(spark, data_folder("sf0.001")))
    assert plan.count("Exchange ") == 1
    assert "Join" not in plan


def test_excluded_columns_are_pruned_and_filters_are_pushed_down(spark, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    data_dir = data_folder("sf0.001")
    assert "memo" not in get_final_plan(
        row_diffs.diff_excluded_patterns(spark, data_dir)
    )
    assert "LessThanOrEqual(etl_loaded_at" in get_final_plan(
        row_diffs.diff_as_of_load_time(spark, data_dir)
    )


def test_counting_shuffles_hashes_instead_of_values(spark):
    plan = get_final_plan(breakdowns.diff_size_by_key(spark, data_folder("sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(exchanges) == 2
    assert not any("memo" in line for line in exchanges)


def test_candidate_keys_are_shuffled_in_separate_stages(spark, capsys):
    left, right = (
        spark.range(start, start + 1000).selectExpr(
            "id AS a", "-id AS b", "id % 2 AS c"
        )
        for start in (0, 200)
    )
    scores_df = score_candidate_keys(
        Comparison.of(left, right, Rules(["a"])), ["a", "b", "c"]
    )
    unique_key_scores = [
        (name, 1000, 1000, 800, 1.0, 1.0) for name in ("a", "b", "a::b", "a::c", "b::c")
    ]
    assert_rows(scores_df, [*unique_key_scores, ("c", 2, 2, 2, 0.002, 0.002)])
    scores_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= left.union(right).distinct().count()


def test_diff_is_lazy_when_declared_unskewed(spark):
    failing_df = spark.range(3).selectExpr(
        "id + bigint(raise_error(string(id))) AS k", "id AS v"
    )
    diff_rows(
        replace(Comparison.of(failing_df, failing_df, Rules(["k"])), crowded=False)
    )


def test_wide_diff_can_be_filtered_and_joined(spark):
    left, right = (
        spark.range(3).selectExpr("id", *(f"id * {side} AS c{n}" for n in range(40)))
        for side in (1, 2)
    )
    changed_df = diff(left, right, ["id"]).distinct().where("changed_columns != ''")
    assert changed_df.join(spark.range(3), "id").count() == 2


def test_detect_skew_finds_hot_key_among_unique_keys(spark):
    unique_df = spark.range(60_000).selectExpr("id AS k", "id AS v")
    skewed_df = unique_df.withColumn("k", F.expr("if(v % 10 = 0, NULL, k)"))
    assert (
        detect_skew(Comparison.of(unique_df, unique_df, Rules(["k"]))).crowded is False
    )
    assert (
        detect_skew(Comparison.of(unique_df, skewed_df, Rules(["k"]))).crowded is True
    )


def test_hot_key_pairs_are_distributed_across_partitions(spark, configure):
    configure(ROWS_PER_KEY_SETTING, 50)
    diff_df = diff_rows(make_skewed_comparison(spark, 400))
    assert diff_df.count() == diff_df.distinct().count() == 400 * 400
    assert max_partition_fraction(diff_df) < 0.25


def test_hot_keys_over_broadcast_limit_use_shuffle_join(spark, configure, monkeypatch):
    configure(ROWS_PER_KEY_SETTING, 4)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    left, right = brute_force.make_edge_case_rows(seed=1)
    diff_df = diff_rows(create_comparison(spark, brute_force.SCHEMA, left, right))
    assert "Broadcast" not in get_final_plan(diff_df)
    assert_rows(diff_df, brute_force.diff(left, right))


@pytest.mark.parametrize("fits", [True, False])
def test_key_filtering_preserves_diff_and_respects_broadcast_limit(
    spark, configure, monkeypatch, either_plan, fits
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000 if fits else 100)
    left, right = brute_force.make_edge_case_rows(seed=2)
    expected_diff = brute_force.diff(left, right)
    filtered = narrow_to_differing_keys(
        create_comparison(spark, brute_force.SCHEMA, left, right)
    )
    assert ("Broadcast" in get_final_plan(filtered.rows)) == fits
    assert_rows(
        filtered.rows.select("k").distinct(), {(row[2],) for row in expected_diff}
    )
    assert_rows(diff_rows(filtered), expected_diff)


def test_broadcast_size_estimate_includes_variable_length_values(spark):
    df = create_df(
        spark,
        "k int, text string, items array<string>",
        [(1, "é" * 500, ["x" * 1000]), (None, None, None)],
    )
    assert 2000 < df.selectExpr(joins.estimated_bytes_sql(df.schema)).first()[0] < 2200


def test_checksums_flag_exactly_the_differing_groups(spark):
    left = [
        ("same", NAN),
        ("same", 0.0),
        ("same", None),
        ("twice", 1.0),
        ("twice", 1.0),
        (None, 1.0),
        ("lost", 1.0),
    ]
    right = [
        ("same", None),
        ("same", -0.0),
        ("same", NAN),
        ("twice", 2.0),
        ("twice", 2.0),
        (None, None),
    ]
    mismatched_df = unequal_groups(
        create_comparison(spark, "part string, v double", left, right), ["part"]
    )
    assert_rows(mismatched_df, [("twice",), (None,), ("lost",)])


def test_large_tolerance_bucket_avoids_pairwise_comparison(spark):
    left, right = (
        spark.range(200_000).selectExpr("0 AS k", f"id + {start} AS v")
        for start in (0, 1_000_003)
    )
    diff_df = diff_within_tolerance(
        Comparison.of(left, right, Rules(["k"])), {"v": AbsoluteTolerance(1_000_000)}
    )
    out_of_tolerance = [(old, 1_200_000 + new) for old in range(3) for new in range(3)]
    assert_rows(diff_df.select("left_v", "right_v"), out_of_tolerance)


def test_large_diff_with_two_tolerance_columns_avoids_pairwise_comparison(spark):
    """Each row matches at most one row on the other side, exactly at the tolerance boundary in both columns."""
    left, right = (
        spark.range(start, start + 100_000).selectExpr(
            "0 AS k", f"{offset} + id AS x", f"{offset} - id AS y"
        )
        for start, offset in ((0, 0), (1, 1_000_000))
    )
    diff_df = diff_within_tolerance(
        Comparison.of(left, right, Rules(["k"])),
        dict.fromkeys("xy", AbsoluteTolerance(1_000_000)),
    )
    assert_rows(diff_df.select("left_x", "right_x"), [(0, 1_100_000)])


def test_forty_billion_pairs_are_counted_and_sampled_without_materialization(spark):
    comparison = make_skewed_comparison(spark, 200_000)
    num_pairs = 200_000**2
    assert_rows(diff_counts(comparison), [("C", num_pairs)])
    assert_rows(
        count_column_changes(comparison),
        [
            ("a", num_pairs, 0, 0, num_pairs // 2, 1.0),
            ("b", num_pairs // 2, 0, 0, 0, 0.5),
        ],
    )
    assert_rows(
        summarize_change_patterns(comparison, "b"),
        [(pattern, num_pairs // 2, 1, 0, 1) for pattern in ("a::", "a::b")],
    )
    assert_rows(
        first_differences(comparison, 3).select("left_a", "right_a"),
        [(0, 1), (0, 3), (0, 5)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_against_aggregate_allows_aqe_skew_join(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, NULL) AS k", "xxhash64(id) AS v"
    )
    joined_df = joins.null_safe_lookup(df, df.groupBy("k").count(), ["k"], how)
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("k").agg(F.max(F.struct("*")))
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 2, "place"
    )
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
    assert_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


@pytest.mark.parametrize("group", [["g"], []])
def test_range_partitioned_running_totals_match_plain_window(spark, configure, group):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    rows = [
        (rng.choice([None] * 8 + [1, 2]), seq_no, rng.randrange(-5, 6))
        for seq_no in range(400)
    ]
    df = create_df(spark, "g int, moment int, step int", rng.sample(rows, len(rows)))
    totals = {"balance": "step", "position": "1"}
    totals_df = with_running_totals(df, group, ["moment"], totals)
    assert_rows(
        totals_df, with_running_totals(df, group, ["moment"], totals, small_groups=True)
    )
    assert max_partition_fraction(totals_df) < 0.6


def test_running_totals_shuffle_each_row_once_and_distribute_skewed_group(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        ordered, "checkpointed", checkpoint_spy := Mock(wraps=ordered.checkpointed)
    )
    df = spark.range(100_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS g", "id AS moment"
    )
    totals_df = with_running_totals(df, ["g"], ["moment"], {"position": "1"})
    assert_rows(
        totals_df,
        [(n, n, 1) if n % 2 else (None, n, n // 2 + 1) for n in range(100_000)],
    )
    for step_df in (
        *(call.args[0] for call in checkpoint_spy.call_args_list),
        totals_df,
    ):
        step_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 100_000 <= sum(map(float, shuffle_row_counts)) < 104_000
    assert max_partition_fraction(totals_df.where("position > 0")) < 0.2


@pytest.mark.parametrize("slices", [1, 2, 13, 64])
def test_running_totals_partition_boundaries_follow_window_sort_order(
    spark, configure, slices
):
    configure("spark.sql.shuffle.partitions", slices)
    numbers = [None, NAN, INF, -INF, 0.0, -0.0]
    texts = [None, "", "x", "X", "é"]
    combinations = product(numbers, texts, [None, [], [None], [1], [1, None]], range(8))
    rows = [
        (number, text, path, seq_no)
        for seq_no, (number, text, path, _) in enumerate(combinations)
    ]
    df = create_df(
        spark, "`a.b` double, text string, path array<int>, moment int", rows
    )
    args = (
        df,
        ["a.b", "text"],
        ["text", "path", "moment"],
        {"position": "1", "balance": "moment - 600"},
    )
    assert_rows(
        with_running_totals(*args), with_running_totals(*args, small_groups=True)
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_running_totals_handle_empty_input_and_duplicate_rows(spark, size):
    df = spark.range(size).selectExpr("0 AS g", "nullif(id % 3, 0) AS moment")
    numbered_df = with_running_totals(df, ["g"], ["moment"], {"position": "1"})
    assert_rows(
        numbered_df.select("position"), [(position + 1,) for position in range(size)]
    )


def test_running_balance_breaks_span_partitions_with_nulls_and_duplicates(spark):
    left = [(None, day, 1) for day in range(1000)] * 2 + [(None, None, 5), (1, 1, None)]
    right = [(None, day, 2) for day in range(1000) if day % 100] + [(1, 1, 0)]
    comparison = create_comparison(
        spark, "unit int, day int, amount decimal(18,2)", left, right
    )
    expected = [
        (None, 100 * n, n + 1, 200 * n + 2, 198 * n, -2 * n - 2) for n in range(10)
    ]
    assert_rows(
        find_running_balance_breaks(comparison, ["unit"], "day", "amount"), expected
    )
    assert_rows(
        find_running_balance_breaks(
            comparison.where("day < 0"), ["unit"], "day", "amount"
        ),
        [],
    )
