"""Tests for the built-in checks on the exported tables, using reference SQL or, for estimates, exact results."""

from __future__ import annotations

import inspect
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    roc_auc,
    assert_matches_sql,
    assert_rows,
    data_folder,
    connect_duckdb,
)
from twinsift.queries import (
    breakdowns,
    catalog,
    causes,
    estimates,
    learned,
    row_diffs,
    stored_results,
)
from twinsift.queries import plain_sql as sql
from twinsift.queries.warehouse import PROFILE_VALUES, USAGE_COLUMNS

CHECKS_WITH_SQL = [
    pytest.param(check, statement, id=name)
    for name, check in catalog.discover_checks().items()
    if (statement := getattr(inspect.getmodule(check), f"{name.upper()}_SQL", None))
]


def run_reference_query(statement: str, scale: str = "sf0.1") -> list[tuple]:
    with connect_duckdb(data_folder(scale)) as connection:
        return connection.sql(statement).fetchall()


def changed_profile_columns() -> list[set[str]]:
    patterns = run_reference_query(
        f"{sql.WITH_PROFILES} SELECT {sql.slots(PROFILE_VALUES)} FROM {sql.UNIQUE_KEY_PAIRS}"
    )
    return [
        columns
        for [pattern] in patterns
        if (columns := set(pattern.split("::")) - {""})
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("check", "statement"), CHECKS_WITH_SQL)
def test_check_matches_reference_sql(spark, check, statement, scale):
    data_dir = data_folder(scale)
    assert_matches_sql(check(spark, data_dir), statement, data_dir)


@pytest.fixture(scope="module")
def empty_warehouse(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_warehouse")
    for path in Path(data_folder("sf0.001")).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.mark.parametrize(
    "check",
    [
        causes.suggest_exclusions,
        estimates.approx_missing_keys,
        learned.learned_change_rules,
        learned.learned_change_triage,
        learned.learned_record_linkage,
        stored_results.discrepancy_sample,
    ],
)
def test_multi_step_checks_handle_empty_tables(spark, empty_warehouse, check):
    assert check(spark, empty_warehouse).collect() == []


def test_json_path_changes_cover_exactly_the_changed_documents(spark):
    data_dir = data_folder("sf0.1")
    json_object_ids = run_reference_query(
        f"""{sql.with_sides("devices", ["record_id", "config"])} SELECT record_id FROM {sql.UNIQUE_KEY_PAIRS}
        WHERE try(json_type(l.config)) = 'OBJECT' AND try(json_type(r.config)) = 'OBJECT'"""
    )
    differing_ids = {
        (row.record_id,)
        for row in row_diffs.diff_json_values(spark, data_dir).collect()
    }
    reported_ids_df = (
        breakdowns.json_path_changes(spark, data_dir).select("record_id").distinct()
    )
    assert_rows(reported_ids_df, differing_ids & set(json_object_ids))


def test_fingerprints_differ_exactly_on_the_days_with_differences(spark):
    differing_days = run_reference_query(
        f"""{sql.WITH_POSTINGS} SELECT DISTINCT posted_at::DATE FROM (FROM left_only UNION ALL FROM right_only)""",
        "sf0.01",
    )
    fingerprints_df = stored_results.partition_fingerprints(
        spark, data_folder("sf0.01")
    )
    assert_rows(fingerprints_df.where("NOT same").select("posted_day"), differing_days)


def test_approx_row_overlap_is_within_tolerance_in_every_period(spark):
    exact_counts = run_reference_query(
        f"""{sql.WITH_POSTINGS} SELECT period, count(*) FILTER (on_left), count(*) FILTER (on_right), count(*)
        FROM (SELECT * EXCLUDE (side), bool_or(side = 'left') AS on_left, bool_or(side = 'right') AS on_right
                FROM stacked GROUP BY ALL),
            unnest(['all', coalesce(strftime(posted_at, '%Y-%m'), 'undated')]) AS periods(period)
        GROUP BY period"""
    )
    estimated = {
        row.period: row
        for row in estimates.approx_row_overlap(spark, data_folder("sf0.1")).collect()
    }
    assert len(estimated) == len(exact_counts)
    for period, left_count, right_count, union_count in exact_counts:
        assert estimated[period][1:4] == pytest.approx(
            (left_count, right_count, union_count), rel=0.03
        )
        assert estimated[period].similarity == pytest.approx(
            (left_count + right_count - union_count) / union_count, rel=0.03
        )


def test_sampled_difference_rate_is_within_sampling_error(spark):
    states_sql = sql.key_states(["record_id"])
    [(exact_rate,)] = run_reference_query(
        f"{sql.WITH_POSTINGS} SELECT count(state) / count(*) FROM ({states_sql}) WHERE record_id NOTNULL"
    )
    estimate = estimates.sampled_difference_rate(spark, data_folder("sf0.1")).first()
    assert estimate.rate == pytest.approx(exact_rate, abs=4 * estimate.standard_error)


def test_approx_change_quantiles_are_observed_values_within_rank_tolerance(spark):
    deltas_sql = sql.expand_template(
        "list(abs(l.@ - r.@)) FILTER (isfinite(l.@) AND isfinite(r.@) AND l.@ != r.@)",
        USAGE_COLUMNS,
    )
    [delta_lists] = run_reference_query(
        f"{sql.WITH_PROFILES} SELECT {deltas_sql} FROM {sql.UNIQUE_KEY_PAIRS}"
    )
    sorted_deltas = {
        name: sorted(values)
        for name, values in zip(USAGE_COLUMNS, delta_lists)
        if values
    }
    rows = estimates.approx_change_quantiles(spark, data_folder("sf0.1")).collect()
    assert len(rows) == 3 * len(sorted_deltas)
    for name, percentile, count, delta in rows:
        rank = math.ceil(count * percentile / 100)
        rank_tolerance = 1 + count // 1000
        assert count == len(sorted_deltas[name])
        assert (
            delta
            in sorted_deltas[name][
                max(rank - 1 - rank_tolerance, 0) : rank + rank_tolerance
            ]
        )


def test_approx_missing_keys_has_high_recall_and_no_false_positives(spark):
    missing_keys = run_reference_query(
        """SELECT record_id, count(*) FROM postings_left ANTI JOIN postings_right USING (record_id)
        WHERE record_id IS NOT NULL GROUP BY record_id"""
    )
    reported = set(
        map(tuple, estimates.approx_missing_keys(spark, data_folder("sf0.1")).collect())
    )
    assert reported <= set(missing_keys) and len(reported) >= 0.99 * len(missing_keys)


def test_approx_hot_keys_reports_frequent_keys_and_omits_rare_keys(spark):
    columns = ["record_id", "account_id", "seq_no"]
    values_sql = sql.expand_template(
        "SELECT side, '@' AS name, @ AS v FROM stacked", columns, " UNION ALL "
    )
    frequencies = run_reference_query(
        f"""{sql.WITH_POSTINGS} SELECT side, name, v, count(*) / sum(count(*)) OVER (PARTITION BY side, name) AS share
        FROM ({values_sql}) GROUP BY side, name, v QUALIFY share >= 0.005"""
    )
    reported = {
        row[:3]
        for row in estimates.approx_hot_keys(spark, data_folder("sf0.1")).collect()
    }
    assert (
        {row[:3] for row in frequencies if row[3] >= 0.01}
        <= reported
        <= {row[:3] for row in frequencies}
    )


def test_triage_ranks_held_out_defects_first(spark):
    scored_df = learned.learned_change_triage(spark, data_folder("sf0.1")).where(
        "held_out AND label IS NOT NULL"
    )
    assert roc_auc(scored_df.select("label", "score").collect()) >= 0.85


def test_classifier_separates_left_and_right_profiles(spark):
    scored_df = learned.learned_side_separation(spark, data_folder("sf0.1"))
    assert roc_auc(scored_df.selectExpr("side = 'right'", "score").collect()) >= 0.63


def test_record_linkage_matches_held_out_accounts(spark):
    right_ids = {
        key
        for [key] in run_reference_query(
            f"{sql.WITH_ACCOUNTS} SELECT record_id FROM {sql.unique_key_rows('rights')}"
        )
    }
    links = learned.learned_record_linkage(spark, data_folder("sf0.1")).collect()
    is_correct = [
        left_id == right_id for left_id, right_id, _ in links if left_id in right_ids
    ]
    assert len(is_correct) > 1000 and sum(is_correct) >= 0.97 * len(is_correct)


def test_change_clusters_reduce_sum_of_squared_errors(spark):
    patterns = changed_profile_columns()
    counts = Counter(name for pattern in patterns for name in pattern)
    single_cluster_sse = sum(
        count * (1 - count / len(patterns)) for count in counts.values()
    )
    rows = learned.learned_change_groups(spark, data_folder("sf0.1")).collect()
    assert Counter(row.changed_count for row in rows) == Counter(map(len, patterns))
    assert sum(row.squared_distance for row in rows) <= 0.65 * single_cluster_sse


def test_top_rules_generalize_to_held_out_keys(spark):
    rules = (
        learned.learned_change_rules(spark, data_folder("sf0.1"))
        .where("rule_no <= 5")
        .collect()
    )
    assert len(rules) == 5
    for rule in rules:
        assert rule.held_out_confidence == pytest.approx(rule.confidence, rel=0.5)


def test_suggested_exclusions_report_correct_remaining_pair_counts(spark):
    patterns = changed_profile_columns()
    excluded = set()
    steps = sorted(causes.suggest_exclusions(spark, data_folder("sf0.1")).collect())
    for step in steps:
        excluded.add(step.column_name)
        assert step.open_pairs == sum(not pattern <= excluded for pattern in patterns)
    assert steps[-1].open_pairs == 0


def test_cli_help_lists_every_check_with_description(capsys):
    with pytest.raises(SystemExit):
        catalog.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in catalog.discover_checks())
    assert "  common_rows: The postings on which both exports agree." in help_text


def test_cli_writes_full_check_result(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    output_path = str(tmp_path / "result")
    catalog.main(["common_rows", data_dir, f"--output={output_path}"])
    assert_matches_sql(
        spark.read.parquet(output_path), row_diffs.COMMON_ROWS_SQL, data_dir
    )
