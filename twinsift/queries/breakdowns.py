"""Diff counts and breakdowns by column, value and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import columns, contents, segments
from twinsift.analysis.patterns import summarize_change_patterns
from twinsift.operators.key_counts import diff_counts, diff_sizes
from twinsift.operators.rules import Rules
from twinsift.plans.judging import judge_dataset
from twinsift.plans.parallel import run_in_parallel
from twinsift.plans.scorecard import build_scorecard
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse
from twinsift.queries.warehouse import (
    CODE_COLUMNS,
    EXPORT_METADATA_COLUMNS,
    FLAG_COLUMNS,
    ETL_COLUMN_PATTERNS,
    POSTING_CATEGORIES,
    POSTING_VALUES,
    USAGE_COLUMNS,
)
from twinsift.sources.datasets import Dataset
from twinsift.sources.frames import union_all
from twinsift.verdicts import build_summary


def dataset_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the postings with both sides present, against themselves, and with one or both sides missing."""
    left, right = warehouse.read_sides(spark, folder, "postings")
    scenarios = [
        Dataset("both", left, right),
        Dataset("same", left, left),
        Dataset("no_left", None, right),
        Dataset("no_right", left, None),
        Dataset("neither", None, None),
    ]
    verdicts = run_in_parallel(
        spark,
        lambda dataset: judge_dataset(dataset, warehouse.BY_RECORD_ID).verdict,
        scenarios,
    )
    summary_df = build_summary(spark, verdicts).withColumnRenamed("dataset", "scenario")
    return summary_df.select(
        "scenario", "status", "is_valid", "left_count", "right_count", "diff_count"
    )


DATASET_VERDICT_SQL = f"""{sql.WITH_POSTINGS},
    sizes AS (
        SELECT (SELECT count(*) FROM lefts) AS a, (SELECT count(*) FROM rights) AS b, (SELECT count(*) FROM diff) AS d)
FROM (SELECT 'both' AS scenario, if(d > 0, 'DIFFERENT', 'MATCH') AS status, d = 0 AS is_valid,
        a AS left_count, b AS right_count, d AS diff_count FROM sizes
    UNION ALL SELECT 'same', 'MATCH', true, a, a, 0 FROM sizes
    UNION ALL SELECT 'no_left', 'LEFT_MISSING', false, NULL, b, NULL FROM sizes
    UNION ALL SELECT 'no_right', 'RIGHT_MISSING', false, a, NULL, NULL FROM sizes
    UNION ALL SELECT 'neither', 'BOTH_MISSING', true, NULL, NULL, NULL)"""


def diff_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the inserted, deleted and changed rows of the postings, accounts and settings."""
    comparison_builders = {
        "postings": warehouse.postings,
        "accounts": warehouse.accounts,
        "entries": warehouse.entries,
    }
    return union_all(
        diff_counts(build_comparison(spark, folder)).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name, build_comparison in comparison_builders.items()
    )


_COUNT_BY_TYPE = (
    "AS dataset, diff_type, count(*) AS row_count FROM diff GROUP BY diff_type"
)
DIFF_TYPE_COUNTS_SQL = f"""({sql.WITH_POSTINGS} SELECT 'postings' {_COUNT_BY_TYPE})
UNION ALL ({sql.WITH_ACCOUNTS} SELECT 'accounts' {_COUNT_BY_TYPE})
UNION ALL ({sql.WITH_ENTRIES} SELECT 'entries' {_COUNT_BY_TYPE})"""


def diff_size_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count the diff rows each account would produce if the postings were keyed by account alone."""
    return diff_sizes(warehouse.postings(spark, folder).keyed_by("account_id"))


DIFF_SIZE_BY_KEY_SQL = f"""{sql.WITH_POSTINGS},
    sizes AS (
        SELECT account_id, count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows
        FROM (SELECT account_id, true AS is_left FROM left_only UNION ALL SELECT account_id, false FROM right_only)
        GROUP BY account_id)
SELECT account_id, CASE WHEN left_rows = 0 THEN 'I' WHEN right_rows = 0 THEN 'D' ELSE 'C' END AS diff_type,
    left_rows, right_rows, if(diff_type = 'C', left_rows * right_rows, left_rows + right_rows) AS diff_rows
FROM sizes"""

MIGRATION_RULES = {
    "postings": Rules(
        ["account_id", "seq_no"],
        exclude=["record_id"],
        exclude_patterns=ETL_COLUMN_PATTERNS,
    ),
    "accounts": Rules(["record_id"], exclude=["etl_loaded_at"]),
    "entries": Rules(["main_key", "another_key"], exclude=EXPORT_METADATA_COLUMNS),
}


def compare_with_dataset_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Score the migration by key match rate, using per-dataset keys and column exclusions."""
    return build_scorecard(
        [warehouse.dataset(spark, folder, name) for name in MIGRATION_RULES],
        MIGRATION_RULES,
    )


_SCORES = """AS dataset, count(*) FILTER (state = 'D') AS left_only_keys,
    count(*) FILTER (state = 'I') AS right_only_keys,
    count(*) FILTER (state IS NULL) AS matching_keys, count(*) FILTER (state = 'C') AS changed_keys,
    matching_keys / nullif(count(*), 0) AS match_rate"""
COMPARE_WITH_DATASET_RULES_SQL = f"""
({sql.with_sides("postings", POSTING_VALUES)}
    SELECT 'postings' {_SCORES} FROM ({sql.key_states(["account_id", "seq_no"])}))
UNION ALL ({sql.WITH_ACCOUNTS} SELECT 'accounts' {_SCORES} FROM ({sql.key_states(["record_id"])}))
UNION ALL ({sql.WITH_ENTRIES} SELECT 'entries' {_SCORES} FROM ({sql.key_states(["main_key", "another_key"])}))"""


def changed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the diff of the wide profiles table to one row per changed cell, with its old and new values."""
    return columns.get_changed_cells(warehouse.profiles(spark, folder))


_CHANGED_IN = "FROM diff WHERE diff_type = 'C' AND left_@ IS DISTINCT FROM right_@"
_NUMBER_CELL = f"""SELECT record_id, '@' AS column_name, left_@ AS left_number, right_@ AS right_number,
    NULL::VARCHAR AS left_text, NULL::VARCHAR AS right_text {_CHANGED_IN}"""
_TEXT_CELL = f"SELECT record_id, '@', NULL, NULL, left_@::VARCHAR, right_@::VARCHAR {_CHANGED_IN}"
CHANGED_CELLS_SQL = f"""{sql.WITH_PROFILES}
FROM ({sql.expand_template(_NUMBER_CELL, USAGE_COLUMNS, " UNION ALL ")}
    UNION ALL {sql.expand_template(_TEXT_CELL, FLAG_COLUMNS + CODE_COLUMNS, " UNION ALL ")})"""


def column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the changes in each posting column, including changes to and from null."""
    return columns.count_column_changes(warehouse.postings(spark, folder))


_COLUMN_COUNTS = f"""SELECT '@' AS column_name, count(*) AS changed_pairs,
    count(*) FILTER (right_@ IS NULL) AS to_null, count(*) FILTER (left_@ IS NULL) AS from_null,
    count(*) FILTER (replace(changed_columns, ':', '') = '@') AS sole_change,
    count(*) / (SELECT nullif(count(*), 0) FROM diff WHERE diff_type = 'C') AS share {_CHANGED_IN}"""
COLUMN_CHANGE_COUNTS_SQL = f"{sql.WITH_POSTINGS} FROM ({sql.expand_template(_COLUMN_COUNTS, POSTING_VALUES, ' UNION ALL ')})"


def change_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Group the changed postings by the columns that changed together to help identify common root causes."""
    patterns_df = summarize_change_patterns(
        warehouse.postings(spark, folder), "posted_at"
    )
    return patterns_df.withColumnsRenamed(
        {"earliest": "first_posted", "latest": "last_posted"}
    )


CHANGE_PATTERNS_SQL = f"""{sql.WITH_POSTINGS}
SELECT changed_columns, count(*) AS pair_count, count(DISTINCT [record_id]) AS key_count,
    min(left_posted_at) AS first_posted, max(left_posted_at) AS last_posted
FROM diff WHERE diff_type = 'C' GROUP BY changed_columns"""


def examples_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five lowest posting ids for each kind of difference, so that rare kinds are also represented."""
    return columns.get_example_keys(warehouse.postings(spark, folder), count=5)


EXAMPLES_PER_COLUMN_SQL = f"""{sql.WITH_POSTINGS},
    members AS (
        SELECT DISTINCT record_id,
            unnest(if(diff_type = 'C', regexp_extract_all(changed_columns, '[^:]+'), [diff_type])) AS stratum
        FROM diff WHERE record_id IS NOT NULL)
SELECT stratum, row_number() OVER (PARTITION BY stratum ORDER BY record_id)::INTEGER AS example_no, record_id,
    count(*) OVER (PARTITION BY stratum) AS stratum_keys
FROM members QUALIFY example_no <= 5"""


def diff_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up posting differences by month and kind, with monthly subtotals and a grand total."""
    return segments.rollup(
        warehouse.postings_with_month(spark, folder), ["posted_month", "kind"]
    )


DIFF_ROLLUP_SQL = f"""{sql.WITH_POSTINGS},
    sliced AS (
        SELECT diff_type, strftime(if(diff_type = 'I', right_posted_at, left_posted_at), '%Y-%m') AS posted_month,
            if(diff_type = 'I', right_kind, left_kind) AS kind
        FROM diff)
SELECT (2 - grouping(posted_month) - grouping(kind))::INTEGER AS depth, posted_month, kind,
    count(*) FILTER (diff_type = 'I') AS inserted, count(*) FILTER (diff_type = 'D') AS deleted,
    count(*) FILTER (diff_type = 'C') AS changed
FROM sliced GROUP BY ROLLUP (posted_month, kind) HAVING count(*) > 0"""


def value_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count old-to-new value transitions for kind, currency and status to detect remapped codes."""
    return columns.count_value_transitions(
        warehouse.postings(spark, folder), POSTING_CATEGORIES
    )


_TRANSITION = f"""SELECT '@' AS column_name, left_@ AS left_value, right_@ AS right_value, count(*) AS pair_count
    {_CHANGED_IN} GROUP BY ALL"""
VALUE_TRANSITIONS_SQL = f"""{sql.WITH_POSTINGS}
SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY column_name, left_value) AS share
FROM ({sql.expand_template(_TRANSITION, POSTING_CATEGORIES, " UNION ALL ")})"""


def nested_element_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the tags and attributes that were added, removed or changed for each device."""
    return contents.diff_collection_elements(
        warehouse.devices(spark, folder, "tags", "attrs"), ["tags"], ["attrs"]
    )


NESTED_ELEMENT_CHANGES_SQL = f"""
{sql.with_sides("devices", ["record_id", "tags", "list_sort(map_entries(attrs)) AS attrs"])},
    paired AS (SELECT DISTINCT * FROM stacked WHERE record_id IN (SELECT record_id FROM {sql.UNIQUE_KEY_PAIRS})),
    elements AS (
        SELECT DISTINCT *, true AS here FROM (
            SELECT side, record_id, 'tags' AS column_name, unnest(tags) AS element, NULL AS value FROM paired
            UNION ALL SELECT side, record_id, 'attrs', unnest(attrs, recursive := true) FROM paired)
        WHERE element IS NOT NULL)
SELECT record_id, column_name, element, {sql.MARKER} AS diff_type, l.value AS left_value, r.value AS right_value
FROM (FROM elements WHERE side = 'left') l
    FULL JOIN (FROM elements WHERE side = 'right') r USING (record_id, column_name, element)
WHERE diff_type != 'C' OR l.value IS DISTINCT FROM r.value"""


def json_path_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the changes in each device's configuration by JSON path."""
    return contents.diff_json_column(
        warehouse.devices(spark, folder, "config"), "config"
    )


def text_change_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Classify memo changes as blank values, whitespace, case, truncation or encoding loss."""
    return contents.classify_text_changes(warehouse.postings(spark, folder), "memo")


TEXT_CHANGE_KINDS_SQL = sql.with_diff("postings", ["record_id"], ["memo"]) + (
    r"""
SELECT record_id,
    CASE WHEN coalesce(a, '') = '' OR coalesce(b, '') = '' THEN 'blank'
        WHEN regexp_replace(a, '[ \t\r\n]', '', 'g') = regexp_replace(b, '[ \t\r\n]', '', 'g') THEN 'spacing'
        WHEN lower(a) = lower(b) THEN 'case'
        WHEN starts_with(a, b) THEN 'truncated'
        WHEN regexp_replace(a, '[^\x00-\x7F]', '?', 'g') = b THEN 'encoding'
        ELSE 'other' END AS change_kind,
    length(a)::INTEGER AS left_length, length(b)::INTEGER AS right_length,
    if(a IS NULL OR b IS NULL, NULL, list_position(
        [pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(string_split(a, ''), string_split(b, ''))], true
    ) - 1) AS common_prefix
FROM (SELECT record_id, left_memo AS a, right_memo AS b FROM diff WHERE diff_type = 'C')"""
)
