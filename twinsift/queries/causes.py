"""Root cause analysis: where differences are concentrated, when they started, and which loads produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.analysis import segments
from twinsift.analysis.constraints import compare_constraint_violations
from twinsift.analysis.contents import find_shifted_text
from twinsift.analysis.exclusions import select_greedy_exclusions
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse


def suspect_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Find the kinds, currencies and months in which deleted or changed postings are concentrated."""
    comparison = warehouse.postings_with_month(spark, folder)
    return segments.find_high_lift_segments(
        comparison, ["kind", "currency", "posted_month"], min_rows=10, min_lift=2
    )


SUSPECT_SEGMENTS_SQL = f"""{sql.WITH_POSTINGS},
    judged AS (
        SELECT kind, currency, strftime(posted_at, '%Y-%m') AS posted_month, here AS is_affected
        FROM (FROM left_only UNION ALL SELECT *, false FROM (FROM lefts INTERSECT FROM rights))),
    slices AS (
        SELECT concat_ws('::', if(grouping(kind) = 0, 'kind', NULL), if(grouping(currency) = 0, 'currency', NULL),
                if(grouping(posted_month) = 0, 'posted_month', NULL)) AS dimensions,
            kind, currency, posted_month, count(*) AS row_count, count(*) FILTER (is_affected) AS affected
        FROM judged GROUP BY CUBE (kind, currency, posted_month))
SELECT *, affected / row_count / (SELECT nullif(affected, 0) / row_count FROM slices WHERE dimensions = '') AS lift
FROM slices WHERE row_count >= 10 AND lift >= 2"""


def suggest_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily rank profile columns by how many differences excluding them would remove."""
    return select_greedy_exclusions(warehouse.profiles(spark, folder))


def difference_onset(spark: SparkSession, folder: str) -> DataFrame:
    """For each posting kind, detect the date from which the new loader dropped or changed significantly more rows."""
    daily_comparison = warehouse.postings(spark, folder).with_values(
        {"posted_on": F.col("posted_at").cast("date")}
    )
    return segments.detect_change_points(daily_comparison, ["kind"], "posted_on")


DIFFERENCE_ONSET_SQL = f"""{sql.WITH_POSTINGS},
    days AS (
        SELECT kind, posted_at::DATE AS day, count(*) AS size, count(*) FILTER (here) AS affected
        FROM (FROM left_only UNION ALL SELECT *, false FROM (FROM lefts INTERSECT FROM rights)) GROUP BY ALL),
    splits AS (
        SELECT l.kind, l.day AS onset,
            sum(r.size) FILTER (r.day < l.day)::BIGINT AS rows_before,
            sum(r.affected) FILTER (r.day < l.day)::BIGINT AS affected_before,
            sum(r.size) FILTER (r.day >= l.day)::BIGINT AS rows_since,
            sum(r.affected) FILTER (r.day >= l.day)::BIGINT AS affected_since,
            rows_before * affected_since - rows_since * affected_before AS shortfall,
            exp(-2 * shortfall ** 2 / sum(r.size) / sum(r.affected) / sum(r.size - r.affected)) AS p_value
        FROM days l JOIN days r ON {sql.same(["kind"])} AND r.day IS NOT NULL GROUP BY l.kind, l.day)
SELECT * EXCLUDE (shortfall) FROM splits WHERE shortfall > 0
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY shortfall DESC, onset) = 1 AND p_value <= 0.001"""


def differences_by_load_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each export's unmatched postings to their ETL batches to identify which loads to rerun."""
    return segments.find_mismatched_loads(
        warehouse.postings_with_etl_column(spark, folder, "etl_batch"), "etl_batch"
    )


DIFFERENCES_BY_LOAD_BATCH_SQL = f"""{sql.with_sides("postings", [*sql.POSTING_COLUMNS, "etl_batch"])},
    judged AS (
        SELECT *, EXISTS (FROM stacked r WHERE l.side != r.side AND {sql.same(sql.POSTING_COLUMNS)}) AS has_twin
        FROM (SELECT DISTINCT * FROM stacked) l)
SELECT side, etl_batch, count(*) AS row_count, count(*) FILTER (NOT has_twin) AS unconfirmed,
    unconfirmed / row_count AS share
FROM judged GROUP BY side, etl_batch HAVING unconfirmed > 0"""


def misplaced_text(spark: SparkSession, folder: str) -> DataFrame:
    """Find settings where text shifted into an adjacent column, which suggests a delimiter or quoting bug."""
    return find_shifted_text(
        warehouse.entries(spark, folder).keyed_by("main_key", "another_key")
    )


MISPLACED_TEXT_SQL = f"""{sql.WITH_ENTRIES},
    moves AS (
        SELECT DISTINCT side, main_key, another_key, concat(any_value, another_value) AS joined,
            coalesce(any_value, '') AS head
        FROM (SELECT 'left' AS side, * FROM left_only UNION ALL SELECT 'right', * FROM right_only)
        QUALIFY count(DISTINCT side) OVER (PARTITION BY main_key, another_key, joined, head) = 1)
SELECT l.main_key, l.another_key,
    if(l.head > r.head, 'any_value', 'another_value') AS from_column,
    if(l.head > r.head, 'another_value', 'any_value') AS to_column,
    substr(greatest(l.head, r.head), length(least(l.head, r.head)) + 1) AS moved_text
FROM moves l JOIN moves r ON {sql.same(["main_key", "another_key", "joined"])} AND l.side < r.side"""

# NaN compares greater than any number, including infinity.
POSTING_CONSTRAINTS = {
    "has an account": "account_id IS NOT NULL",
    "has an amount": "amount IS NOT NULL",
    "has a known status": "status IN ('pending', 'held', 'settled', 'reversed')",
    "has a finite, positive rate": "fx_rate > 0 AND fx_rate < CAST('Infinity' AS double)",
    "is a credit if a payment or refund": "kind NOT IN ('payment', 'refund') OR amount <= 0",
    "is a debit if a charge or fee": "kind NOT IN ('charge', 'fee') OR amount >= 0",
}


def constraint_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """For each business rule on postings, count the ids where the new loader introduced or fixed a violation."""
    return compare_constraint_violations(
        warehouse.postings(spark, folder), POSTING_CONSTRAINTS
    )


_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, count(*) FILTER (a) AS left_violations,
        count(*) FILTER (b) AS right_violations, count(*) FILTER (b AND NOT a) AS broken_keys,
        count(*) FILTER (a AND NOT b) AS repaired_keys
    FROM (SELECT bool_or(({condition}) IS FALSE) FILTER (side = 'left') AS a,
        bool_or(({condition}) IS FALSE) FILTER (side = 'right') AS b FROM stacked GROUP BY record_id)"""
    for name, condition in POSTING_CONSTRAINTS.items()
)
CONSTRAINT_REGRESSIONS_SQL = f"{sql.WITH_POSTINGS} FROM ({_VIOLATIONS})"
