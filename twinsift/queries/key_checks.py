"""Checks that validate keys and locate the key ranges where the exports differ."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import keys
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse

KEY_CANDIDATE_COLUMNS = ("record_id", "account_id", "seq_no", "posted_at", "amount")
RANGE_WIDTHS = (1048576, 65536, 4096, 256, 16)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate posting ids on each side and list the columns in which their rows conflict."""
    return keys.find_duplicate_or_null_keys(warehouse.postings(spark, folder))


DUPLICATE_KEY_AUDIT_SQL = f"""{sql.WITH_POSTINGS}
SELECT side, record_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
    concat_ws('::', {sql.expand_template("if(count(DISTINCT [@]) > 1, '@', NULL)", warehouse.POSTING_VALUES)})
        AS conflicting_columns
FROM (SELECT *, count(*) AS copies FROM stacked GROUP BY ALL)
GROUP BY side, record_id HAVING row_count > 1 OR record_id IS NULL"""


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score one- and two-column candidate join keys for the postings by uniqueness and overlap between sides."""
    return keys.score_candidate_keys(
        warehouse.postings(spark, folder), KEY_CANDIDATE_COLUMNS, max_width=2
    )


_RATINGS = " UNION ALL ".join(
    f"""SELECT '{"::".join(key_columns)}' AS key_columns, count(*) FILTER (on_left) AS left_keys,
        count(*) FILTER (on_right) AS right_keys, count(*) FILTER (on_left AND on_right) AS shared_keys
    FROM (SELECT bool_or(side = 'left') AS on_left, bool_or(side = 'right') AS on_right
        FROM stacked GROUP BY {", ".join(key_columns)})"""
    for width in (1, 2)
    for key_columns in combinations(KEY_CANDIDATE_COLUMNS, width)
)
_UNIQUENESS = "@_keys / (SELECT nullif(count(*), 0) FROM (SELECT DISTINCT * FROM @s)) AS @_uniqueness"
KEY_CANDIDATES_SQL = f"{sql.WITH_POSTINGS} SELECT *, {sql.expand_template(_UNIQUENESS, ['left', 'right'])} FROM ({_RATINGS})"


def respelled_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find settings that appear as a delete and an insert only because their key changed in case or whitespace."""
    return keys.find_key_format_changes(
        warehouse.entries(spark, folder).keyed_by("main_key", "another_key")
    )


_SETTING_KEYS = ["main_key", "another_key"]
_FOLDED = r"nullif(trim(regexp_replace(lower(@), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS folded_@"
_FOLDED_KEYS = [f"folded_{name}" for name in _SETTING_KEYS]
RESPELLED_KEYS_SQL = f"""{sql.with_sides("entries", _SETTING_KEYS)},
    spellings AS (
        SELECT *, {sql.expand_template(_FOLDED, _SETTING_KEYS)}
        FROM (SELECT *, true AS is_left FROM left_only UNION ALL SELECT *, false FROM right_only)),
    smallest AS (
        SELECT *, count(*) OVER alike AS n FROM spellings
        WINDOW alike AS (PARTITION BY is_left, {", ".join(_FOLDED_KEYS)})
        QUALIFY row_number() OVER (alike ORDER BY {sql.expand_template("@ NULLS FIRST", _SETTING_KEYS)}) = 1)
SELECT {sql.expand_template("l.@ AS left_@, r.@ AS right_@", _SETTING_KEYS)}, l.n AS left_spellings, r.n AS right_spellings
FROM smallest l JOIN smallest r ON {sql.same(_FOLDED_KEYS)} WHERE l.is_left AND NOT r.is_left"""


def missing_key_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group unmatched posting ids into contiguous runs to distinguish missing or extra batches from isolated rows."""
    return keys.find_unmatched_key_runs(warehouse.postings(spark, folder))


MISSING_KEY_RUNS_SQL = f"""{sql.with_sides("postings", ["record_id"], "WHERE record_id IS NOT NULL")},
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY record_id) - row_number() OVER (PARTITION BY state ORDER BY record_id)
            AS run
        FROM ({sql.key_states(["record_id"])}))
SELECT state AS diff_type, min(record_id) AS first_id, max(record_id) AS last_id, count(*) AS key_count
FROM numbered WHERE state IS NOT NULL GROUP BY state, run"""


def bisect_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find progressively narrower posting id ranges that contain differences, so only those need reloading."""
    return keys.find_differing_key_ranges(
        warehouse.postings(spark, folder), RANGE_WIDTHS
    )


BISECT_KEY_RANGES_SQL = f"""{sql.WITH_POSTINGS},
    placed AS (
        SELECT record_id, side, unnest({list(RANGE_WIDTHS)})::BIGINT AS width
        FROM (SELECT record_id, side FROM (SELECT DISTINCT * FROM stacked) UNION ALL SELECT record_id, 'diff' FROM diff)
        WHERE record_id IS NOT NULL)
SELECT width, record_id - ((record_id % width) + width) % width AS range_start,
    count(*) FILTER (side = 'left') AS left_rows, count(*) FILTER (side = 'right') AS right_rows
FROM placed GROUP BY width, range_start HAVING bool_or(side = 'diff')"""


def reference_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find account ids in the postings that are orphaned foreign keys in exactly one export."""
    orphans = keys.diff_orphaned_foreign_keys(
        warehouse.postings(spark, folder),
        "account_id",
        warehouse.accounts(spark, folder),
    )
    return orphans.withColumnsRenamed(
        {"left_children": "left_postings", "right_children": "right_postings"}
    )


_STATE = """CASE WHEN @_postings = 0 THEN 'UNUSED'
    WHEN account_id IN (SELECT record_id FROM accounts_@) THEN 'OK' ELSE 'ORPHAN' END AS @_state"""
REFERENCE_REGRESSIONS_SQL = f"""{sql.WITH_POSTINGS},
    uses AS (
        SELECT account_id, {sql.expand_template("count(*) FILTER (side = '@') AS @_postings", ["left", "right"])}
        FROM stacked WHERE account_id IS NOT NULL GROUP BY account_id)
FROM (SELECT account_id, {sql.expand_template(_STATE, ["left", "right"])}, left_postings, right_postings FROM uses)
WHERE (left_state = 'ORPHAN') != (right_state = 'ORPHAN')"""
