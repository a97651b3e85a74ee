"""Row-level diffs of the warehouse datasets, using the join keys and equality rules suited to each."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.tolerances import (
    AbsoluteTolerance,
    RelativeTolerance,
    TimeTolerance,
)
from twinsift.operators import cancellation
from twinsift.operators.as_of import as_of
from twinsift.operators.equivalence import diff_by_json_value, diff_by_normalized_text
from twinsift.operators.one_to_one import diff_by_position
from twinsift.operators.row_diff import diff, diff_without_values, diff_rows
from twinsift.operators.three_way import edit_outcomes, merge_edits
from twinsift.operators.tolerance import diff_within_tolerance
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse
from twinsift.queries.warehouse import (
    ENTRY_VALUES,
    EXPORT_METADATA_COLUMNS,
    ETL_COLUMN_PATTERNS,
    POSTING_VALUES,
    read_sides,
)


def validated_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the settings on a non-unique key, excluding by name the metadata columns found only in the old export."""
    return diff(
        *read_sides(spark, folder, "entries"),
        ["main_key"],
        exclude=EXPORT_METADATA_COLUMNS,
    )


VALIDATED_ROW_DIFF_SQL = f"{sql.WITH_ENTRIES} FROM diff"


def diff_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the accounts with null-safe key matching. All-null rows are compared like any other row."""
    return diff(
        *read_sides(spark, folder, "accounts"), ["record_id"], exclude=["etl_loaded_at"]
    )


DIFF_NULL_KEYS_SQL = f"{sql.WITH_ACCOUNTS} FROM diff"


def diff_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the postings on their natural key, so a renumbered posting is reported as an id change."""
    return diff(
        *read_sides(spark, folder, "postings"),
        ["account_id", "seq_no"],
        exclude_patterns=ETL_COLUMN_PATTERNS,
    )


DIFF_COMPOSITE_KEY_SQL = f"""
{sql.with_diff("postings", ["account_id", "seq_no"], ["record_id", *POSTING_VALUES[2:]])} FROM diff"""


def diff_excluded_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the postings, excluding noisy columns. Patterns are case-sensitive and must match the full name."""
    exclude_patterns = ["etl_.*", ".*_rate", "mem.", "stat", "KIND"]
    return diff(
        *read_sides(spark, folder, "postings"),
        ["record_id"],
        exclude_patterns=exclude_patterns,
    )


DIFF_EXCLUDED_PATTERNS_SQL = f"""
{sql.with_diff("postings", ["record_id"], [*POSTING_VALUES[:6], "status"])} FROM diff"""


def diff_without_key(spark: SparkSession, folder: str) -> DataFrame:
    """List the postings found on only one side, comparing full rows without a key."""
    return diff(
        *read_sides(spark, folder, "postings"), exclude_patterns=ETL_COLUMN_PATTERNS
    )


DIFF_WITHOUT_KEY_SQL = f"{sql.with_diff('postings', sql.POSTING_COLUMNS, [])} FROM diff"


def common_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The postings on which both exports agree."""
    return cancellation.common_rows(warehouse.postings(spark, folder))


COMMON_ROWS_SQL = f"{sql.WITH_POSTINGS} FROM (FROM lefts INTERSECT FROM rights)"


def left_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings found only in the old export, in their original schema for reloading."""
    return cancellation.left_only_rows(warehouse.postings(spark, folder))


LEFT_ONLY_ROWS_SQL = f"{sql.WITH_POSTINGS} SELECT * EXCLUDE (here) FROM left_only"


def right_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings found only in the new export, in their original schema for incremental loading."""
    return cancellation.right_only_rows(warehouse.postings(spark, folder))


RIGHT_ONLY_ROWS_SQL = f"{sql.WITH_POSTINGS} SELECT * EXCLUDE (here) FROM right_only"


def diff_row_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Find postings whose counts differ between sides, such as duplicate loads that a set-based diff misses."""
    return cancellation.multiplicity_mismatches(warehouse.postings(spark, folder))


DIFF_ROW_MULTIPLICITY_SQL = f"""{sql.WITH_POSTINGS}
SELECT * EXCLUDE (side), count(*) FILTER (side = 'left') AS left_copies,
    count(*) FILTER (side = 'right') AS right_copies
FROM stacked GROUP BY ALL HAVING left_copies != right_copies"""


def diff_nested_values(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the devices' struct, array, map and binary columns. Maps are returned as entries sorted by key."""
    return diff_rows(
        warehouse.devices(spark, folder, "site", "tags", "ports", "attrs", "firmware")
    )


_NESTED = [
    "record_id",
    "site",
    "tags",
    "ports",
    "list_sort(map_entries(attrs)) AS attrs",
    "firmware",
]
DIFF_NESTED_VALUES_SQL = sql.with_sides("devices", _NESTED) + sql.row_diff(
    ["record_id"], ["site", "tags", "ports", "attrs", "firmware"]
)


def diff_mixed_types(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the device columns whose types changed, widening both sides to a common type."""
    return diff_rows(
        warehouse.devices(spark, folder, "slots", "price", "installed", "zone_code")
    )


_WIDENED = [
    "record_id",
    "slots::BIGINT AS slots",
    "price::VARCHAR::DOUBLE AS price",
    "installed::TIMESTAMP AS installed",
    "zone_code::VARCHAR AS zone_code",
]
DIFF_MIXED_TYPES_SQL = sql.with_sides("devices", _WIDENED) + sql.row_diff(
    ["record_id"], ["slots", "price", "installed", "zone_code"]
)


def diff_json_values(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the device configurations as parsed JSON, ignoring serialization differences."""
    return diff_by_json_value(
        warehouse.devices(spark, folder, "config"), "config"
    ).drop("changed_columns")


def diff_aligned_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the wide profiles table on its shared columns, reporting the names and count of changed columns."""
    return diff_without_values(warehouse.profiles(spark, folder))


DIFF_ALIGNED_BY_NAME_SQL = f"""{sql.WITH_PROFILES}
SELECT diff_type, changed_columns, record_id,
    len(regexp_extract_all(changed_columns, '[^:]+'))::INTEGER AS changed_count
FROM diff"""


def diff_with_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the postings with tolerances: a cent on amounts, under a second on timestamps, 1e-9 relative on rates."""
    tolerances = {
        "amount": AbsoluteTolerance(Decimal("0.01")),
        "posted_at": TimeTolerance(under=timedelta(seconds=1)),
        "fx_rate": RelativeTolerance(1e-9),
    }
    return diff_within_tolerance(warehouse.postings(spark, folder), tolerances)


_CLOSE = {
    "amount": "abs(l.amount - r.amount) <= 0.01",
    "posted_at": "abs(epoch_us(l.posted_at) - epoch_us(r.posted_at)) < 1000000",
    "fx_rate": """isfinite(l.fx_rate) AND isfinite(r.fx_rate)
        AND abs(l.fx_rate - r.fx_rate) <= 1e-9 * greatest(abs(l.fx_rate), abs(r.fx_rate))""",
}
_AGREES = {
    name: f"({sql.same([name])} OR coalesce({_CLOSE.get(name, 'false')}, false))"
    for name in POSTING_VALUES
}
_ROWS_AGREE = " AND ".join([sql.same(["record_id"]), *_AGREES.values()])
_DISAGREEING = (
    "concat_ws('::', "
    + ", ".join(f"if({condition}, '', '{name}')" for name, condition in _AGREES.items())
    + ")"
)
DIFF_WITH_TOLERANCE_SQL = f"""{sql.WITH_POSTINGS},
    left_open AS (FROM left_only l ANTI JOIN rights r ON {_ROWS_AGREE}),
    right_open AS (FROM right_only r ANTI JOIN lefts l ON {_ROWS_AGREE})
{sql.row_diff(["record_id"], POSTING_VALUES, "left_open", "right_open", _DISAGREEING)}"""


def diff_normalized_text(spark: SparkSession, folder: str) -> DataFrame:
    """Diff account names and addresses, normalizing case, whitespace and Unicode. Empty strings count as null."""
    return diff_by_normalized_text(
        warehouse.accounts(spark, folder).only("holder", "email", "city")
    )


_TEXTS = ["holder", "email", "city"]
_NORMALIZED = r"nullif(trim(regexp_replace(nfc_normalize(lower(@)), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS @"
DIFF_NORMALIZED_TEXT_SQL = f"""
{sql.with_sides("accounts", ["record_id", sql.expand_template(_NORMALIZED, _TEXTS)])} {sql.row_diff(["record_id"], _TEXTS)}"""


def diff_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the settings, pairing rows with duplicate keys one-to-one to avoid join fan-out."""
    return diff_by_position(warehouse.entries(spark, folder))


_PAIR_NO = f"row_number() OVER (PARTITION BY main_key ORDER BY {sql.expand_template('@ NULLS FIRST', ENTRY_VALUES)}) AS pair_no"
DIFF_ONE_TO_ONE_SQL = f"""{sql.WITH_ENTRIES},
    left_numbered AS (SELECT *, {_PAIR_NO} FROM left_only),
    right_numbered AS (SELECT *, {_PAIR_NO} FROM right_only)
{sql.row_diff(["main_key", "pair_no"], ENTRY_VALUES, "left_numbered", "right_numbered")}"""


def diff_as_of_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the postings as of the old export's load cutoff, one week before the new export was taken."""
    with_load_time = warehouse.postings_with_etl_column(spark, folder, "etl_loaded_at")
    return diff_rows(
        as_of(
            with_load_time,
            "etl_loaded_at",
            F.expr("TIMESTAMP_NTZ '2025-01-01 00:00:00'"),
        )
    )


_LOADED_LAST = """WHERE record_id IS NOT NULL AND etl_loaded_at <= TIMESTAMP '2025-01-01'
    QUALIFY etl_loaded_at = max(etl_loaded_at) OVER (PARTITION BY record_id)"""
DIFF_AS_OF_LOAD_TIME_SQL = f"""
{sql.with_sides("postings", sql.POSTING_COLUMNS, _LOADED_LAST)} {sql.row_diff(["record_id"], POSTING_VALUES)}"""


def repair_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the new export (left) and the change feed repairs (right) against the old export, flagging conflicts."""
    old_df, new_df = read_sides(spark, folder, "postings")
    repaired_df = warehouse.POSTING_FEED.applied(
        old_df, warehouse.table(spark, folder, "posting_feed")
    )
    return edit_outcomes(old_df, new_df, repaired_df, warehouse.BY_RECORD_ID)


_UNEQUAL_IDS = " UNION ".join(
    f"SELECT record_id, '{label}' AS pair FROM ((FROM {left} EXCEPT FROM {right}) UNION (FROM {right} EXCEPT FROM {left}))"
    for label, left, right in [
        ("a", "lefts", "rights"),
        ("b", "lefts", "repaired"),
        ("c", "rights", "repaired"),
    ]
)
REPAIR_CONFLICTS_SQL = f"""{sql.WITH_POSTINGS}, repaired AS {sql.apply_latest_changes("lefts")}
SELECT record_id, CASE string_agg(pair, '' ORDER BY pair)
    WHEN 'ac' THEN 'left_edit' WHEN 'bc' THEN 'right_edit' WHEN 'ab' THEN 'same_edit' ELSE 'conflict' END AS outcome
FROM ({_UNEQUAL_IDS}) GROUP BY record_id"""


def three_way_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the bookkeepers' edits to the old postings (right) into the new export (left), flagging conflicts."""
    branch_df = warehouse.table(spark, folder, "postings_branch")
    return merge_edits(
        *read_sides(spark, folder, "postings"), branch_df, warehouse.BY_RECORD_ID
    )


_MERGED_VALUE = "@ := if(old[1].@ IS DISTINCT FROM ours[1].@, ours[1].@, theirs[1].@)"
_CHANGED_IN_TWO_WAYS = """(old[1].@ IS DISTINCT FROM ours[1].@ AND old[1].@ IS DISTINCT FROM theirs[1].@
    AND ours[1].@ IS DISTINCT FROM theirs[1].@)"""
THREE_WAY_MERGE_SQL = f"""{sql.WITH_POSTINGS},
    versions AS (
        SELECT record_id, list(v ORDER BY v) FILTER (side = 'left') AS old,
            list(v ORDER BY v) FILTER (side = 'right') AS ours, list(v ORDER BY v) FILTER (side = 'branch') AS theirs
        FROM (SELECT DISTINCT side, record_id, struct_pack({sql.expand_template("@", POSTING_VALUES)}) AS v
            FROM (FROM stacked UNION ALL SELECT 'branch', * FROM postings_branch))
        GROUP BY record_id),
    judged AS (
        SELECT *, unnest(CASE
            WHEN ours IS NOT DISTINCT FROM theirs THEN [if(old IS DISTINCT FROM ours, 'same_edit', 'unchanged')]
            WHEN old IS NOT DISTINCT FROM ours THEN ['right_edit']
            WHEN old IS NOT DISTINCT FROM theirs THEN ['left_edit']
            WHEN record_id IS NOT NULL AND len(old) * len(ours) * len(theirs) = 1
                AND NOT ({sql.expand_template(_CHANGED_IN_TWO_WAYS, POSTING_VALUES, " OR ")}) THEN ['combined']
            ELSE ['left_conflict', 'right_conflict'] END) AS origin
        FROM versions)
SELECT record_id, unnest(CASE WHEN origin = 'combined' THEN [struct_pack({sql.expand_template(_MERGED_VALUE, POSTING_VALUES)})]
    WHEN origin LIKE 'right%' THEN theirs ELSE ours END, recursive := true), origin
FROM judged"""
