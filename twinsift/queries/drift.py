"""Schema and distribution drift checks for the warehouse datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis.profiles import (
    compute_distribution_distances,
    compare_column_statistics,
)
from twinsift.analysis.schemas import (
    summarize_schema_drift,
    count_lossy_casts,
    find_rename_candidates,
)
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse
from twinsift.queries.warehouse import CODE_COLUMNS, FLAG_COLUMNS, USAGE_COLUMNS

DATASETS = ("postings", "accounts", "entries", "devices", "profiles")

_LOST_COLUMNS = ("tier", "risk_band", "agent", "desk")
_GAINED_COLUMNS = ("cohort", "consent", "grade", "rating", "steward")


def column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both exports' statistics for every column of the wide profiles table."""
    return compare_column_statistics(*warehouse.read_sides(spark, folder, "profiles"))


def _column_stats_sql(table: str, extra_columns: tuple[str, ...]) -> str:
    counts = "SELECT '@' AS column_name, count(*) - count(@) AS nulls, count(DISTINCT @) AS distinct_values"
    numeric_stats = ", ".join(
        f"{stat}(@) FILTER (isfinite(@)) AS {stat}" for stat in ("min", "max", "mean")
    )
    count_only_columns = ("record_id", *FLAG_COLUMNS, *CODE_COLUMNS, *extra_columns)
    return f"""({sql.expand_template(f"{counts}, {numeric_stats} FROM {table}", USAGE_COLUMNS, " UNION ALL ")}
        UNION ALL {sql.expand_template(f"{counts}, NULL, NULL, NULL FROM {table}", count_only_columns, " UNION ALL ")})"""


COLUMN_PROFILES_SQL = f"""
SELECT column_name, l.nulls AS left_nulls, r.nulls AS right_nulls,
    l.distinct_values AS left_distinct, r.distinct_values AS right_distinct,
    {sql.expand_template("l.@ AS left_@, r.@ AS right_@", ["min", "max", "mean"])}
FROM {_column_stats_sql("profiles_left", _LOST_COLUMNS)} l
    FULL JOIN {_column_stats_sql("profiles_right", _GAINED_COLUMNS)} r USING (column_name)"""


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between the exports for each shared profile column."""
    return compute_distribution_distances(warehouse.profiles(spark, folder))


_NUMBERS = "SELECT side, '@' AS column_name, 'ks' AS measure, @ AS number, NULL AS label FROM stacked WHERE isfinite(@)"
_LABELS = "SELECT side, '@', 'tv', NULL, @::VARCHAR FROM stacked"
DISTRIBUTION_DRIFT_SQL = f"""{sql.WITH_PROFILES},
    counts AS (
        SELECT * EXCLUDE (side), count(*) FILTER (side = 'left') AS a, count(*) FILTER (side = 'right') AS b
        FROM ({sql.expand_template(_NUMBERS, USAGE_COLUMNS, " UNION ALL ")}
            UNION ALL {sql.expand_template(_LABELS, FLAG_COLUMNS + CODE_COLUMNS, " UNION ALL ")})
        GROUP BY ALL),
    gaps AS (
        SELECT *, a / nullif(sum(a) OVER whole, 0) - b / nullif(sum(b) OVER whole, 0) AS gap,
            sum(a) OVER so_far / nullif(sum(a) OVER whole, 0) - sum(b) OVER so_far / nullif(sum(b) OVER whole, 0)
                AS running_gap
        FROM counts WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY number))
SELECT column_name, if(column_name LIKE 'usage%', 'ks', 'tv') AS measure,
    coalesce(sum(a), 0)::BIGINT AS left_values, coalesce(sum(b), 0)::BIGINT AS right_values,
    if(column_name LIKE 'usage%', max(abs(running_gap)), sum(abs(gap)) / 2) AS distance
FROM (VALUES {sql.expand_template("('@')", warehouse.PROFILE_VALUES)}) every_column (column_name)
    LEFT JOIN gaps USING (column_name)
GROUP BY column_name"""


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the removed, added, retyped or reordered columns in each dataset, with their non-null counts."""
    return summarize_schema_drift(
        spark, [warehouse.dataset(spark, folder, name) for name in DATASETS]
    )


def _describe_schema_sql(side: str) -> str:
    return sql.expand_template(
        f"""SELECT '@' AS dataset, * FROM (
            SELECT column_name, column_type, row_number() OVER ()::INTEGER AS position FROM (DESCRIBE @_{side}))
        JOIN (FROM (SELECT count(COLUMNS(*)) FROM @_{side}) UNPIVOT (filled FOR column_name IN (COLUMNS(*))))
            USING (column_name)""",
        DATASETS,
        " UNION ALL ",
    )


SCHEMA_DRIFT_SQL = f"""
SELECT dataset, column_name,
    CASE WHEN r.position IS NULL THEN 'removed' WHEN l.position IS NULL THEN 'added'
        WHEN l.column_type != r.column_type THEN 'retyped'
        WHEN count(l.position + r.position) OVER (PARTITION BY dataset ORDER BY l.position)
            != count(l.position + r.position) OVER (PARTITION BY dataset ORDER BY r.position) THEN 'moved'
    END AS drift,
    {sql.expand_template("l.@ AS left_@, r.@ AS right_@", ["position", "filled"])}
FROM ({_describe_schema_sql("left")}) l FULL JOIN ({_describe_schema_sql("right")}) r USING (dataset, column_name)
QUALIFY drift IS NOT NULL"""


def conversion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in retyped device columns that cannot be cast losslessly to the other export's type."""
    return count_lossy_casts(*warehouse.read_sides(spark, folder, "devices"))


_DEVICE_TYPES = {
    "slots": ("INTEGER", "BIGINT"),
    "price": ("DOUBLE", "DECIMAL(18, 2)"),
    "installed": ("DATE", "TIMESTAMP"),
    "zone_code": ("INTEGER", "VARCHAR"),
    "in_service": ("BOOLEAN", "INTEGER"),
}
CONVERSION_LOSSES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{side}' AS side, count({name}) AS filled_values,
        count(*) FILTER ({name} IS DISTINCT FROM try_cast(try_cast({name} AS {target_type}) AS {source_type})) AS lossy_values
    FROM devices_{side}"""
    for name, (old_type, new_type) in _DEVICE_TYPES.items()
    for side, source_type, target_type in (
        ("left", old_type, new_type),
        ("right", new_type, old_type),
    )
)


def renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely renames among the profile columns that exist in only one export."""
    return find_rename_candidates(
        *warehouse.read_sides(spark, folder, "profiles"), ["record_id"], threshold=0.9
    )


_AGREEMENTS = " UNION ALL ".join(
    f"""SELECT '{old_column}' AS left_column, '{new_column}' AS right_column,
        count(*) FILTER ({old_column} IS NOT NULL OR {new_column} IS NOT NULL) AS compared,
        count(*) FILTER ({old_column} = {new_column}) AS agreeing FROM pairs"""
    for old_column in _LOST_COLUMNS
    for new_column in _GAINED_COLUMNS
)
RENAMED_COLUMNS_SQL = f"""
WITH lefts AS (FROM profiles_left), rights AS (FROM profiles_right),
    pairs AS (SELECT {", ".join(_LOST_COLUMNS + _GAINED_COLUMNS)} FROM {sql.UNIQUE_KEY_PAIRS})
SELECT *, agreeing / nullif(compared, 0) AS agreement, coalesce(agreement >= 0.9, false) AS is_rename
FROM ({_AGREEMENTS})"""
