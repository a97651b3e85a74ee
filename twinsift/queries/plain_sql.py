"""Shared fragments of the reference SQL that defines each check's expected output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from twinsift.queries.warehouse import (
    ACCOUNT_VALUES,
    ENTRY_VALUES,
    POSTING_VALUES,
    PROFILE_VALUES,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``@`` with that name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def same(columns: Iterable[str], left_alias: str = "l", right_alias: str = "r") -> str:
    """Build a null-safe equality condition between two relations on the given columns."""
    return expand_template(
        f"{left_alias}.@ IS NOT DISTINCT FROM {right_alias}.@", columns, " AND "
    )


def slots(value_columns: Iterable[str]) -> str:
    """Build the ``changed_columns`` expression for rows aliased ``l`` and ``r``."""
    return (
        "concat_ws('::', "
        + expand_template("if(l.@ IS DISTINCT FROM r.@, '@', '')", value_columns)
        + ")"
    )


def with_sides(dataset: str, columns: Iterable[str], filter_clause: str = "") -> str:
    """Build a WITH clause that defines the base CTEs for a dataset.

    ``lefts`` and ``rights`` hold each side's rows, and ``stacked`` is their union with a ``side`` column.
    ``left_only`` and ``right_only`` hold the distinct rows missing from the other side, with a ``here``
    presence flag for use in outer joins.
    """
    select_list = ", ".join(columns)
    return f"""WITH RECURSIVE
    lefts AS (SELECT {select_list} FROM {dataset}_left {filter_clause}),
    rights AS (SELECT {select_list} FROM {dataset}_right {filter_clause}),
    stacked AS (SELECT 'left' AS side, * FROM lefts UNION ALL SELECT 'right', * FROM rights),
    left_only AS (SELECT *, true AS here FROM (FROM lefts EXCEPT FROM rights)),
    right_only AS (SELECT *, true AS here FROM (FROM rights EXCEPT FROM lefts))"""


MARKER = "CASE WHEN l.here IS NULL THEN 'I' WHEN r.here IS NULL THEN 'D' ELSE 'C' END"


def row_diff(
    keys: Sequence[str],
    value_columns: Sequence[str],
    left: str = "left_only",
    right: str = "right_only",
    changed_expr: str = "",
) -> str:
    """Build the diff query as a full outer join of the rows exclusive to each side."""
    changed_expr = changed_expr or (slots(value_columns) if value_columns else "''")
    select_exprs = [
        expand_template("coalesce(l.@, r.@) AS @", keys),
        expand_template("l.@ AS left_@, r.@ AS right_@", value_columns),
    ]
    return f"""
    SELECT {MARKER} AS diff_type, if(l.here AND r.here, {changed_expr}, '') AS changed_columns,
        {", ".join(filter(None, select_exprs))}
    FROM {left} l FULL JOIN {right} r ON {same(keys)}"""


def with_diff(dataset: str, keys: Sequence[str], value_columns: Sequence[str]) -> str:
    """Build the WITH clause from ``with_sides`` and append a ``diff`` CTE."""
    return f"{with_sides(dataset, [*keys, *value_columns])}, diff AS ({row_diff(keys, value_columns)})"


def unique_key_rows(relation: str) -> str:
    """Build a subquery for the rows whose ``record_id`` is non-null and unique after dropping exact duplicates."""
    return f"""(SELECT * FROM (SELECT DISTINCT * FROM {relation}) WHERE record_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY record_id) = 1)"""


def key_states(keys: Sequence[str], right: str = "rights") -> str:
    """Build a query for each key's diff state: D, I, C, or null if both sides have the same set of rows."""
    key_list = ", ".join(keys)
    return f"""
    SELECT {key_list}, CASE
        WHEN bool_and(place = 'both') THEN NULL
        WHEN bool_and(place = 'left') THEN 'D' WHEN bool_and(place = 'right') THEN 'I' ELSE 'C' END AS state
    FROM (SELECT *, 'left' AS place FROM (FROM lefts EXCEPT FROM {right})
        UNION ALL SELECT *, 'right' FROM (FROM {right} EXCEPT FROM lefts)
        UNION ALL SELECT *, 'both' FROM (FROM lefts INTERSECT FROM {right}))
    GROUP BY {key_list}"""


POSTING_COLUMNS = ("record_id", *POSTING_VALUES)
WITH_POSTINGS = with_diff("postings", ["record_id"], POSTING_VALUES)
WITH_ACCOUNTS = with_diff("accounts", ["record_id"], ACCOUNT_VALUES)
WITH_ENTRIES = with_diff("entries", ["main_key"], ENTRY_VALUES)
WITH_PROFILES = with_diff("profiles", ["record_id"], PROFILE_VALUES)
UNIQUE_KEY_PAIRS = (
    f"{unique_key_rows('lefts')} l JOIN {unique_key_rows('rights')} r USING (record_id)"
)
VALID_CHANGES = "(SELECT DISTINCT * FROM posting_feed WHERE record_id IS NOT NULL AND op IN ('upsert', 'delete'))"
LATEST_CHANGES = f"(FROM {VALID_CHANGES} QUALIFY change_no = max(change_no) OVER (PARTITION BY record_id))"


def apply_latest_changes(postings: str) -> str:
    """Build a subquery that applies each key's latest upsert or delete from the change feed to the postings."""
    return f"""(FROM (FROM {postings} ANTI JOIN {LATEST_CHANGES} USING (record_id)
        UNION ALL SELECT {", ".join(POSTING_COLUMNS)} FROM {LATEST_CHANGES} WHERE op = 'upsert'))"""
