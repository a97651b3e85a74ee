"""Record linkage for changed ids, and impact analysis across related accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import matching, relations
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse

RECORD_IDS = {"left_id": "left_record_id", "right_id": "right_record_id"}

_ONE_SIDED_IDS = """
    lost AS (FROM lefts ANTI JOIN rights USING (record_id) WHERE record_id IS NOT NULL),
    gained AS (FROM rights ANTI JOIN lefts USING (record_id) WHERE record_id IS NOT NULL)"""
_ID_PAIR = "l.record_id AS left_record_id, r.record_id AS right_record_id"


def rekeyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Match deleted and inserted postings that are identical except for their id."""
    return matching.find_renumbered_ids(
        warehouse.postings(spark, folder)
    ).withColumnsRenamed(RECORD_IDS)


REKEYED_ROWS_SQL = f"""{sql.WITH_POSTINGS}, {_ONE_SIDED_IDS}
SELECT *, count(*) OVER (PARTITION BY left_record_id) = 1 AND count(*) OVER (PARTITION BY right_record_id) = 1
    AS unambiguous
FROM (SELECT DISTINCT {_ID_PAIR} FROM lost l JOIN gained r ON {sql.same(warehouse.POSTING_VALUES)})"""


def multi_pass_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match accounts by id, falling back to tax number, then email, then holder and opening date."""
    passes = [["tax_ref"], ["email"], ["holder", "opened_on"]]
    return matching.match_in_passes(
        warehouse.accounts(spark, folder), passes
    ).withColumnsRenamed(RECORD_IDS)


def _matching_pass_sql(pass_no: int, join_keys: list[str]) -> str:
    def build_candidates_sql(side: str) -> str:
        return f"""(FROM {sql.unique_key_rows(f"{side}s")} ANTI JOIN matched_{pass_no - 1} ON record_id = {side}_record_id
            WHERE {sql.expand_template("@::VARCHAR != ''", join_keys, " AND ")}
            QUALIFY count(*) OVER (PARTITION BY {", ".join(join_keys)}) = 1)"""

    return f"""matched_{pass_no} AS (FROM (FROM matched_{pass_no - 1} UNION ALL
        SELECT {_ID_PAIR}, {pass_no} FROM {build_candidates_sql("left")} l JOIN {build_candidates_sql("right")} r ON {sql.same(join_keys)}))"""


MULTI_PASS_MATCHING_SQL = f"""{sql.WITH_ACCOUNTS},
    matched_1 AS (SELECT DISTINCT {_ID_PAIR}, 1 AS pass_no FROM lefts l JOIN rights r USING (record_id)),
    {_matching_pass_sql(2, ["tax_ref"])}, {_matching_pass_sql(3, ["email"])}, {_matching_pass_sql(4, ["holder", "opened_on"])}
FROM (FROM matched_4
    UNION SELECT record_id, NULL, NULL FROM lefts ANTI JOIN matched_4 ON record_id = left_record_id
    UNION SELECT NULL, record_id, NULL FROM rights ANTI JOIN matched_4 ON record_id = right_record_id)
WHERE coalesce(left_record_id, right_record_id) IS NOT NULL"""


def fuzzy_leftover_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy match deleted and inserted accounts with the same opening date and holders within edit distance 2."""
    matches_df = matching.fuzzy_match_remaining_ids(
        warehouse.accounts(spark, folder), "holder", ["opened_on"], max_edits=2
    )
    return matches_df.withColumnsRenamed(RECORD_IDS)


# DuckDB computes edit distance in bytes, so the characters of each pair are first mapped to single bytes.
FUZZY_LEFTOVER_MATCHES_SQL = f"""{sql.WITH_ACCOUNTS}, {_ONE_SIDED_IDS},
    pairs AS (
        SELECT {_ID_PAIR}, l.holder AS a, r.holder AS b,
            array_to_string(list_distinct(string_split(l.holder || r.holder, '')), '') AS characters,
            array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
        FROM lost l JOIN gained r USING (opened_on))
SELECT left_record_id, right_record_id,
    min(levenshtein(translate(a, characters, bytes), translate(b, characters, bytes)))::INTEGER AS distance
FROM pairs GROUP BY ALL HAVING distance <= 2"""


def hierarchy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find all accounts affected by a difference, either directly or through an ancestor."""
    return relations.find_affected_descendants(
        warehouse.accounts(spark, folder), "parent_id"
    )


HIERARCHY_IMPACT_SQL = f"""{sql.WITH_ACCOUNTS},
    links AS (SELECT DISTINCT parent_id, record_id FROM stacked WHERE record_id IS NOT NULL),
    paths (record_id, visited) AS (
        SELECT record_id, [record_id] FROM diff WHERE record_id IS NOT NULL
        UNION
        SELECT links.record_id, list_append(visited, links.record_id)
        FROM paths JOIN links ON parent_id = paths.record_id WHERE NOT list_contains(visited, links.record_id))
SELECT record_id, (len(visited) - 1)::INTEGER AS hops, visited[1] AS source_id
FROM paths QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY hops, source_id) = 1"""


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve accounts in both exports to owners by shared email or tax number, and compare their account counts."""
    groups_df = relations.group_by_shared_identifiers(
        warehouse.accounts(spark, folder), ["email", "tax_ref"]
    )
    return groups_df.withColumnsRenamed(
        {"left_ids": "left_accounts", "right_ids": "right_accounts"}
    )


IDENTITY_GROUPS_SQL = f"""
{sql.with_sides("accounts", ["record_id", "email", "tax_ref"], "WHERE record_id IS NOT NULL")},
    links AS (FROM (
        SELECT l.record_id AS a, r.record_id AS b FROM stacked l JOIN stacked r USING (email) WHERE email != ''
        UNION SELECT l.record_id, r.record_id FROM stacked l JOIN stacked r USING (tax_ref) WHERE tax_ref != '')),
    reached (record_id, origin) AS (
        SELECT record_id, record_id FROM stacked
        UNION SELECT b, origin FROM reached JOIN links ON a = record_id WHERE origin < b),
    members AS (SELECT record_id, min(origin) AS group_id FROM reached GROUP BY record_id)
SELECT DISTINCT record_id, group_id,
    count(DISTINCT if(side = 'left', record_id, NULL)) OVER (PARTITION BY group_id) AS left_accounts,
    count(DISTINCT if(side = 'right', record_id, NULL)) OVER (PARTITION BY group_id) AS right_accounts
FROM members JOIN stacked USING (record_id)"""
