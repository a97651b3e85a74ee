"""Checks that persist their output: samples, published diffs, fingerprints, findings, synced copies and releases.

Each check writes to scratch space on shared storage and returns the data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.analysis.fingerprints import compare_fingerprints, fingerprints
from twinsift.functions.names import exprs
from twinsift.operators.comparison import Comparison
from twinsift.operators.first_differences import first_differences
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.patch import revert_diff
from twinsift.operators.rules import Rules
from twinsift.plans.release import release_passing_partitions
from twinsift.plans.sync import initialize_target, synchronize
from twinsift.plans.trends import store_findings, trends_since
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse
from twinsift.queries.warehouse import (
    BY_RECORD_ID,
    POSTING_FEED,
    POSTING_VALUES,
    read_business_table,
    scratch_table,
)
from twinsift.sinks.publication import publish_diff
from twinsift.sinks.samples import read_sample, write_sample
from twinsift.sources.scratch import scratch_folder


def discrepancy_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first 100 posting differences as JSON Lines. The sample is deterministic across reruns."""
    sample_df = first_differences(warehouse.postings(spark, folder))
    sample_folder = write_sample(
        sample_df, scratch_folder(spark, "discrepancies"), "postings"
    )
    return (
        read_sample(spark, sample_folder, sample_df.schema)
        if sample_folder
        else sample_df.limit(0)
    )


DISCREPANCY_SAMPLE_SQL = f"""{sql.WITH_POSTINGS} FROM diff
ORDER BY diff_type, record_id NULLS FIRST, {sql.expand_template("left_@ NULLS FIRST, right_@ NULLS FIRST", POSTING_VALUES)}
LIMIT 100"""


def publish_full_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full postings diff as a table for downstream jobs."""
    diff_table = scratch_table(spark, "publication")
    publish_diff(
        *warehouse.read_sides(spark, folder, "postings"), BY_RECORD_ID, diff_table
    )
    return diff_table.read()


PUBLISH_FULL_DIFF_SQL = f"{sql.WITH_POSTINGS} FROM diff"


def restore_from_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the old postings from the new ones and a stored diff, so the old export need not be retained.

    The diff is computed without a join key, so each differing row appears once instead of once per join match.
    """
    old_df, new_df = warehouse.read_sides(spark, folder, "postings")
    keyless_rules = Rules(exclude_patterns=warehouse.ETL_COLUMN_PATTERNS)
    patch_table = scratch_table(spark, "patch")
    publish_diff(old_df, new_df, keyless_rules, patch_table)
    return revert_diff(new_df, patch_table.read(), keyless_rules)


RESTORE_FROM_DIFF_SQL = f"{sql.WITH_POSTINGS} SELECT DISTINCT * FROM lefts"


def partition_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily fingerprints of each ledger export and compare them to find the days that need a diff."""

    def store_daily_fingerprints(name: str) -> DataFrame:
        df = read_business_table(spark, folder, name).withColumn(
            "posted_day", F.col("posted_at").cast("date")
        )
        fingerprint_table = scratch_table(spark, "fingerprints")
        fingerprint_table.replace(fingerprints(df, ["posted_day"]))
        return fingerprint_table.read()

    return compare_fingerprints(
        *map(store_daily_fingerprints, ["postings_left", "postings_right"]),
        ["posted_day"],
    )


def sync_by_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Sync a stored copy of the old postings with the new ones by merging only the differences."""
    target_table = scratch_table(spark, "copy")
    initialize_target(target_table, read_business_table(spark, folder, "postings_left"))
    source_df = read_business_table(spark, folder, "postings_right")
    synchronize(
        target_table, source_df, ["record_id"], changes=scratch_table(spark, "changes")
    )
    return target_table.read()


SYNC_BY_DIFF_SQL = f"""{sql.WITH_POSTINGS}
SELECT DISTINCT r.*, CASE state WHEN 'I' THEN 'inserted' WHEN 'C' THEN 'updated' ELSE 'kept' END AS sync_action
FROM rights r JOIN ({sql.key_states(["record_id"])}) l ON {sql.same(["record_id"])}"""


def diff_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Recompare the postings after applying the change log and classify differences as resolved, persisting or new."""
    left_df, right_df = warehouse.read_sides(spark, folder, "postings")
    findings_table = scratch_table(spark, "findings")
    store_findings(Comparison.of(left_df, right_df, BY_RECORD_ID), findings_table)
    repaired_df = POSTING_FEED.applied(
        right_df, warehouse.table(spark, folder, "posting_feed")
    )
    return trends_since(
        Comparison.of(left_df, repaired_df, BY_RECORD_ID), findings_table
    )


DIFF_BETWEEN_RUNS_SQL = f"""{sql.WITH_POSTINGS}, repaired AS {sql.apply_latest_changes("rights")}
SELECT coalesce(l.record_id, r.record_id) AS record_id, l.state AS first_state, r.state AS second_state,
    CASE WHEN r.state IS NULL THEN 'resolved' WHEN l.state IS NULL THEN 'new' ELSE 'persisting' END AS trend
FROM ({sql.key_states(["record_id"])}) l
    FULL JOIN ({sql.key_states(["record_id"], "repaired")}) r ON {sql.same(["record_id"])}
WHERE coalesce(l.state, r.state) IS NOT NULL"""


def gated_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release the new postings for months where at least 99% of the old rows match, and quarantine the rest."""
    month = F.coalesce(warehouse.posted_month(), F.lit("undated"))
    old_df, new_df = (
        read_business_table(spark, folder, f"postings_{side}")
        for side in ("left", "right")
    )
    serving_table = scratch_table(spark, "served")
    quarantine_table = scratch_table(spark, "quarantine")
    serving_table.replace(
        old_df.withColumn("posted_month", month), partition_by="posted_month"
    )
    report_df = release_passing_partitions(
        serving_table, new_df.withColumn("posted_month", month), quarantine_table
    )
    for name, table in (("served", serving_table), ("quarantined", quarantine_table)):
        agg_exprs = exprs(
            f"count(*) AS {name}_rows",
            f"sum(CAST(amount AS decimal(38,2))) AS {name}_total",
        )
        report_df = null_safe_lookup(
            report_df,
            table.read().groupBy("posted_month").agg(*agg_exprs),
            ["posted_month"],
        )
    metric_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("served_rows", "quarantined_rows", "served_total")
    )
    return report_df.selectExpr(
        "posted_month", "decision", "left_rows", "unconfirmed", *metric_exprs
    )


_WITH_MONTH = [
    "coalesce(strftime(posted_at, '%Y-%m'), 'undated') AS posted_month",
    *sql.POSTING_COLUMNS,
]
GATED_RELEASE_SQL = f"""{sql.with_sides("postings", _WITH_MONTH)},
    judged AS (
        SELECT posted_month,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM lefts) l WHERE l.posted_month = m.posted_month) AS left_rows,
            (SELECT count(*) FROM left_only l WHERE l.posted_month = m.posted_month) AS unconfirmed
        FROM (SELECT DISTINCT posted_month FROM stacked) m),
    decided AS (SELECT *, if(100 * unconfirmed <= left_rows, 'right', 'left') AS serves FROM judged)
SELECT posted_month, if(serves = 'right', 'released', 'held') AS decision, left_rows, unconfirmed,
    count(*) FILTER (side = serves) AS served_rows, count(*) FILTER (side > serves) AS quarantined_rows,
    coalesce(sum(amount) FILTER (side = serves), 0) AS served_total
FROM decided JOIN stacked USING (posted_month) GROUP BY ALL"""
