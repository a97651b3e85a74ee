"""Reconciliation of amounts and accounts between the two ledger exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import totals
from twinsift.plans.signoff import sign_off
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse

_SIDES = ("left", "right")
_TOTALS = sql.expand_template(
    "coalesce(sum(amount) FILTER (side = '@'), 0) AS @_total", _SIDES
)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the exports' row counts, distinct account counts and total amounts by month and currency."""
    comparison = warehouse.postings_with_month(spark, folder)
    return totals.reconcile(
        comparison, ["posted_month", "currency"], "account_id", "amount"
    )


CONTROL_TOTALS_SQL = f"""{sql.WITH_POSTINGS}
SELECT strftime(posted_at, '%Y-%m') AS posted_month, currency,
    {sql.expand_template("count(*) FILTER (side = '@') AS @_count", _SIDES)},
    {sql.expand_template("count(DISTINCT account_id) FILTER (side = '@') AS @_accounts", _SIDES)},
    {_TOTALS},
    left_count = right_count AND left_accounts = right_accounts AND left_total = right_total AS balanced
FROM stacked GROUP BY posted_month, currency"""


def amount_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each currency's total variance, to the cent, into removed, added, changed and duplicate rows."""
    return totals.compute_variance_bridge(
        warehouse.postings(spark, folder), ["currency"], "amount"
    )


AMOUNT_BRIDGE_SQL = f"""{sql.WITH_POSTINGS},
    marked AS (
        SELECT *, if(side = 'left', -amount, amount) AS signed,
            row_number() OVER (PARTITION BY side, {", ".join(sql.POSTING_COLUMNS)}) = 1 AS is_first,
            count(DISTINCT side) OVER (PARTITION BY currency, record_id) = 2 AS on_both
        FROM stacked)
SELECT currency,
    coalesce(sum(amount) FILTER (side = 'left'), 0) AS left_total,
    coalesce(sum(amount) FILTER (is_first AND NOT on_both AND side = 'left'), 0) AS removed,
    coalesce(sum(amount) FILTER (is_first AND NOT on_both AND side = 'right'), 0) AS added,
    coalesce(sum(signed) FILTER (is_first AND on_both), 0) AS changed,
    coalesce(sum(signed) FILTER (NOT is_first), 0) AS repeats,
    coalesce(sum(amount) FILTER (side = 'right'), 0) AS right_total
FROM marked GROUP BY currency"""


def top_account_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 accounts per currency with the largest discrepancies in their totals, to prioritize review."""
    return totals.rank_account_discrepancies(
        warehouse.postings(spark, folder),
        ["currency"],
        "account_id",
        "amount",
        count=20,
    )


TOP_ACCOUNT_GAPS_SQL = f"""{sql.WITH_POSTINGS},
    gaps AS (
        SELECT currency, account_id, {_TOTALS}, right_total - left_total AS gap
        FROM stacked WHERE account_id IS NOT NULL GROUP BY currency, account_id)
SELECT currency, row_number() OVER (PARTITION BY currency ORDER BY abs(gap) DESC, account_id)::INTEGER AS gap_rank,
    account_id, left_total, right_total, gap
FROM gaps WHERE gap != 0 QUALIFY gap_rank <= 20"""


def running_total_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each timestamp at which an account's running balances in the two exports diverge or converge."""
    comparison = warehouse.postings(spark, folder).where("account_id IS NOT NULL")
    return totals.find_running_balance_breaks(
        comparison, ["account_id", "currency"], "posted_at", "amount"
    )


RUNNING_TOTAL_GAPS_SQL = f"""{sql.WITH_POSTINGS},
    steps AS (
        SELECT account_id, currency, posted_at, {_TOTALS} FROM stacked
        WHERE account_id IS NOT NULL AND posted_at IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
    balances AS (
        SELECT *, sum(left_total) OVER so_far AS left_running, sum(right_total) OVER so_far AS right_running
        FROM steps WINDOW so_far AS (PARTITION BY account_id, currency ORDER BY posted_at))
SELECT account_id, currency, posted_at,
    row_number() OVER (PARTITION BY account_id, currency ORDER BY posted_at) AS break_no,
    left_running, right_running, right_running - left_running AS gap
FROM balances WHERE left_total != right_total"""


def account_signoff(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each account migrated intact with all its postings and devices and is ready for cutover."""
    devices = warehouse.devices(
        spark, folder, "account_id", "site", "tags", "ports", "attrs", "firmware"
    )
    datasets = {
        "accounts": warehouse.accounts(spark, folder),
        "postings": warehouse.postings(spark, folder).keyed_by("account_id"),
        "devices": devices.keyed_by("account_id"),
    }
    return sign_off(datasets).withColumnRenamed("record_id", "account_id")


_DEVICE_COLUMNS = [
    "record_id",
    "account_id",
    "site",
    "tags",
    "ports",
    "list_sort(map_entries(attrs))",
    "firmware",
]
_OWNED_ROWS = " UNION ALL ".join(
    f"""({with_clause} SELECT '{dataset}' AS dataset, {account_key} AS account_id, side, false AS is_open FROM stacked
    UNION ALL SELECT '{dataset}', {account_key}, NULL, true FROM (FROM left_only UNION ALL FROM right_only))"""
    for dataset, account_key, with_clause in [
        ("accounts", "record_id", sql.WITH_ACCOUNTS),
        ("postings", "account_id", sql.WITH_POSTINGS),
        ("devices", "account_id", sql.with_sides("devices", _DEVICE_COLUMNS)),
    ]
)
ACCOUNT_SIGNOFF_SQL = f"""
SELECT account_id,
    CASE string_agg(DISTINCT side ORDER BY side) FILTER (dataset = 'accounts' AND account_id IS NOT NULL)
        WHEN 'left,right' THEN if(bool_or(is_open), 'differs', 'intact')
        WHEN 'left' THEN 'lost' WHEN 'right' THEN 'new' ELSE 'unknown' END AS verdict,
    {sql.expand_template("count(*) FILTER (is_open AND dataset = '@') AS open_@", ["accounts", "postings", "devices"])}
FROM ({_OWNED_ROWS}) GROUP BY account_id"""
