"""Checks on the daily account balance snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis.snapshots import SnapshotSeries
from twinsift.plans.history import History
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse
from twinsift.sources.scratch import scratch_folder

_VERSION = "record_id, balance, standing, tariff"
_WITH_SNAPSHOTS = f"""WITH
    calendar AS (
        SELECT snapshot_date, count(*) AS row_count, row_number() OVER (ORDER BY snapshot_date) AS number
        FROM balances_daily GROUP BY snapshot_date),
    versions AS (SELECT DISTINCT number, {_VERSION} FROM balances_daily JOIN calendar USING (snapshot_date))"""


def _load_balances(spark: SparkSession, folder: str) -> SnapshotSeries:
    return SnapshotSeries(
        warehouse.table(spark, folder, "balances_daily"), ["record_id"], "snapshot_date"
    )


def snapshot_series_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the differences between consecutive snapshots to detect churn and incomplete loads."""
    return _load_balances(spark, folder).churn()


SNAPSHOT_SERIES_COUNTS_SQL = f"""{_WITH_SNAPSHOTS},
    previous AS (SELECT number + 1 AS number, {_VERSION} FROM versions),
    left_only AS (SELECT *, true AS here FROM (FROM previous EXCEPT FROM versions)),
    right_only AS (SELECT *, true AS here FROM (FROM versions EXCEPT FROM previous)),
    outcomes AS (
        SELECT number, diff_type FROM ({sql.row_diff(["number", "record_id"], ["balance", "standing", "tariff"])})
        UNION ALL SELECT number, 'same' FROM (FROM previous INTERSECT FROM versions))
SELECT today.snapshot_date, before.snapshot_date AS previous_date, today.row_count,
    count(*) FILTER (diff_type = 'I') AS inserted, count(*) FILTER (diff_type = 'D') AS deleted,
    count(*) FILTER (diff_type = 'C') AS changed, count(*) FILTER (diff_type = 'same') AS unchanged
FROM calendar today JOIN outcomes USING (number) JOIN calendar before ON before.number = today.number - 1
GROUP BY ALL"""


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history table by backfilling earlier snapshots, then merging the latest one."""
    series = _load_balances(spark, folder)
    history = History(spark, scratch_folder(spark, "history"))
    if series.dates:
        latest_date = series.dates[-1]
        history.backfill(series.before(latest_date))
        history.merge(series.snapshot(latest_date), latest_date)
    else:
        history.backfill(series)
    return history.read()


SNAPSHOT_HISTORY_SQL = f"""{_WITH_SNAPSHOTS},
    runs AS (
        SELECT {_VERSION}, min(number) AS first_number, max(number) AS last_number
        FROM (SELECT *, number - row_number() OVER (PARTITION BY {_VERSION} ORDER BY number) AS run FROM versions)
        GROUP BY {_VERSION}, run)
SELECT {_VERSION}, opening.snapshot_date AS valid_from, closing.snapshot_date AS valid_to
FROM runs JOIN calendar opening ON opening.number = first_number
    LEFT JOIN calendar closing ON closing.number = last_number + 1"""


def difference_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Report how long each account has differed from the first snapshot and how often the difference recurs."""
    return _load_balances(spark, folder).aging()


DIFFERENCE_AGING_SQL = f"""{_WITH_SNAPSHOTS},
    baseline AS (SELECT calendar.number, {_VERSION} FROM calendar JOIN versions ON versions.number = 1),
    differing AS (
        SELECT DISTINCT number, record_id
        FROM ((FROM baseline EXCEPT FROM versions) UNION ALL (FROM versions EXCEPT FROM baseline))),
    episodes AS (
        SELECT record_id, min(snapshot_date) AS started, count(*) AS snapshots, max(number) AS last_number
        FROM (SELECT *, number - row_number() OVER (PARTITION BY record_id ORDER BY number) AS run
            FROM differing JOIN calendar USING (number))
        GROUP BY record_id, run)
SELECT record_id, min(started) AS first_differed, sum(snapshots)::BIGINT AS differing_snapshots, count(*) AS episodes,
    max(started) FILTER (last_number = (SELECT max(number) FROM calendar)) AS open_since
FROM episodes GROUP BY record_id"""
