"""Tests for snapshot series and their persisted history."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_rows, create_df
from twinsift import StoredTable
from twinsift.analysis.snapshots import SnapshotSeries
from twinsift.plans.history import History

MON, TUE, FRI, SAT, SUN = (date(2024, 1, day) for day in (1, 2, 5, 6, 7))
SNAPSHOTS = {
    MON: [(1, "a"), (2, "a"), (None, None)],
    TUE: [(1, "b"), (1, "c"), (2, "a"), (2, "a"), (None, None)],
    FRI: [(1, "a"), (3, "a"), (None, None)],
    SAT: [(1, "b"), (2, "a"), (None, None)],
    SUN: [(1, "b"), (2, "a"), (None, None)],
}
PERIODS = [
    (None, None, MON, None),
    (1, "a", MON, TUE),
    (1, "b", TUE, FRI),
    (1, "c", TUE, FRI),
    (1, "a", FRI, SAT),
    (1, "b", SAT, None),
    (2, "a", MON, FRI),
    (2, "a", SAT, None),
    (3, "a", FRI, SAT),
]


@pytest.fixture
def series(spark):
    rows = [(day, *row) for day, snapshot in SNAPSHOTS.items() for row in snapshot]
    return SnapshotSeries(
        create_df(spark, "day date, k int, v string", rows), ["k"], "day"
    )


def test_churn_compares_consecutive_snapshots_across_date_gaps(series):
    expected = [
        (TUE, MON, 5, 0, 0, 2, 2),
        (FRI, TUE, 3, 1, 1, 2, 1),
        (SAT, FRI, 3, 1, 1, 1, 1),
        (SUN, SAT, 3, 0, 0, 0, 3),
    ]
    assert_rows(series.churn(), expected)


def test_aging_counts_mismatch_periods_against_first_snapshot(series):
    assert_rows(
        series.aging(),
        [(1, TUE, 3, 2, SAT), (2, FRI, 1, 1, None), (3, FRI, 1, 1, None)],
    )


def test_reinserted_row_starts_new_validity_period(series):
    assert_rows(series.validity_periods(), PERIODS)


@pytest.mark.parametrize("first_merged", [MON, SAT])
def test_incremental_merge_matches_full_backfill(spark, tmp_path, series, first_merged):
    History(spark, str(tmp_path)).backfill(series.before(first_merged))
    history = History(spark, str(tmp_path))
    for day in [*(day for day in SNAPSHOTS if day >= first_merged), SUN]:
        history.merge(series.snapshot(day), day)
    assert_rows(history.read(), PERIODS)
    with pytest.raises(ValueError, match="already at"):
        history.merge(series.snapshot(FRI), FRI)
    with pytest.raises(ValueError, match="started already"):
        history.backfill(series)


def test_interrupted_merge_is_not_visible_and_can_be_retried(
    spark, tmp_path, series, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is gone")

    history = History(spark, str(tmp_path))
    history.backfill(series.before(SAT))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace", raise_storage_error)
        history.merge(series.snapshot(SAT), SAT)
    assert_rows(history.read(), series.before(SAT).validity_periods())
    with pytest.raises(ValueError, match="interrupted"):
        history.merge(series.snapshot(SUN), SUN)
    history.merge(series.snapshot(SAT), SAT)
    assert_rows(history.read(), PERIODS)
