"""Tests for comparison-based owner sign-off and the quality gate for releasing partitions."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, create_comparison, create_df
from twinsift import IncomparableTypes, StoredTable
from twinsift.plans.release import release_passing_partitions
from twinsift.plans.signoff import sign_off

PARTITIONED_SCHEMA = "v int, part string"


def test_owner_is_intact_only_if_all_child_records_match(spark):
    unchanged = [(1, "a"), (2, "b"), (3, "c"), (None, "n")]
    owners = create_comparison(
        spark,
        "id int, name string",
        [*unchanged, (4, "d"), (5, "e")],
        [*unchanged, *unchanged, (4, "x"), (6, "f")],
    )
    children = create_comparison(
        spark,
        "owner long, thing int",
        [(1, 10), (2, 20), (9, 90)],
        [(1, 10), (3, 20), (9, 90)],
    )
    assert_rows(
        sign_off({"owners": owners, "things": children}).select(
            "id", "verdict", "open_owners", "open_things"
        ),
        [
            (1, "intact", 0, 0),
            (2, "differs", 0, 1),
            (3, "differs", 0, 1),
            (4, "differs", 2, 0),
            (5, "lost", 1, 0),
            (6, "new", 1, 0),
            (9, "unknown", 0, 0),
            (None, "unknown", 0, 0),
        ],
    )


def test_release_overwrites_passing_partitions_and_quarantines_failing_ones(
    spark, tmp_path
):
    def make_rows(partition: str | None, first: int, last: int) -> list[tuple]:
        return [(value, partition) for value in range(first, last + 1)]

    failing_old = make_rows("over", 1, 99) + make_rows("lost", 1, 1)
    failing_new = make_rows("over", 2, 99) * 2
    passing_old = make_rows(None, 1, 100) * 2
    passing_new = make_rows(None, 2, 500) + make_rows("added", 1, 1) * 2
    target, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("served", "quarantine")
    )
    target.replace(
        create_df(spark, PARTITIONED_SCHEMA, failing_old + passing_old),
        partition_by="part",
    )
    original_files = list(tmp_path.glob("served/part=over/*"))
    candidate_df = create_df(spark, PARTITIONED_SCHEMA, failing_new + passing_new)

    decisions = [("over", "held", 99, 1), ("lost", "held", 1, 1)]
    decisions += [(None, "released", 100, 1), ("added", "released", 0, 0)]
    assert_rows(release_passing_partitions(target, candidate_df, quarantine), decisions)
    for _ in range(2):
        assert_rows(spark.read.parquet(target.path), failing_old + passing_new)
        assert_rows(spark.read.parquet(quarantine.path), failing_new)
        assert list(tmp_path.glob("served/part=over/*")) == original_files
        release_passing_partitions(target, candidate_df, quarantine)
    with pytest.raises(IncomparableTypes):
        release_passing_partitions(
            target, candidate_df.selectExpr("bigint(v) AS v", "part"), quarantine
        )
