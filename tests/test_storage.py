"""Tests for temporary storage, stored tables, samples, and the jobs that maintain tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import INF, NAN, assert_rows, create_comparison, create_df
from twinsift import Rules, SchemaMismatch, StoredTable
from twinsift.operators.change_log import ChangeLog
from twinsift.plans import sync
from twinsift.plans.trends import store_findings, trends_since
from twinsift.sinks.publication import publish_diff
from twinsift.sinks.samples import read_sample, write_sample
from twinsift.sources import stored_table
from twinsift.sources.files import Files
from twinsift.sources.scratch import get_checkpoint_folder, temporary_tables, written

KEY_VALUE_SCHEMA = "k int, v string"


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir_on_cluster():
    session = mock_cluster_session("hdfs:///shared")
    assert get_checkpoint_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session(None))


def test_temporary_tables_are_deleted_on_exit_unless_kept(spark):
    with temporary_tables() as keep_outer:
        with temporary_tables() as keep_inner:
            temp_df = written(spark.range(3))
            intermediate_df = keep_inner(temp_df.where("id > 0"))
        result = keep_outer(intermediate_df.where("id > 1"))
    assert not any(
        map(Files(spark).exists, temp_df.inputFiles() + intermediate_df.inputFiles())
    )
    assert_rows(result, [(2,)])


def create_failing_df(spark):
    return spark.range(9).where("assert_true(id < 8, 'lost executor') IS NULL")


def test_table_contains_last_overwrite_and_subsequent_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name]"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(2, 3))
    assert_rows(table.read(), [(10,), (2,)])
    assert sorted(pq.read_table(tmp_path / "odd [name]")["id"].to_pylist()) == [2, 10]


def test_versioned_writes_are_idempotent_and_failed_writes_are_not_committed(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.append(spark.range(1), version=1)
    table.append(spark.range(1), version=1)
    with pytest.raises(Exception, match="lost executor"):
        table.replace(create_failing_df(spark), version=2)
    assert table.version() == 1
    table.append(spark.range(5, 6), version=2)
    assert_rows(table.read(), [(0,), (5,)])


def test_replaces_only_specified_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.replace(
        create_df(
            spark, KEY_VALUE_SCHEMA, enumerate(["0042", "a/b: 1%[*]", None, "stays"])
        ),
        partition_by="v",
    )
    table.replace_partitions(
        create_df(spark, KEY_VALUE_SCHEMA, [(7, "a/b: 1%[*]"), (8, "new")]),
        ["a/b: 1%[*]", None, "new"],
    )
    assert_rows(
        table.read(), [(0, "0042"), (7, "a/b: 1%[*]"), (3, "stays"), (8, "new")]
    )
    assert_rows(table.read(["0042", None, "absent"]), [(0, "0042")])
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(
            create_df(spark, KEY_VALUE_SCHEMA, [(9, "stays")]), ["new"]
        )


@pytest.mark.parametrize("renames_made", range(1, 5))
def test_next_run_completes_interrupted_partition_swap(
    spark, tmp_path, monkeypatch, renames_made
):
    table = StoredTable(spark, str(tmp_path / "t"))
    original_move = Files.move
    allowed_moves = iter(range(renames_made))
    table.replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (3, "c")]),
        partition_by="v",
    )

    def move_or_fail(*args) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("simulated crash")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Files, "move", move_or_fail)
        table.replace_partitions(
            create_df(spark, KEY_VALUE_SCHEMA, [(4, "a"), (5, "b")]), ["a", "b"]
        )
    assert StoredTable(spark, table.path).version() == 1
    assert_rows(spark.read.parquet(table.path), [(4, "a"), (5, "b"), (3, "c")])


def test_append_compacts_only_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_SMALL_FILES", 3)
    monkeypatch.setattr(stored_table, "SMALL_FILE_BYTES", 2_000)
    table = StoredTable(spark, str(tmp_path / "t"))
    table.append(spark.range(-5_000, 0, numPartitions=1))
    [large_file] = (tmp_path / "t").glob("*.parquet")
    for i in range(7):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert large_file.exists() and len(list((tmp_path / "t").glob("*.parquet"))) <= 4
    assert_rows(table.read(), spark.range(-5_000, 7))


def test_cleanup_deletes_only_files_written_by_table_instance(spark, tmp_path):
    StoredTable(spark, str(tmp_path / "t")).replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(0, "a")]), partition_by="v"
    )
    (tmp_path / "t" / "_notes.txt").write_text("mine")
    table = StoredTable(spark, str(tmp_path / "t"))
    for key in range(1, 5):
        table.replace_partitions(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, "a")]), ["a"]
        )
    assert sorted(
        pq.read_table(file)["k"][0].as_py() for file in tmp_path.rglob("*.parquet")
    ) == [0, 3, 4]
    for _ in range(3):
        table.replace(table.read())
    assert [file.read_text() for file in tmp_path.rglob("_notes.txt")] == ["mine"]


def test_sample_round_trip_preserves_values(spark, tmp_path):
    schema = (
        "t timestamp_ntz, x double, d decimal(18,2), s string, b binary, l array<int>"
    )
    rows = [
        (
            datetime(2024, 3, 31, 2, 30, 0, 123456),
            NAN,
            Decimal("9999999999999999.99"),
            'a\n"b"\r\t🧾',
            b"\0",
            [None],
        ),
        (datetime(1969, 12, 31), -INF, Decimal("-0.01"), "", b"", []),
        (None, 0.1 + 0.2, None, None, None, None),
    ]
    sample_df = create_df(spark, schema, rows)
    folder = write_sample(sample_df, str(tmp_path), "ledger")
    assert folder == str(tmp_path / "ledger")
    assert_rows(read_sample(spark, folder, sample_df.schema), rows)
    with pytest.raises(FileExistsError):
        write_sample(sample_df, str(tmp_path), "ledger")


def test_empty_sample_writes_nothing(spark, tmp_path):
    assert (
        write_sample(create_df(spark, KEY_VALUE_SCHEMA, []), str(tmp_path), "ledger")
        is None
    )
    assert not list(tmp_path.iterdir())


def test_publish_diff_overwrites_previous_output_as_plain_parquet(spark, tmp_path):
    path = str(tmp_path / "diff")

    def publish_and_read(left, right, rules=Rules(["k"])):
        publish_diff(
            create_df(spark, KEY_VALUE_SCHEMA, left),
            create_df(spark, KEY_VALUE_SCHEMA, right),
            rules,
            StoredTable(spark, path),
        )
        return spark.read.parquet(path).select(StoredTable(spark, path).read().columns)

    left = [(1, "a"), (2, "b")]
    right = [(1, "x"), (3, "c")]
    assert publish_and_read(left, left).isEmpty()
    assert_rows(publish_and_read(left, right), brute_force.diff(left, right, ["v"]))
    assert sorted(partition.name for partition in tmp_path.glob("diff/*=*")) == [
        f"diff_type={diff_type}" for diff_type in "CDI"
    ]
    assert_rows(publish_and_read(left, left[:1]), [("D", "", 2, "b", None)])
    with pytest.raises(SchemaMismatch):
        publish_and_read(left, right, Rules(["absent"]))
    with pytest.raises(Exception, match="lost executor"):
        publish_diff(
            create_failing_df(spark), spark.range(1), Rules(), StoredTable(spark, path)
        )
    assert_rows(
        spark.read.parquet(path, recursiveFileLookup=True), [("", 2, "b", None)]
    )


def test_sync_changes_only_differing_keys(spark, tmp_path, either_plan):
    target, changes = (
        StoredTable(spark, str(tmp_path / name)) for name in ("target", "changes")
    )
    sync.initialize_target(
        target,
        create_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d"), (None, "e")],
        ),
    )
    source_df = create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "a"), (None, "c"), (None, "c"), (None, None), (4, "f")],
    )
    sync.synchronize(target, source_df, ["k"], changes)
    upserted_rows = [
        (None, "c", "updated"),
        (None, None, "updated"),
        (4, "f", "inserted"),
    ]
    assert_rows(changes.read(), [*upserted_rows, (2, "b", "deleted")])
    assert_rows(target.read(), [*upserted_rows, (1, "a", "kept")])
    sync.merge_changes(target, changes.read(), ["k"])
    assert_rows(target.read(), [*upserted_rows, (1, "a", "kept")])


def test_sync_raises_when_differences_remain(spark, tmp_path, monkeypatch):
    target, changes = (
        StoredTable(spark, str(tmp_path / name)) for name in ("target", "changes")
    )
    sync.initialize_target(target, create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    monkeypatch.setattr(sync, "merge_changes", lambda *_: None)
    with pytest.raises(sync.SyncError):
        sync.synchronize(
            target, create_df(spark, KEY_VALUE_SCHEMA, [(1, "b")]), ["k"], changes
        )


def test_trends_after_applying_change_log(spark, tmp_path):
    left = [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    right = [(1, "x"), (2, "x"), (3, "c")]
    findings = StoredTable(spark, str(tmp_path / "findings"))
    store_findings(create_comparison(spark, KEY_VALUE_SCHEMA, left, right), findings)
    valid_changes = [
        (1, "a", 9, "upsert"),
        (1, None, 2, "delete"),
        (2, None, 3, "delete"),
        (3, "y", 4, "upsert"),
    ]
    invalid_changes = [
        (1, "z", 10, "UPSERT"),
        (1, "z", 11, None),
        (None, "d", 12, "upsert"),
    ]
    changes_df = create_df(
        spark,
        f"{KEY_VALUE_SCHEMA}, change_no long, op string",
        valid_changes + invalid_changes,
    )
    repaired_rows = (
        ChangeLog(["k"], ["v"])
        .applied(create_df(spark, KEY_VALUE_SCHEMA, right), changes_df)
        .collect()
    )
    expected = [
        (1, "C", None, "resolved"),
        (2, "C", "D", "persisting"),
        (3, None, "C", "new"),
        (None, "D", "D", "persisting"),
    ]
    assert_rows(
        trends_since(
            create_comparison(spark, KEY_VALUE_SCHEMA, left, repaired_rows), findings
        ),
        expected,
    )
