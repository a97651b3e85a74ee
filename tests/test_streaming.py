"""Tests for streaming jobs: incremental results, restarts, and micro-batch replay."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import NAN, assert_rows, create_df
from twinsift import IncomparableTypes, Rules, SchemaMismatch
from twinsift.operators.change_log import ChangeLog
from twinsift.sources import stored_table
from twinsift.streaming.baseline import BaselineValidator, MismatchMonitor
from twinsift.streaming.buckets import HashBucketing, RangeBucketing
from twinsift.streaming.change_diffs import ChangeDiffTracker
from twinsift.streaming.job import (
    Batch,
    BucketedTable,
    StreamingJob,
    read_parquet_stream,
)
from twinsift.streaming.replica import SnapshotReplicator
from twinsift.streaming.two_sided import StreamingDiff

ROWS = "k int, v double"
CHANGES_SCHEMA = f"change_no long, op string, {ROWS}"
CHANGE_LOG = ChangeLog(["k"], ["v"])
PARAMETRIZE_BUCKETING = pytest.mark.parametrize(
    "buckets", [HashBucketing(), RangeBucketing(2)], ids=["hashes", "ranges"]
)


class FileStreamSource:
    """A landing directory for test data and a stream that reads one file per micro-batch from it."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.stream = read_parquet_stream(spark, str(folder), schema, files_per_batch=1)

    def land(self, *rows: tuple) -> None:
        file = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(create_df(self.spark, self.schema, rows).toArrow(), file)


def stored(spark, tmp_path: Path, table_name: str):
    """Read one of the job's tables as plain Parquet, as an external reader would."""
    return spark.read.parquet(str(tmp_path / "job" / table_name))


def crash_after_next_batch(job: StreamingJob, *streams) -> None:
    """Fail the job after it writes a batch but before Spark commits it, forcing a replay on restart."""
    original_apply = job._apply

    def apply_and_fail(batch) -> None:
        original_apply(batch)
        raise OSError("simulated crash")

    job._apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(*streams)


@pytest.mark.parametrize(("small_batches", "max_small_files"), [(True, 32), (False, 1)])
def test_rows_not_matching_baseline_are_recorded_once(
    spark, tmp_path, monkeypatch, small_batches, max_small_files
):
    monkeypatch.setattr(Batch, "is_small", small_batches)
    monkeypatch.setattr(stored_table, "MAX_SMALL_FILES", max_small_files)

    def create_job() -> BaselineValidator:
        baseline_df = create_df(
            spark, ROWS, [(1, NAN), (1, 0.0), (None, 1.0), (9, 1.0)]
        )
        return BaselineValidator(
            spark, str(tmp_path / "job"), baseline_df, Rules(["k"], exclude=["load"])
        )

    source = FileStreamSource(spark, tmp_path / "in", f"{ROWS}, load int")
    source.land((1, NAN, 1), (1, 2.0, 1), (1, 2.0, 2), (2, None, 1))
    crash_after_next_batch(create_job(), source.stream)
    source.land((1, -0.0, 3), (1, 2.0, 3), (None, None, 3), (2, 5.0, 3))
    create_job().catch_up(source.stream)
    expected = [
        ("mismatch", 1, 2.0),
        ("unknown_key", 2, None),
        ("mismatch", None, None),
        ("unknown_key", 2, 5.0),
    ]
    assert_rows(create_job().result(), expected)


@pytest.mark.parametrize(
    ("schema", "error"),
    [("k int", SchemaMismatch), ("k long, v double", IncomparableTypes)],
)
def test_stream_schema_must_match_baseline(spark, tmp_path, schema, error):
    job = BaselineValidator(
        spark, str(tmp_path / "job"), create_df(spark, ROWS, []), Rules(["k"])
    )
    with pytest.raises(error):
        job.start(FileStreamSource(spark, tmp_path / "in", schema).stream)


@PARAMETRIZE_BUCKETING
def test_differences_are_retracted_when_matching_rows_arrive(spark, tmp_path, buckets):
    def create_job() -> StreamingDiff:
        return StreamingDiff(spark, str(tmp_path / "job"), Rules(["k"]), buckets)

    left = FileStreamSource(spark, tmp_path / "left", ROWS)
    right = FileStreamSource(spark, tmp_path / "right", ROWS)
    left.land((1, NAN), (2, 1.0), (2, 1.0), (None, None))
    right.land((2, 2.0))
    create_job().catch_up(left.stream, right.stream)
    assert_rows(
        create_job().result(), [(1, "D", 1, 0), (2, "C", 1, 1), (None, "D", 1, 0)]
    )

    right.land((1, NAN), (2, 1.0), (2, 3.0))
    crash_after_next_batch(create_job(), left.stream, right.stream)
    left.land((1, NAN))
    create_job().catch_up(left.stream, right.stream)
    assert_rows(create_job().result(), [(2, "I", 0, 2), (None, "D", 1, 0)])
    assert_rows(stored(spark, tmp_path, "open_rows").select("k"), [(2,), (2,), (None,)])


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", ROWS)
    source.land((1, 1.0))
    original_conf = spark.conf.getAll
    StreamingDiff(spark, str(tmp_path / "job"), Rules(["k"])).catch_up(
        source.stream, source.stream
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job" / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


@PARAMETRIZE_BUCKETING
def test_replica_applies_highest_change_number_per_key(spark, tmp_path, buckets):
    def create_job() -> SnapshotReplicator:
        snapshot_df = create_df(
            spark, ROWS, [(1, 1.0), (1, 1.5), (2, 2.0), (3, 3.0), (3, 3.0), (None, 0.0)]
        )
        return SnapshotReplicator(
            spark, str(tmp_path / "job"), snapshot_df, CHANGE_LOG, buckets
        )

    source = FileStreamSource(spark, tmp_path / "in", CHANGES_SCHEMA)
    invalid_changes = [
        (20, "UPSERT", 3, 9.0),
        (21, None, 3, 9.0),
        (22, "delete", None, None),
    ]
    source.land(
        (5, "upsert", 1, 7.0),
        (6, "delete", 2, None),
        (7, "delete", 4, None),
        *invalid_changes,
    )
    crash_after_next_batch(create_job(), source.stream)
    source.land(
        (5, "upsert", 1, 7.0),
        (1, "upsert", 1, 8.0),
        (2, "upsert", 2, 8.0),
        (8, "upsert", 4, 4.0),
    )
    create_job().catch_up(source.stream)
    assert_rows(
        create_job().result(),
        [(1, 7.0, 5), (3, 3.0, None), (4, 4.0, 8), (None, 0.0, None)],
    )
    assert_rows(
        stored(spark, tmp_path, "target").drop(buckets.column), create_job().result()
    )
    assert_rows(create_job().quarantined(), invalid_changes)


def test_crash_before_target_merge_loses_no_changes(spark, tmp_path):
    def create_job() -> SnapshotReplicator:
        return SnapshotReplicator(
            spark,
            str(tmp_path / "job"),
            create_df(spark, ROWS, [(1, 1.0), (2, 2.0)]),
            CHANGE_LOG,
        )

    source = FileStreamSource(spark, tmp_path / "in", CHANGES_SCHEMA)
    source.land((5, "upsert", 1, 7.0), (6, "delete", 2, None))
    failing_job = create_job()
    failing_job._target = Mock(
        wraps=failing_job._target, rewrite=Mock(side_effect=OSError("simulated crash"))
    )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        failing_job.catch_up(source.stream)
    create_job().catch_up(source.stream)
    assert_rows(create_job().result(), [(1, 7.0, 5)])


@pytest.mark.parametrize(
    "kind", ["check", "monitor", "live diff", "replica", "change diffs"]
)
def test_small_batch_does_not_read_or_rewrite_unaffected_buckets(spark, tmp_path, kind):
    folder = str(tmp_path / "job")
    buckets = RangeBucketing(10)
    event_time = datetime(2025, 1, 1)
    snapshot_df = create_df(spark, ROWS, [(key, 0.0) for key in range(30)])
    rules = Rules(["k"], exclude=["change_no", "op", "at"])
    create_job = {
        "check": lambda: BaselineValidator(spark, folder, snapshot_df, rules, buckets),
        "monitor": lambda: MismatchMonitor(
            spark, folder, snapshot_df, CHANGE_LOG, "at", buckets=buckets
        ),
        "live diff": lambda: StreamingDiff(spark, folder, rules, buckets),
        "replica": lambda: SnapshotReplicator(
            spark, folder, snapshot_df, CHANGE_LOG, buckets
        ),
        "change diffs": lambda: ChangeDiffTracker(spark, folder, CHANGE_LOG, buckets),
    }[kind]
    source, idle_source = (
        FileStreamSource(spark, tmp_path / name, f"{CHANGES_SCHEMA}, at timestamp_ntz")
        for name in ("in", "idle")
    )
    streams = (
        [source.stream, idle_source.stream] if kind == "live diff" else [source.stream]
    )
    source.land(*((key, "upsert", key, 1.0, event_time) for key in range(30)))
    create_job().catch_up(*streams)

    # Corrupt the other buckets' files so that reading any of them would fail the batch.
    other_bucket_files = list(
        tmp_path.glob(f"job/[!_]*/{buckets.column}=[02]/*.parquet")
    )
    for file in other_bucket_files:
        file.write_text("made-up junk")
    source.land((99, "upsert", 15, 2.0, event_time))
    create_job().catch_up(*streams)
    assert other_bucket_files and all(
        file.read_text() == "made-up junk" for file in other_bucket_files
    )


def test_restart_with_different_bucketing_raises(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "in", CHANGES_SCHEMA).stream
    ChangeDiffTracker(
        spark, str(tmp_path / "job"), CHANGE_LOG, HashBucketing(2)
    ).catch_up(stream)
    with pytest.raises(ValueError, match="started with the buckets"):
        ChangeDiffTracker(
            spark, str(tmp_path / "job"), CHANGE_LOG, HashBucketing(3)
        ).catch_up(stream)


def test_late_and_duplicate_changes_count_once_in_event_time_window(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")

    def create_job() -> MismatchMonitor:
        return MismatchMonitor(
            spark,
            str(tmp_path / "job"),
            create_df(spark, ROWS, [(1, 1.0)]),
            CHANGE_LOG,
            "at",
        )

    earlier_hour = datetime(2020, 1, 1, 5)
    later_hour = datetime(2025, 1, 1, 6)
    source = FileStreamSource(
        spark, tmp_path / "in", f"{CHANGES_SCHEMA}, at timestamp_ntz"
    )
    source.land(
        (1, "upsert", 1, 1.0, earlier_hour),
        (9, "upsert", 2, 1.0, later_hour),
        (8, "delete", 1, None, later_hour),
    )
    crash_after_next_batch(create_job(), source.stream)
    source.land(
        (1, "upsert", 1, 1.0, earlier_hour),
        (2, "upsert", 1, None, earlier_hour.replace(minute=59, second=59)),
    )
    create_job().catch_up(source.stream)
    assert_rows(
        create_job().result(),
        [(earlier_hour, 1, 1, 0, 0.5), (later_hour, 0, 0, 1, None)],
    )


def test_crash_between_writes_within_batch_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def create_job() -> MismatchMonitor:
        return MismatchMonitor(
            spark,
            str(tmp_path / "job"),
            create_df(spark, ROWS, [(1, 1.0)]),
            CHANGE_LOG,
            "at",
        )

    change = (1, "upsert", 1, 2.0, datetime(2025, 1, 1))
    source = FileStreamSource(
        spark, tmp_path / "in", f"{CHANGES_SCHEMA}, at timestamp_ntz"
    )
    source.land(change, change)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(
            BucketedTable, "append", Mock(side_effect=OSError("simulated crash"))
        )
        create_job().catch_up(source.stream)
    source.land(change)
    create_job().catch_up(source.stream)
    assert_rows(create_job().result(), [(change[-1], 0, 1, 0, 1.0)])


def version_diffs(changes: list[tuple]) -> list[tuple]:
    diffs, latest_by_key = [], {}
    for change_no, operation, key, value in sorted(set(changes)):
        if key is not None and operation in ("upsert", "delete"):
            prev_change_no, prev_operation, prev_value = latest_by_key.get(
                key, (None, None, None)
            )
            latest_by_key[key] = change_no, operation, value
            if operation != prev_operation:
                diffs.append(
                    (
                        change_no,
                        key,
                        prev_change_no,
                        "I" if operation == "upsert" else "D",
                        "",
                    )
                )
            elif operation == "upsert" and value != prev_value:
                diffs.append((change_no, key, prev_change_no, "C", "v"))
    return diffs


def test_late_changes_correct_earlier_diffs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_SMALL_FILES", 2)

    def create_job() -> ChangeDiffTracker:
        return ChangeDiffTracker(
            spark, str(tmp_path / "job"), CHANGE_LOG, HashBucketing(3), block_size=16
        )

    rng = random.Random(1)
    operations = ["upsert"] * 4 + ["delete"] * 2 + ["noop", None]
    keys = [None, *range(8)] + [0] * 4
    changes = [
        (change_no, *map(rng.choice, (operations, keys, [None, 1.0, 2.0])))
        for change_no in range(-20, 180)
    ]
    shuffled_changes = rng.sample(changes + changes[::5], 240)
    source = FileStreamSource(spark, tmp_path / "in", CHANGES_SCHEMA)

    source.land(*shuffled_changes[:80])
    create_job().catch_up(source.stream)
    assert_rows(create_job().result(), version_diffs(shuffled_changes[:80]))
    source.land(*shuffled_changes[80:160])
    crash_after_next_batch(create_job(), source.stream)
    source.land(*shuffled_changes[160:])
    create_job().catch_up(source.stream)
    assert_rows(create_job().result(), version_diffs(changes))
    assert_rows(
        stored(spark, tmp_path, "diffs").drop(HashBucketing(3).column),
        version_diffs(changes),
    )
