"""A plain Parquet table that supports updates and crash recovery without a table format or a metastore."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection, Sequence
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsift.functions.names import quote_identifiers, quote_identifier
from twinsift.sources.files import Files, ManagedFolder, join_path, without_wildcards
from twinsift.sources.frames import empty_frame
from twinsift.sources.partition_folders import partition_folder

# An append compacts files below this size once a folder has at least this many. Larger files are never rewritten.
SMALL_FILE_BYTES, MAX_SMALL_FILES = 16 << 20, 32

_PLAN, _DONE = "plan.json", "done"


def rebalance_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows so that each small partition is written as one file and large ones are split across tasks."""
    return rows.hint(
        "rebalance", *([F.col(quote_identifier(partition_by))] if partition_by else [])
    )


class _Write(NamedTuple):
    version: int
    folder: str
    schema: StructType
    partition_by: str | None


class StoredTable:
    """A single-writer table whose folder holds exactly the current rows and works with any Parquet reader.

    Overwriting a folder in place deletes the old data before the new data is durable, and is not possible in a job
    that also reads it. This class stages rows next to the table first, so a failed write changes nothing. It then
    commits them with a few renames, which are recorded in a write-ahead log and completed on the next access after
    a crash. A write is skipped if the table has already reached its ``version``, so passing the batch ID makes
    writes idempotent.

    Superseded data is moved to ``_NAME.retired`` next to the table and left to the owner's retention policy.
    Only superseded partitions and files written by this instance are deleted instead, one write later.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._files = Files(spark)
        self.path = self._files.qualified(path)
        parent, name = posixpath.split(self.path)
        self._writes = join_path(parent, f"_{name}.writes")
        self._retired = join_path(parent, f"_{name}.retired")
        self._own_folders: list[ManagedFolder] = []
        self._own_parts: set[str] = set()
        self._swapping = RLock()

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return latest.version if (latest := self._latest()) else None

    def partition_column(self) -> str | None:
        """Return the partition column, or ``None`` if the table is unpartitioned."""
        return self._current().partition_by

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the other partition folders."""
        commit = self._current()
        if partitions is None:
            return self._scan(commit, [""])
        folders = (partition_folder(commit.partition_by, value) for value in partitions)
        return self._scan(
            commit,
            [
                name
                for name in folders
                if self._files.exists(join_path(self.path, name))
            ],
        )

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if folder := self._begin(version):
            staged = self._stage(folder, rows, partition_by)
            if not staged:
                # Readers need at least one file to infer the schema.
                empty_frame(self.spark, rows.schema).write.parquet(
                    join_path(folder.path, "new"), mode="append"
                )
            self._swap(folder, rows.schema, partition_by, going=[""], coming=[""])
            self._own_parts = set(staged)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection, version: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the others unchanged."""
        commit = self._current()
        if folder := self._begin(version):
            target_folders = [
                partition_folder(commit.partition_by, value) for value in partitions
            ]
            staged = self._stage(
                folder,
                rows.select(quote_identifiers(commit.schema.names)),
                commit.partition_by,
            )
            if unexpected_folders := sorted(set(staged) - set(target_folders)):
                raise ValueError(
                    f"There are rows for partitions that are not being replaced: {unexpected_folders}"
                )
            self._swap(
                folder,
                commit.schema,
                commit.partition_by,
                going=target_folders,
                coming=staged,
            )

    def append(
        self, rows: DataFrame, version: int | None = None, partitions: Collection = ()
    ) -> None:
        """Append rows and compact accumulated small files. In a partitioned table, compact only ``partitions``."""
        commit = self._latest()
        if commit is None:
            self.replace(rows, version)
        elif folder := self._begin(version):
            column = commit.partition_by
            subfolders = (
                [partition_folder(column, value) for value in partitions]
                if column
                else [""]
            )
            small_files = [
                name
                for subfolder in subfolders
                for name in self._piled_up_files(subfolder)
            ]
            staged = self._stage(
                folder,
                rebalance_for_write(
                    self._scan(commit, small_files).unionByName(rows), column
                ),
                column,
            )
            if column:
                staged = [
                    name
                    for path in staged
                    for name in self._data_files(join_path(folder.path, "new"), path)
                ]
            self._swap(folder, commit.schema, column, going=small_files, coming=staged)

    def _scan(self, commit: _Write, relative_paths: Sequence[str]) -> DataFrame:
        if not relative_paths:
            return empty_frame(self.spark, commit.schema)
        paths = (
            without_wildcards(join_path(self.path, path)) for path in relative_paths
        )
        rows = (
            self.spark.read.schema(commit.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return rows.selectExpr(*quote_identifiers(commit.schema.names))

    def _data_files(self, root: str, folder: str) -> dict[str, int]:
        """Return the size of each Parquet file in a folder, keyed by its path relative to ``root``."""
        entries = self._files.entries(join_path(root, folder))
        return {
            posixpath.join(folder, entry.name): entry.size
            for entry in entries
            if entry.name.endswith(".parquet")
        }

    def _piled_up_files(self, folder: str) -> list[str]:
        small_files = [
            name
            for name, size in self._data_files(self.path, folder).items()
            if size < SMALL_FILE_BYTES
        ]
        return small_files if len(small_files) >= MAX_SMALL_FILES else []

    def _begin(self, version: int | None) -> ManagedFolder | None:
        """Create the folder for a new write, or return ``None`` if the table has already reached ``version``."""
        latest = self._latest()
        if version is None:
            version = latest.version + 1 if latest else 0
        elif latest and version <= latest.version:
            return None
        if latest and latest.folder not in (
            folder.path for folder in self._own_folders
        ):
            self._own_parts.clear()
        return self._files.new_folder(self._writes, f"{version:019d}")

    def _stage(
        self, folder: ManagedFolder, rows: DataFrame, partition_by: str | None
    ) -> list[str]:
        """Write rows to a staging folder and return the partition folder names, or the file names if unpartitioned."""
        rows.write.parquet(
            staging_path := join_path(folder.path, "new"), partitionBy=partition_by
        )
        entries = self._files.entries(staging_path)
        return [
            entry.name
            for entry in entries
            if entry.is_folder or entry.name.endswith(".parquet")
        ]

    def _swap(
        self,
        folder: ManagedFolder,
        schema: StructType,
        partition_by: str | None,
        going: list[str],
        coming: list[str],
    ) -> None:
        def get_archive_path(name: str) -> str:
            if self._own_parts & {name, posixpath.dirname(name)}:
                return join_path(folder.path, "old", name)
            return join_path(self._retired, posixpath.basename(folder.path), name)

        existing = [
            name for name in going if self._files.exists(join_path(self.path, name))
        ]
        moves = [
            (join_path(self.path, name), get_archive_path(name)) for name in existing
        ]
        moves += [
            (join_path(folder.path, "new", name), join_path(self.path, name))
            for name in coming
        ]
        plan = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "moves": moves,
        }
        with self._swapping:
            self._files.commit_text(folder.path, _PLAN, json.dumps(plan))
            self._complete(folder.path, moves)
        self._own_parts = self._own_parts - set(going) | set(coming)
        self._own_folders.append(folder)
        if len(self._own_folders) > 1:
            self._own_folders.pop(0).remove()

    def _complete(self, folder: str, moves: Sequence[tuple[str, str]]) -> None:
        """Apply the pending renames. Targets are unique, so an existing target means its rename is already done."""
        for source, target in moves:
            if not self._files.exists(target):
                self._files.move(source, target)
        self._files.write_text(join_path(folder, _DONE), "")

    def _current(self) -> _Write:
        if latest := self._latest():
            return latest
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def _latest(self) -> _Write | None:
        with self._swapping:
            for entry in reversed(self._files.entries(self._writes)):
                folder = join_path(self._writes, entry.name)
                if self._files.exists(join_path(folder, _PLAN)):
                    plan = json.loads(self._files.read_text(join_path(folder, _PLAN)))
                    if not self._files.exists(join_path(folder, _DONE)):
                        self._complete(folder, plan["moves"])
                    version = int(entry.name.partition("-")[0])
                    return _Write(
                        version,
                        folder,
                        StructType.fromJson(plan["schema"]),
                        plan["partition_by"],
                    )
        return None
