"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from twinsift.sources.files import Files, ManagedFolder, join_path, without_wildcards

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "tables_of_block", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made the session's checkpoint folder if it has none.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _create_temp_folder(
            spark, Path(tempfile.gettempdir()).as_uri(), "twinsift"
        ).path
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return _create_temp_folder(spark, get_checkpoint_folder(spark), prefix).path


def _create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> ManagedFolder:
    folder = Files(spark).new_folder(parent, prefix)
    folder.remove_at_exit()
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to avoid recomputation in a plan that reads it several times."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics. Iterative algorithms need this:
    a checkpoint inherits size estimates, which multiply with every join until query planning stalls.
    """
    return _materialize_to_parquet(_scoped_tables.get(), rows)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables created by ``written`` within this context when it exits.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it survives the cleanup.
    """
    materialize_in_outer_scope = partial(_materialize_to_parquet, _scoped_tables.get())
    folders = []
    token = _scoped_tables.set(folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_tables.reset(token)
        for folder in folders:
            folder.remove()


def _materialize_to_parquet(
    block: list[ManagedFolder] | None, rows: DataFrame
) -> DataFrame:
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, get_checkpoint_folder(spark), "table")
    if block is not None:
        block.append(folder)
    rows.write.parquet(path := join_path(folder.path, "rows"))
    return spark.read.schema(rows.schema).parquet(without_wildcards(path))
