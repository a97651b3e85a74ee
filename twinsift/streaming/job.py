"""Shared streaming infrastructure: file ingestion, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from twinsift.operators.joins import BROADCAST_BYTES
from twinsift.sources.files import join_path
from twinsift.sources.stored_table import StoredTable, rebalance_for_write
from twinsift.streaming.buckets import BucketingStrategy

# Estimated size of a digest plus one value, including the join's hash table overhead.
_BROADCAST_BYTES_PER_ROW = 128

# Arbitrarily late rows are accepted, so state is never evicted and would outgrow the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class Batch:
    """A micro-batch with its row count, affected buckets and the table version used for its writes."""

    rows: DataFrame
    size: int
    buckets: list[int | None]
    version: int
    cleanup: ExitStack

    @classmethod
    def of(
        cls, df: DataFrame, buckets: BucketingStrategy, version: int, cleanup: ExitStack
    ) -> Batch:
        """Build a batch by caching ``df`` and counting its rows per bucket. ``df`` must include the bucket column."""
        bucket_counts = dict(
            _persist_with_cleanup(df, cleanup).groupBy(buckets.column).count().collect()
        )
        return cls(
            df, sum(bucket_counts.values()), list(bucket_counts), version, cleanup
        )

    @property
    def is_small(self) -> bool:
        """Whether one digest per row fits within the broadcast threshold, which avoids shuffling the stored buckets."""
        return self.size * _BROADCAST_BYTES_PER_ROW <= BROADCAST_BYTES

    def broadcast_if_small(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the batch is small. ``df`` must hold at most a digest and one value per batch row."""
        return F.broadcast(df) if self.is_small else df

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch completes."""
        return _persist_with_cleanup(df, self.cleanup)


def _persist_with_cleanup(df: DataFrame, cleanup: ExitStack) -> DataFrame:
    cleanup.callback(df.unpersist)
    return df.persist()


@dataclass(frozen=True)
class BucketedTable:
    """A streaming job's table, partitioned by ``column``."""

    stored: StoredTable
    column: str

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless a previous run already created it."""
        self.stored.replace(
            rebalance_for_write(df, self.column), version=0, partition_by=self.column
        )
        if (existing_column := self.stored.partition_column()) != self.column:
            raise ValueError(
                f"{self.stored.path} was started with the buckets {existing_column}, not {self.column}"
            )

    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read the batch's buckets. If no batch is given, read the whole table and drop the bucket column."""
        return (
            self.stored.read(batch.buckets)
            if batch
            else self.stored.read().drop(self.column)
        )

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append ``df`` to the batch's buckets."""
        self.stored.append(df, batch.version, batch.buckets)

    def rewrite(self, df: DataFrame, batch: Batch) -> None:
        """Overwrite the batch's buckets with ``df``."""
        self.stored.replace_partitions(
            rebalance_for_write(df, self.column), batch.buckets, batch.version
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query started in this context keeps its own copy."""
    with ExitStack() as cleanup:
        for name, value in defaults.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                cleanup.callback(spark.conf.unset, name)
        yield


class StreamingJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one directory on shared storage.

    After a stop or crash, a new instance using the same directory resumes from the checkpoint. Spark may replay
    the last batch, but writes are idempotent: each is tagged with the batch's version and skipped if already committed.

    The tables are plain Parquet directories that are up to date after every batch. They are partitioned by key into
    ``buckets``, and a batch accesses only the buckets for its keys.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, buckets: BucketingStrategy
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.buckets = buckets

    def start(
        self, *streams: DataFrame, trigger: Mapping | None = None
    ) -> StreamingQuery:
        """Start the query in the background. ``trigger`` holds keyword arguments for ``DataStreamWriter.trigger``."""
        writer = (
            self._prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", join_path(self.folder, "progress"))
        with _temporary_conf_defaults(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, trigger={"availableNow": True}).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current results from the stored tables."""

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Create any missing tables and return the stream to process, including the bucket column."""

    @abstractmethod
    def _apply(self, batch: Batch) -> None:
        """Apply a non-empty batch to the stored tables."""

    def _table(
        self, name: str, buckets: BucketingStrategy | None = None
    ) -> BucketedTable:
        return BucketedTable(
            StoredTable(self.spark, join_path(self.folder, name)),
            (buckets or self.buckets).column,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            # The count also forces stateful operators to commit their state, even if every write is skipped.
            if (batch := Batch.of(batch_df, self.buckets, batch_id + 1, cleanup)).size:
                self._apply(batch)
