"""Grouped operations for skewed data with many small groups and possibly a few very large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsift.session import shuffle_partitions

# Sampled rows per task, and the sample count at which a key is considered hot (about a tenth of one task's rows).
_DRAWS_PER_TASK, _DRAWS_IF_CROWDED = 100, 10


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. ``rows`` must be materialized and its keys must be non-null.

    Joining rows to their aggregates would shuffle them twice, and a window would send a very large group to one task.
    Regular groups therefore use a window, while hot keys are aggregated map-side, receive their aggregates through a
    broadcast join and are salted. The sample size limits the number of hot keys to about ten per task.
    """
    keys = list(keys)
    num_partitions = shuffle_partitions(rows.sparkSession)
    sampled_keys = rows.select(keys).sample(
        min(_DRAWS_PER_TASK * num_partitions / max(rows.count(), 1), 1.0), seed=0
    )
    hot_keys = (
        sampled_keys.groupBy(keys).count().where(F.col("count") >= _DRAWS_IF_CROWDED)
    )
    hot_rows = rows.join(F.broadcast(hot_keys), keys, "left_semi")
    hot_aggs = hot_rows.groupBy(keys).agg(
        F.struct(*(agg.alias(name) for name, agg in aggregates.items())).alias("crowd")
    )
    salt = F.when(F.isnull("crowd"), 0).otherwise(F.hash(*rows.columns))
    window = Window.partitionBy(*keys, "salt")
    agg_cols = {
        name: F.coalesce(F.col("crowd")[name], agg.over(window))
        for name, agg in aggregates.items()
    }
    return (
        rows.join(F.broadcast(hot_aggs), keys, "left")
        .withColumn("salt", salt)
        .withColumns(agg_cols)
        .drop("crowd", "salt")
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` like ``groupBy(keys).applyInArrow``, but to many groups per call to cut per-group overhead.

    ``func`` receives a batch of complete groups and their boundary offsets, so the caller must bound the group size.
    Keys must be non-null integers; groups with consecutive values of the last key go to different partitions. Rows
    within a group are sorted by ``order``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, last_key = [], None
        for batch in filter(len, batches):
            key_rows = np.column_stack([batch[key].to_numpy() for key in keys])
            prev_key = key_rows[:1] if last_key is None else last_key
            starts = np.flatnonzero(
                np.diff(key_rows, axis=0, prepend=prev_key).any(axis=1)
            )
            last_key = key_rows[-1:]
            if len(starts):
                complete_groups = pa.concat_batches([*pending, batch[: starts[-1]]])
                yield from func(
                    complete_groups,
                    np.append(0, starts + len(complete_groups) - starts[-1]),
                )
                pending, batch = [], batch[starts[-1] :]
            pending.append(batch)
        if pending:
            yield from func(
                last_group := pa.concat_batches(pending), np.array([0, len(last_group)])
            )

    # The compute cost per byte is high, so adaptive query execution must not coalesce partitions that look small.
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_id = F.pmod(
        F.hash(F.lit(0), *keys[:-1])
        + F.pmod(F.col(keys[-1]).cast("long"), num_partitions),
        num_partitions,
    ).cast("int")
    partitioned = rows.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(*keys, *order)
    return partitioned.mapInArrow(process_partition, schema)
