"""Read corpus tables: ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.sources.files import join_path

# Spark's default Arrow batch of 10,000 rows uses far too much memory when each row is a whole document.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table, setting the session's Arrow batch byte limit if it is not already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(join_path(corpus_dir, f"{table_name}.parquet"))
