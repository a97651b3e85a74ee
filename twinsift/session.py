"""Spark session configuration tuned for large comparisons."""

from __future__ import annotations

from pyspark.sql import SparkSession

# These settings do not affect results; the library runs in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which generated code for wide tables easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Intermediate results are checkpointed; let Spark clean them up once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "twinsift") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
