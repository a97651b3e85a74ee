"""Low-cost approximate checks to run before a full comparison of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.analysis import estimates
from twinsift.analysis.key_filter import build_bloom_filter, find_keys_not_in_filter
from twinsift.queries import warehouse


def approx_row_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly row overlap between the ledger exports from a compact sketch of each."""
    period = F.coalesce(warehouse.posted_month(), F.lit("undated"))
    left_sketches, right_sketches = (
        estimates.build_row_sketches(
            warehouse.read_business_table(spark, folder, name), period
        )
        for name in ("postings_left", "postings_right")
    )
    return estimates.estimate_sketch_overlap(left_sketches, right_sketches)


def sampled_difference_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of posting ids that differ, sampling the same 10% of ids on both sides."""
    return estimates.estimate_diff_rate(warehouse.postings(spark, folder), fraction=0.1)


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the changes in each usage metric to help choose tolerances."""
    return estimates.estimate_change_percentiles(
        warehouse.profiles(spark, folder), warehouse.USAGE_COLUMNS
    )


def approx_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find posting ids missing from the new export using only a persisted Bloom filter of its keys.

    False positives in the filter may hide a few missing ids.
    """
    left_df, right_df = warehouse.read_sides(spark, folder, "postings")
    filter_table = warehouse.scratch_table(spark, "key-filter")
    filter_table.replace(build_bloom_filter(right_df, ["record_id"]))
    return find_keys_not_in_filter(
        left_df, ["record_id"], filter_table.read()
    ).withColumnRenamed("row_count", "left_count")


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys: candidate key values that cover at least 1% of rows and would cause a join explosion."""
    columns = ["record_id", "account_id", "seq_no"]
    return estimates.find_frequent_values(
        warehouse.postings(spark, folder), columns, share=0.01
    )
