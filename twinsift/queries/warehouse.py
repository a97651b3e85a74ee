"""Readers and comparison rules for the tables exported from the billing warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers
from twinsift.functions.scalars import to_year_month
from twinsift.operators.change_log import ChangeLog
from twinsift.operators.comparison import Comparison
from twinsift.operators.rules import Rules
from twinsift.plans.parallel import run_in_parallel
from twinsift.sources.datasets import Dataset
from twinsift.sources.files import join_path
from twinsift.sources.scratch import scratch_folder
from twinsift.sources.stored_table import StoredTable

ETL_COLUMN_PATTERNS = ("etl_.*",)
EXPORT_METADATA_COLUMNS = ("ignorable", "ignorable_column")
BY_RECORD_ID = Rules(["record_id"], exclude_patterns=ETL_COLUMN_PATTERNS)
BY_MAIN_KEY = Rules(["main_key"], exclude=EXPORT_METADATA_COLUMNS)

POSTING_VALUES = (
    "account_id",
    "seq_no",
    "posted_at",
    "kind",
    "currency",
    "amount",
    "fx_rate",
    "status",
    "memo",
)
POSTING_CATEGORIES = ("kind", "currency", "status")
POSTING_FEED = ChangeLog(["record_id"], POSTING_VALUES)
ACCOUNT_VALUES = (
    "parent_id",
    "holder",
    "email",
    "tax_ref",
    "city",
    "segment",
    "credit_limit",
    "opened_on",
)
ENTRY_VALUES = ("another_key", "any_value", "another_value")
USAGE_COLUMNS = tuple(f"usage_{number:02d}" for number in range(1, 33))
FLAG_COLUMNS = tuple(f"flag_{number:02d}" for number in range(1, 17))
CODE_COLUMNS = tuple(f"code_{number:02d}" for number in range(1, 9))
PROFILE_VALUES = USAGE_COLUMNS + FLAG_COLUMNS + CODE_COLUMNS


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table with its stored schema."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_business_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table without its ETL metadata columns."""
    df = table(spark, folder, name)
    return df.selectExpr(*quote_identifiers(BY_RECORD_ID.kept(df.columns)))


def read_sides(
    spark: SparkSession, folder: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Read a dataset's exports from the old loader (left) and the new loader (right)."""
    dfs = dict(
        run_in_parallel(
            spark,
            lambda side: (side, table(spark, folder, f"{name}_{side}")),
            ("left", "right"),
        )
    )
    return dfs["left"], dfs["right"]


def dataset(spark: SparkSession, folder: str, name: str) -> Dataset:
    """Read both exports into a named ``Dataset``."""
    return Dataset(name, *read_sides(spark, folder, name))


def postings(spark: SparkSession, folder: str) -> Comparison:
    """Compare the ledger postings by ``record_id``."""
    return Comparison.of(*read_sides(spark, folder, "postings"), BY_RECORD_ID)


def postings_with_etl_column(
    spark: SparkSession, folder: str, etl_column: str
) -> Comparison:
    """Compare the ledger postings with one ETL metadata column as an additional value column."""
    exclusions = [f"(?!{etl_column}$){pattern}" for pattern in ETL_COLUMN_PATTERNS]
    return Comparison.of(
        *read_sides(spark, folder, "postings"),
        Rules(["record_id"], exclude_patterns=exclusions),
    )


def posted_month() -> Column:
    """Return the year and month of a posting's business timestamp."""
    return F.expr(to_year_month("posted_at"))


def postings_with_month(spark: SparkSession, folder: str) -> Comparison:
    """Compare the ledger postings with ``posted_month`` as an additional value column."""
    return postings(spark, folder).with_values({"posted_month": posted_month()})


def accounts(spark: SparkSession, folder: str) -> Comparison:
    """Compare the accounts by ``record_id``."""
    return Comparison.of(*read_sides(spark, folder, "accounts"), BY_RECORD_ID)


def entries(spark: SparkSession, folder: str) -> Comparison:
    """Compare the key-value settings by ``main_key``, which is not unique."""
    return Comparison.of(*read_sides(spark, folder, "entries"), BY_MAIN_KEY)


def devices(spark: SparkSession, folder: str, *value_columns: str) -> Comparison:
    """Compare selected metering device columns by ``record_id``. Not every column in the table is comparable."""
    return Comparison.of_columns(
        *read_sides(spark, folder, "devices"), ["record_id"], value_columns
    )


def profiles(spark: SparkSession, folder: str) -> Comparison:
    """Compare the wide usage profiles by ``record_id``, using the columns common to both exports."""
    return Comparison.of_shared_columns(
        *read_sides(spark, folder, "profiles"), BY_RECORD_ID
    )


def scratch_table(spark: SparkSession, prefix: str) -> StoredTable:
    """Return a table on shared storage that is deleted on application exit. Scheduled jobs supply their own tables."""
    return StoredTable(spark, join_path(scratch_folder(spark, prefix), "table"))
