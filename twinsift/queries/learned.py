"""Models trained on the differences between the exports. Ids divisible by five are held out for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.learning.classifiers import (
    run_adversarial_validation,
    score_defect_probability,
)
from twinsift.learning.clusters import cluster_changes
from twinsift.learning.conversions import fit_linear_conversions
from twinsift.learning.linkage import link_records
from twinsift.learning.rewrite_rules import learn_rewrite_rules
from twinsift.operators.comparison import Comparison
from twinsift.queries import plain_sql as sql
from twinsift.queries import warehouse
from twinsift.queries.counterparts import RECORD_IDS


def _is_holdout() -> Column:
    return F.expr("record_id % 5 = 0")


def learned_change_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on the audit labels and score the defect probability of every changed posting."""
    left_df, right_df = warehouse.read_sides(spark, folder, "postings")
    labels = right_df.selectExpr(
        "record_id", "CASE etl_audit WHEN 'bad' THEN 1 WHEN 'ok' THEN 0 END AS label"
    )
    return score_defect_probability(
        Comparison.of(left_df, right_df, warehouse.BY_RECORD_ID), labels, _is_holdout()
    )


def learned_side_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Detect systematic drift in the profiles with adversarial validation, predicting each row's source export."""
    return run_adversarial_validation(warehouse.profiles(spark, folder), _is_holdout())


def learned_column_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each usage metric's new values on its old values to detect unit conversions and offsets."""
    linear_fits = fit_linear_conversions(
        warehouse.profiles(spark, folder), warehouse.USAGE_COLUMNS
    )
    return linear_fits.withColumn("intercept", F.round("intercept", 4))


_LINE = """SELECT '@' AS column_name, count(*) AS pair_count,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, round(regr_intercept(y, x), 4), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM (SELECT l.@ AS x, r.@ AS y FROM pairs) WHERE isfinite(x) AND isfinite(y)"""
LEARNED_COLUMN_CONVERSIONS_SQL = f"""{sql.WITH_PROFILES}, pairs AS (SELECT l, r FROM {sql.UNIQUE_KEY_PAIRS})
FROM ({sql.expand_template(_LINE, warehouse.USAGE_COLUMNS, " UNION ALL ")})"""


def learned_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Train a record linkage model on accounts matched by id, then link the rest by their attributes."""
    match_columns = [
        "holder",
        "email",
        "tax_ref",
        "city",
        "segment",
        "credit_limit",
        "opened_on",
    ]
    return link_records(
        warehouse.accounts(spark, folder), match_columns, _is_holdout()
    ).withColumnsRenamed(RECORD_IDS)


def learned_change_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the changed profiles by their changed columns, so each cluster needs only one review."""
    return cluster_changes(warehouse.profiles(spark, folder), groups=8).drop(
        "description"
    )


def learned_change_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a short list of readable rules describing which postings changed and how."""
    return learn_rewrite_rules(
        warehouse.postings(spark, folder), warehouse.POSTING_CATEGORIES, "posted_at"
    )
