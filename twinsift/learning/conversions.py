"""Detection of unit conversions and offsets in numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.analysis.estimates import get_finite_value_pairs
from twinsift.functions.names import exprs
from twinsift.operators.comparison import Comparison
from twinsift.operators.pairing import unambiguous_pairs
from twinsift.sources.frames import metadata_frame


def fit_linear_conversions(comparison: Comparison, columns: Sequence[str]) -> DataFrame:
    """Fit ``right = slope * left + intercept`` to each column by least squares and report its ``r_squared``.

    All columns are fitted in one aggregation, each on its ``pair_count`` unambiguous pairs with two finite values.
    The coefficients are null if the left values are constant, and ``r_squared`` is null if either side is constant.
    """
    pairs_df = unambiguous_pairs(comparison.digested(keep=columns))
    column_names_df = metadata_frame(
        pairs_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    slope = _slope_sql("new", "old")
    inverse_slope = _slope_sql("old", "new")
    return (
        get_finite_value_pairs(pairs_df, columns)
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *exprs(
                "count(old) AS pair_count",
                f"{slope} AS slope",
                f"avg(new) - {slope} * avg(old) AS intercept",
                f"{slope} * {inverse_slope} AS r_squared",
            )
        )
        .withColumn("r_squared", F.expr("if(r_squared > 1, 1, r_squared)"))
    )


def _slope_sql(y: str, x: str) -> str:
    """Return aggregate SQL for the regression slope of y on x, or null if x is constant.

    ``regr_slope`` rounds its numerator and denominator differently, so an unchanged column would not get exactly 1.
    """
    return f"if(min({x}) < max({x}), try_divide(covar_pop({x}, {y}), covar_pop({x}, {x})), NULL)"
