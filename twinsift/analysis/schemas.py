"""Schema drift detection between the left and right tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from twinsift.functions.names import array_of, exprs, literal, quote_identifier
from twinsift.functions.pairs import left_value, right_value
from twinsift.functions.types import as_text, to_comparable
from twinsift.operators.comparison import Comparison
from twinsift.operators.pairing import unambiguous_pairs
from twinsift.operators.rules import Rules
from twinsift.sources.datasets import Dataset
from twinsift.sources.frames import empty_frame, union_all

_DRIFT_SCHEMA = """dataset string, column_name string, drift string, left_position int, right_position int,
    left_filled bigint, right_filled bigint"""
_LOSSES_TYPE = "array<struct<column_name: string, side: string, filled_values: bigint, lossy_values: bigint>>"
_AGREEMENT_TYPE = "array<struct<left_column: string, right_column: string, compared: bigint, agreeing: bigint>>"


def detect_schema_drift(left: StructType, right: StructType) -> dict[str, str]:
    """Map each drifted column to 'removed', 'added', 'retyped' or 'moved' (reordered among the shared columns)."""
    left_order = [name for name in left.names if name in right.names]
    right_order = [name for name in right.names if name in left.names]
    drift_by_column = {name: "removed" for name in left.names if name not in left_order}
    drift_by_column |= {
        name: "added" for name in right.names if name not in right_order
    }
    for name, right_name in zip(left_order, right_order):
        if left[name].dataType.simpleString() != right[name].dataType.simpleString():
            drift_by_column[name] = "retyped"
        elif name != right_name:
            drift_by_column[name] = "moved"
    return drift_by_column


def summarize_schema_drift(
    spark: SparkSession, datasets: Iterable[Dataset]
) -> DataFrame:
    """Report ``detect_schema_drift`` for each dataset, with each column's position and non-null count per side.

    All counts are computed in a single job that reads only the drifted columns.
    """
    drift_dfs = [empty_frame(spark, _DRIFT_SCHEMA)]
    for dataset in datasets:
        drift_by_column = detect_schema_drift(dataset.left.schema, dataset.right.schema)
        for side, other_side, df in (
            ("left", "right", dataset.left),
            ("right", "left", dataset.right),
        ):
            count_structs = [
                f"""struct({literal(dataset.name)} AS dataset, {literal(name)} AS column_name,
                    '{drift_by_column[name]}' AS drift, {position} AS {side}_position, int(NULL) AS {other_side}_position,
                    count({quote_identifier(name)}) AS {side}_filled, bigint(NULL) AS {other_side}_filled)"""
                for position, name in enumerate(df.columns, start=1)
                if name in drift_by_column
            ]
            if count_structs:
                drift_dfs.append(
                    df.selectExpr(f"{array_of(count_structs)} AS counts").selectExpr(
                        "inline(counts)"
                    )
                )
    metrics = ("left_position", "right_position", "left_filled", "right_filled")
    agg_exprs = (f"max({metric}) AS {metric}" for metric in metrics)
    return (
        union_all(drift_dfs)
        .groupBy("dataset", "column_name", "drift")
        .agg(*exprs(*agg_exprs))
    )


def count_lossy_casts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the non-null values (``filled_values``) and ``lossy_values`` for each retyped column and ``side``.

    A value is lossy unless a round-trip cast through the other side's type returns the same value.
    """
    retyped_columns = [
        name
        for name, drift in detect_schema_drift(left.schema, right.schema).items()
        if drift == "retyped"
    ]

    def count_for_side(side: str, df: DataFrame, other_df: DataFrame) -> DataFrame:
        count_structs = [
            F.struct(
                F.lit(name),
                F.lit(side),
                F.count(quote_identifier(name)),
                F.count(quote_identifier(name))
                - F.count_if(
                    _is_lossless_cast(df, name, other_df.schema[name].dataType)
                ),
            )
            for name in retyped_columns
        ]
        return df.agg(
            F.array(*count_structs).cast(_LOSSES_TYPE).alias("losses")
        ).select(F.inline("losses"))

    return count_for_side("left", left, right).union(
        count_for_side("right", right, left)
    )


def _is_lossless_cast(df: DataFrame, column_name: str, target_type: DataType) -> Column:
    """Check whether a round-trip cast through ``target_type`` preserves a value; false if the cast is unsupported."""
    value = F.col(quote_identifier(column_name))
    source_type = df.schema[column_name].dataType
    round_tripped = value.try_cast(target_type).try_cast(source_type)
    try:
        df.select(round_tripped)
    except AnalysisException:
        return F.lit(False)
    return to_comparable(round_tripped, source_type) == to_comparable(
        value, source_type
    )


def find_rename_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Compute the match rate between each left-only and right-only column, over keys with one row per side.

    Pairs in which both values are null are uninformative and excluded from ``compared``. ``is_rename`` is true
    when ``agreement`` is at least ``threshold``.
    """
    removed_columns = [name for name in left.columns if name not in right.columns]
    added_columns = [name for name in right.columns if name not in left.columns]
    comparison = Comparison.of_shared_columns(
        left.withColumns(dict.fromkeys(added_columns, F.lit(None))),
        right.withColumns(dict.fromkeys(removed_columns, F.lit(None))),
        Rules(keys),
    )

    def agreement_sql(old_name: str, new_name: str) -> str:
        left_text = as_text(left_value(old_name), comparison.type_of(old_name))
        right_text = as_text(right_value(new_name), comparison.type_of(new_name))
        compared_count = f"count(coalesce({left_text}, {right_text}))"
        match_count = f"count_if({left_text} = {right_text})"
        return f"struct({literal(old_name)}, {literal(new_name)}, {compared_count}, {match_count})"

    agreement_array = array_of(
        agreement_sql(old_name, new_name)
        for old_name, new_name in product(removed_columns, added_columns)
    )
    return (
        unambiguous_pairs(comparison)
        .agg(F.expr(f"CAST({agreement_array} AS {_AGREEMENT_TYPE}) AS agreements"))
        .selectExpr("inline(agreements)")
        .withColumn("agreement", F.expr("try_divide(agreeing, compared)"))
        .withColumn(
            "is_rename", F.coalesce(F.col("agreement") >= threshold, F.lit(False))
        )
    )
