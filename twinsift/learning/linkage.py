"""Content-based record linkage, trained on the rows whose id appears on both sides."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import (
    quote_identifiers,
    exprs,
    struct_of,
    quote_identifier,
)
from twinsift.functions.pairs import LEFT_ROW, RIGHT_ROW
from twinsift.functions.text import fold_case_and_whitespace
from twinsift.functions.types import is_text
from twinsift.learning.classifiers import count_trainable_examples
from twinsift.learning.link_candidates import CandidateIndex
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.similarity import edit_distance_join
from twinsift.sources.scratch import checkpointed, written

# The number of common-value combinations doubles with every column.
_MAX_COLUMNS = 12
_MAX_EDIT_DISTANCE = 2
# Agreement levels: equal after normalization, fuzzy match, null left value, mismatch.
_EQUAL = "1D"
_NEAR = "0.5D"
_ABSENT = "0D"
_OTHER = "-1D"


@dataclass(frozen=True)
class _LinkageModel:
    """A logistic regression model with a non-negative agreement weight for each column."""

    weights: list[float]
    intercept: float = 0.0

    @classmethod
    def fitted(cls, pairs_df: DataFrame, num_columns: int) -> _LinkageModel:
        """Fit on the few distinct ``features`` vectors, weighted by count. Use equal weights if a class is missing."""
        train_df = checkpointed(
            pairs_df.groupBy(
                "features", F.expr("int(left_id = right_id) AS label")
            ).count()
        )
        if not count_trainable_examples(train_df):
            return cls([1.0] * num_columns)
        regression = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=20, tol=1e-4
        )
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, num_columns, [0] * num_columns)
        )
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    @property
    def score(self) -> Column:
        """The match probability of a pair, computed from its ``features`` column."""
        weighted_sum = " + ".join(
            f"{weight}D * features[{i}]" for i, weight in enumerate(self.weights)
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept}D + {weighted_sum})))")


def link_records(
    comparison: Comparison, columns: list[str], held_out: Column, threshold: float = 0.5
) -> DataFrame:
    """Return the best ``right_id`` and its ``score`` for each ``left_id`` not used in training, or nulls if unmatched.

    Only ids with a single distinct row on their side are considered. Ids on both sides that are not ``held_out``
    train a logistic regression on agreement in each of the ``columns``; ids are not otherwise used for matching.
    Case and whitespace are normalized, but linked rows must share at least one identical raw value.

    The result is the same as scoring all pairs. Candidates with equal values are scored first, and fuzzy matching
    then runs only for the left rows whose best match it could still beat.
    """
    if not 1 <= len(columns) <= _MAX_COLUMNS:
        raise ValueError(f"Link by 1 to {_MAX_COLUMNS} columns")
    records_df = written(_records(comparison, columns, held_out))
    left_df = records_df.where(IS_LEFT)
    right_df = records_df.where(f"NOT {IS_LEFT}")
    index = CandidateIndex(_explode_cells(right_df))
    pairs_df = written(
        _build_agreement_features(
            index.candidates(_explode_cells(left_df)), left_df, right_df
        )
    )
    model = _LinkageModel.fitted(pairs_df.where("teaches"), len(columns))

    def join_best_match(candidates_df: DataFrame) -> DataFrame:
        matches_df = (
            candidates_df.where("NOT teaches")
            .withColumn("score", model.score)
            .where(F.col("score") >= threshold)
        )
        best_matches_df = matches_df.groupBy(F.col("left_id").alias("id")).agg(
            F.expr("max(struct(score, lot, right_id)) AS best")
        )
        return left_df.where("NOT teaches").join(best_matches_df, "id", "left")

    upper_bounds_df = join_best_match(pairs_df).join(
        _compute_feature_upper_bounds(left_df, index), "id"
    )
    unresolved_cells_df = written(
        _explode_cells(
            upper_bounds_df.where(
                model.score >= F.coalesce("best.score", F.lit(threshold))
            )
        )
    )
    probe_cells_df = unresolved_cells_df.unionByName(
        _expand_fuzzy_matches(unresolved_cells_df, _explode_cells(right_df))
    )
    pairs_df = pairs_df.unionByName(
        _build_agreement_features(
            index.candidates(written(probe_cells_df)), left_df, right_df
        )
    )
    return join_best_match(pairs_df).selectExpr(
        "id AS left_id", "best.right_id", "best.score"
    )


def _records(comparison: Comparison, columns: list[str], held_out: Column) -> DataFrame:
    """Build a record per side and id with one distinct row: its training flag (``teaches``), ``cells`` and ``lot``.

    ``lot`` is a content hash that breaks ties between candidates, so that ids do not leak into the predictions.
    """
    [key] = quote_identifiers(comparison.keys)
    digested_comparison = comparison.without_null_keys().digested(keep=columns)
    unique_row_exprs = []
    for name, side_filter in ((LEFT_ROW, IS_LEFT), (RIGHT_ROW, f"NOT {IS_LEFT}")):
        row = f"if({side_filter}, {struct_of(digested_comparison.values)}, NULL)"
        unique_row_exprs.append(
            f"if(min({row}) = max({row}), min({row}), NULL) AS {name}"
        )

    def build_cell(position: int, name: str) -> Column:
        column_index = F.lit(position)
        raw_value = F.col(f"row.{quote_identifier(name)}")
        text = (
            fold_case_and_whitespace(raw_value)
            if is_text(comparison.type_of(name))
            else F.lit(None).cast("string")
        )
        fields = {
            "column": column_index,
            "text": text,
            "value": F.xxhash64(column_index, text, F.when(text.isNull(), raw_value)),
            "spelling": F.xxhash64(column_index, raw_value),
        }
        return F.when(
            raw_value.isNotNull(),
            F.struct(*(value.alias(field) for field, value in fields.items())),
        )

    return (
        digested_comparison.rows.groupBy(key)
        .agg(*exprs(*unique_row_exprs))
        .withColumn(
            "teaches",
            F.expr(f"{LEFT_ROW} IS NOT NULL AND {RIGHT_ROW} IS NOT NULL") & ~held_out,
        )
        .selectExpr(
            f"{key} AS id",
            "teaches",
            f"stack(2, true, {LEFT_ROW}, false, {RIGHT_ROW}) AS ({IS_LEFT}, row)",
        )
        .where("row IS NOT NULL")
        .withColumn(
            "cells",
            F.array(
                *(build_cell(position, name) for position, name in enumerate(columns))
            ),
        )
        .withColumn("lot", F.xxhash64("cells"))
        .drop("row")
    )


def _explode_cells(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr("id", "lot", "inline(array_compact(cells))")


def _expand_fuzzy_matches(cells_df: DataFrame, right_cells_df: DataFrame) -> DataFrame:
    """Emit each cell once per non-identical right-side string in its column within the maximum edit distance."""
    text_comparison = Comparison.of_columns(
        cells_df, right_cells_df, ["column"], ["text"]
    )
    fuzzy_matches_df = (
        edit_distance_join(text_comparison, _MAX_EDIT_DISTANCE)
        .where("distance > 0")
        .withColumnRenamed("left_text", "text")
    )
    expanded_df = null_safe_lookup(
        cells_df, fuzzy_matches_df, ["column", "text"], "inner"
    )
    return expanded_df.withColumn("value", F.xxhash64("column", "right_text")).select(
        cells_df.columns
    )


def _build_agreement_features(
    candidates_df: DataFrame, left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    """Return the candidate pairs that share a raw value, with their per-column agreement levels as ``features``."""
    left_df = left_df.selectExpr("id AS left_id", "cells AS left_cells", "teaches")
    right_df = right_df.selectExpr("id AS right_id", "cells AS right_cells", "lot")
    agreement = f"""CASE WHEN a IS NULL THEN {_ABSENT} WHEN a.value = b.value THEN {_EQUAL}
        WHEN levenshtein(a.text, b.text, {_MAX_EDIT_DISTANCE}) >= 0 THEN {_NEAR} ELSE {_OTHER} END"""
    features = f"zip_with(left_cells, right_cells, (a, b) -> {agreement}) AS features"
    return (
        null_safe_lookup(
            null_safe_lookup(candidates_df, right_df, ["right_id"]),
            left_df,
            ["left_id"],
        )
        .where("arrays_overlap(left_cells.spelling, right_cells.spelling)")
        .selectExpr("left_id", "right_id", "teaches", "lot", features)
    )


def _compute_feature_upper_bounds(
    left_df: DataFrame, index: CandidateIndex
) -> DataFrame:
    """Return, for each left ``id``, upper bounds on the ``features`` of right rows that share no rare value with it."""
    cells_df = left_df.selectExpr("id", "posexplode(cells) AS (place, cell)")
    cells_df = index.with_commonness(cells_df.select("*", "cell.value"))
    upper_bound = f"""CASE WHEN cell IS NULL THEN {_ABSENT} WHEN is_common THEN {_EQUAL}
        WHEN cell.text IS NOT NULL THEN {_NEAR} ELSE {_OTHER} END"""
    return cells_df.groupBy("id").agg(
        F.expr(
            f"sort_array(collect_list(struct(place, {upper_bound} AS top))).top AS features"
        )
    )
