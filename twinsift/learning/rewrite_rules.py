"""Summarize a large diff as a few readable rules describing which rows changed and how."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from twinsift.functions.digests import digest_hash_exprs
from twinsift.functions.names import array_of, exprs, literal
from twinsift.functions.pairs import (
    LEFT_ROW,
    RIGHT_ROW,
    differs,
    left_value,
    right_value,
)
from twinsift.functions.scalars import to_epoch_micros, to_year_month
from twinsift.functions.text import text_change_kind
from twinsift.functions.types import as_text, is_temporal, is_text
from twinsift.operators.comparison import Comparison
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.ordered import top_n_per_group
from twinsift.operators.pairing import unambiguous_pairs
from twinsift.sources.scratch import checkpointed

_HOLDOUT_MODULUS = 5
# Complexity penalty: the log-likelihood gain required to justify each additional predicate.
_CONDITION_COST = 8.0


def learn_rewrite_rules(
    comparison: Comparison,
    category_cols: Sequence[str],
    time_col: str,
    max_rules: int = 20,
    min_support: int = 5,
) -> DataFrame:
    """Learn the rules that explain the most changes in unambiguous pairs, e.g. "if kind = 'fee' then amount ...".

    Each change is assigned the most frequent rewrite that reproduces it: an offset, a scale factor, a category
    remapping or a type of text corruption. It is then attributed to the condition, over the left row's
    ``category_cols`` and the month of ``time_col``, in which that rewrite is most significantly concentrated.
    All steps operate on counts aggregated by those features rather than on individual rows.

    Returns:
        ``rule_no``, ``rule`` (readable text), ``condition``, ``column_name``, ``rewrite``, ``explained`` (changes
        attributed to the rule), ``matching_rows``, ``confidence`` (fraction of matching rows with this rewrite),
        ``lift`` over all rows, and ``held_out_confidence`` (confidence on the 20% of keys held out from training).
    """
    cells = checkpointed(_aggregate_change_cells(comparison, category_cols, time_col))
    months = cells.agg(F.sort_array(F.collect_set("month"))).first()[0]
    condition_cells = checkpointed(
        _explode_conditions(
            _assign_rewrites(cells, min_support), len(category_cols), time_col, months
        )
    )
    counts = checkpointed(
        condition_cells.groupBy("condition", "width", "column_name", "rewrite").agg(
            *exprs("sum(learned) AS hits", "sum(held_out) AS held_out_hits")
        )
    )
    rule_struct = "struct(gain, -width, condition, matching_rows, confidence, lift, held_out_confidence)"
    best_rules = (
        null_safe_lookup(
            condition_cells,
            _score_rules(counts, min_support),
            ["condition", "width", "column_name", "rewrite"],
            "inner",
        )
        .groupBy("traits", "month", "column_name", "rewrite", "learned")
        .agg(F.expr(f"max({rule_struct}) AS best"))
        .groupBy("column_name", "rewrite", "best")
        .agg(F.sum("learned").alias("explained"))
        .where(f"explained >= {min_support}")
    )
    order_by = [F.desc("explained"), "column_name", "rewrite", "best"]
    return top_n_per_group(best_rules, [], order_by, max_rules, "rule_no").selectExpr(
        "rule_no",
        "concat_ws(' ', 'if ' || nullif(best.condition, '') || ' then', column_name, rewrite) AS rule",
        "best.condition",
        "column_name",
        "rewrite",
        "explained",
        "best.matching_rows",
        "best.confidence",
        "best.lift",
        "best.held_out_confidence",
    )


def _candidate_rewrites_sql(name: str, data_type: DataType, is_category: bool) -> str:
    """Build SQL for the array of candidate rewrites that map a pair's left value to its right value."""
    left, right = left_value(name), right_value(name)
    if is_category:
        before = as_text(left, data_type)
        after = as_text(right, data_type)
        candidates = [
            f"concat('changed from ', quote({before}), ' to ', quote({after}))"
        ]
    elif isinstance(data_type, NumericType):
        factor = f"try_divide(double({right}), double({left}))"
        shift = f"double({right}) - double({left})"
        is_noise = f"abs({factor} - 1) < 1e-6"
        candidates = [
            f"if({is_noise}, 'changed in its last digits', concat('shifted by ', nullif(round({shift}, 6), 0)))",
            f"concat('multiplied by ', nullif(round({factor}, 2), 1))",
        ]
    elif is_temporal(data_type):
        seconds = f"({to_epoch_micros(right, data_type)} - {to_epoch_micros(left, data_type)}) div 1000000"
        candidates = [
            f"if({seconds} = 0, 'moved by under a second', concat('moved by ', {seconds}, ' seconds'))"
        ]
    elif is_text(data_type):
        candidates = [
            f"concat('changed as text: ', nullif({text_change_kind(left, right)}, 'other'))"
        ]
    else:
        candidates = ["string(NULL)"]
    return f"""CASE WHEN {right} IS NULL THEN array('emptied') WHEN {left} IS NULL THEN array('filled in')
        ELSE array_compact({array_of(candidates)}) END"""


def _aggregate_change_cells(
    comparison: Comparison, category_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Count pairs by feature values: once per changed column, and once with a null ``column_name`` for row totals."""

    def change_sql(name: str) -> str:
        candidates = _candidate_rewrites_sql(
            name, comparison.type_of(name), name in category_cols
        )
        return f"if({differs(name)}, struct({literal(name)} AS column_name, {candidates} AS readings), NULL)"

    def predicate_label_sql(name: str, alias: str) -> str:
        text = as_text(alias, comparison.type_of(name))
        return f"concat({literal(name)}, coalesce(concat(' = ', quote({text})), ' is null'))"

    category_aliases = {name: f"category_{i}" for i, name in enumerate(category_cols)}
    changes = f"if({LEFT_ROW} = {RIGHT_ROW}, array(), array_compact({array_of(map(change_sql, comparison.values))}))"
    key_hash, _ = digest_hash_exprs(comparison.rows.schema, comparison.keys)
    return (
        unambiguous_pairs(comparison)
        .selectExpr(
            *(
                f"{left_value(name)} AS {alias}"
                for name, alias in category_aliases.items()
            ),
            f"{to_year_month(left_value(time_col))} AS month",
            f"pmod({key_hash}, {_HOLDOUT_MODULUS}) = 0 AS is_held_out",
            f"inline(concat({changes}, array(NULL)))",
        )
        .groupBy(*category_aliases.values(), "month", "column_name", "readings")
        .agg(
            *exprs(
                "count_if(NOT is_held_out) AS learned",
                "count_if(is_held_out) AS held_out",
            )
        )
        .withColumn(
            "traits",
            F.expr(
                f"CAST({array_of(starmap(predicate_label_sql, category_aliases.items()))} AS array<string>)"
            ),
        )
        .drop(*category_aliases.values())
    )


def _assign_rewrites(cells: DataFrame, min_support: int) -> DataFrame:
    """Assign each change its most frequent candidate rewrite, or "changed otherwise" if none meets ``min_support``."""
    candidates = cells.withColumn("rewrite", F.explode("readings"))
    support = candidates.groupBy("column_name", "rewrite").agg(
        F.sum("learned").alias("support")
    )
    best_rewrites = (
        null_safe_lookup(
            candidates,
            support.where(f"support >= {min_support}"),
            ["column_name", "rewrite"],
            "inner",
        )
        .groupBy("column_name", "readings")
        .agg(F.expr("min_by(rewrite, struct(-support, rewrite)) AS rewrite"))
    )
    rewrite_expr = "if(column_name IS NULL, NULL, coalesce(rewrite, 'changed otherwise')) AS rewrite"
    return (
        null_safe_lookup(cells, best_rewrites, ["column_name", "readings"])
        .groupBy("traits", "month", "column_name", F.expr(rewrite_expr))
        .agg(*exprs("sum(learned) AS learned", "sum(held_out) AS held_out"))
    )


def _explode_conditions(
    cells: DataFrame, num_category_cols: int, time_col: str, months: list[str]
) -> DataFrame:
    """Explode each cell into one row per ``condition`` it satisfies; ``width`` is the number of predicates."""
    later_months = f"CAST({array_of(map(literal, months[1:]))} AS array<string>)"
    since_labels = f"transform(filter({later_months}, start -> start <= month), start -> concat(' since ', start))"
    periods = f"transform(array_append({since_labels}, concat(' in ', month)), period -> concat({literal(time_col)}, period))"
    predicate_arrays = [
        *(f"array(traits[{i}])" for i in range(num_category_cols)),
        f"array_compact({periods})",
    ]
    aliases = [f"part_{i}" for i in range(len(predicate_arrays))]
    predicates = f"array_compact({array_of(aliases)})"
    return cells.selectExpr(
        "*",
        *(
            f"explode(concat({array_expr}, array(NULL))) AS {alias}"
            for array_expr, alias in zip(predicate_arrays, aliases)
        ),
    ).selectExpr(
        *cells.columns,
        f"array_join({predicates}, ' and ') AS condition",
        f"size({predicates}) AS width",
    )


def _score_rules(counts: DataFrame, min_support: int) -> DataFrame:
    """Score rules by ``gain``: the penalized log-likelihood gain from fitting a separate rate for the condition."""
    condition_totals = counts.where("column_name IS NULL").selectExpr(
        "condition", "hits AS matching_rows", "held_out_hits AS held_out_rows"
    )
    grand_total = condition_totals.where("condition = ''").first()
    total_rows = f"{grand_total.matching_rows if grand_total else 0}L"
    rewrite_totals = counts.where("condition = ''").selectExpr(
        "column_name", "rewrite", "hits AS all_hits"
    )

    def log_likelihood_sql(hits: str, rows: str) -> str:
        outcomes = (hits, f"({rows}) - ({hits})")
        return (
            "("
            + " + ".join(
                f"coalesce(({n}) * ln(try_divide({n}, {rows})), 0)" for n in outcomes
            )
            + ")"
        )

    split_log_likelihood = f"{log_likelihood_sql('hits', 'matching_rows')} + {log_likelihood_sql('all_hits - hits', f'{total_rows} - matching_rows')}"
    supported = counts.where(
        f"column_name IS NOT NULL AND hits >= {max(min_support, 1)}"
    )
    return (
        null_safe_lookup(
            null_safe_lookup(supported, condition_totals, ["condition"]),
            rewrite_totals,
            ["column_name", "rewrite"],
        )
        .selectExpr(
            "condition",
            "width",
            "column_name",
            "rewrite",
            "matching_rows",
            "hits / matching_rows AS confidence",
            f"(hits / matching_rows) / (all_hits / {total_rows}) AS lift",
            "try_divide(held_out_hits, held_out_rows) AS held_out_confidence",
            f"{split_log_likelihood} - {log_likelihood_sql('all_hits', total_rows)} - {_CONDITION_COST} * width AS gain",
        )
        .where("width = 0 OR (lift > 1 AND gain > 0)")
    )
