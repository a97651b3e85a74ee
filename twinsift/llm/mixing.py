"""Mix sources to target weights with token-level precision using subset-sum fitting.

Each source is repeated in full as many times as its target allows. To fill the remainder, its documents are counted
by exact length, a bounded knapsack sets a quota per length, and seeded sampling selects the documents. Only counts
and sampling keys are shuffled; documents are never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.operators.ordered import with_running_totals
from twinsift.sources.scratch import written

# Budgets up to this size use only the knapsack solver. Larger ones are first allocated proportionally across lengths.
KNAPSACK_TOKENS = 1 << 15


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted in code point order and nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(weights))[source_index % len(weights)])
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    token_count: Column,
    *,
    budget_share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``token_count`` gives each document's length. A budget of ``budget_share`` times the total token count is split
    across sources by ``weights`` (``source``, ``weight``). Each ``target`` is capped at ``max_copies`` times the
    ``source_size``, and the excess is redistributed to the other sources. Adds the ``copies``, ``target`` and
    ``source_size`` columns, replacing any existing columns with those names.

    Null is treated as a regular source; sources without a positive weight get no tokens. Null or negative token counts
    are treated as 0, and such documents are included only in full repeats of their source. Sampling depends only on
    ``doc_id`` and the seed, so it is deterministic. Rows with the same id (including null), source and token count are
    sampled together, so the duplicates can overshoot the target. Empty input produces empty output.
    """
    tokens = F.greatest(token_count.cast("long"), F.lit(0))
    sampling_key = F.xxhash64(F.lit(seed), "doc_id")
    candidates = written(
        documents.select("source", tokens.alias("tokens"), sampling_key.alias("ticket"))
    )
    length_counts = written(
        candidates.groupBy("source", "tokens").agg(F.count("*").alias("documents"))
    )

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("tokens")
        source_size = histogram["source_size"][0].as_py()
        target = histogram["target"][0].as_py()
        repeats, remainder = divmod(round(target), max(source_size, 1))
        quotas = fit_budget(
            histogram["tokens"].to_numpy(),
            histogram["documents"].to_numpy(),
            remainder,
            seed,
        )
        return histogram.append_column(
            "repeats", [np.full(len(quotas), repeats)]
        ).append_column("quota", [quotas])

    with_targets = null_safe_lookup(
        length_counts,
        _compute_token_targets(length_counts, weights, budget_share, max_copies),
        ["source"],
    )
    schema = with_targets.selectExpr(
        "*", "bigint(NULL) AS repeats", "bigint(NULL) AS quota"
    ).schema
    quotas = written(
        with_targets.groupBy("source").applyInArrow(compute_source_quotas, schema)
    )
    sampling_rules = broadcast_if_small(
        written(
            null_safe_lookup(
                quotas,
                _compute_sampling_cutoffs(candidates, quotas),
                ["source", "tokens"],
            )
        )
    )

    keyed_rows = documents.select(
        F.struct("*").alias("row"),
        "source",
        tokens.alias("tokens"),
        sampling_key.alias("ticket"),
    )
    plan_exprs = {
        "source_size": "source_size",
        "target": "target",
        "copies": "repeats + if(ticket <= last_ticket, 1, 0)",
    }
    input_cols = (
        f"row.{name}" for name in quote_identifiers(documents.drop(*plan_exprs).columns)
    )
    plan = null_safe_lookup(keyed_rows, sampling_rules, ["source", "tokens"])
    return plan.selectExpr(
        *input_cols, *(f"{expr} AS {name}" for name, expr in plan_exprs.items())
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row from ``plan_mix`` ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.where("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(0L, copies - 1))")
    )


def _compute_token_targets(
    length_counts: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute token targets by water-filling over one row per source.

    Sources reach their cap in order of size per unit weight. For each source, assuming that all earlier sources are
    capped gives a candidate level (tokens per unit weight) for the rest. The actual level is the highest candidate.
    """
    sizes = length_counts.groupBy("source").agg(
        F.expr("sum(tokens * documents) AS source_size")
    )
    valid_weights = weights.where("weight > 0 AND weight < double('inf')")
    with_weights = null_safe_lookup(
        sizes,
        valid_weights.groupBy("source").agg(F.expr("double(max(weight)) AS weight")),
        ["source"],
    )
    order_by = "ORDER BY source_size / weight NULLS LAST, source"
    budget = f"{float(budget_share)!r}D * sum(source_size) OVER ()"
    allocated = f"{max_copies} * (sum(source_size) OVER ({order_by}) - source_size)"
    remaining_weight = f"sum(weight) OVER ({order_by} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return with_weights.selectExpr(
        "*", f"({budget} - {allocated}) / {remaining_weight} AS level"
    ).selectExpr(
        "source",
        "source_size",
        f"least(double({max_copies} * source_size), coalesce(weight * max(level) OVER (), 0)) AS target",
    )


def _compute_sampling_cutoffs(candidates: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the highest selected sampling key (``ticket``) per source and length. Groups may be arbitrarily large."""
    keys = ["source", "tokens"]
    positive_quotas = broadcast_if_small(
        quotas.where("quota > 0").select(*keys, "quota")
    )
    ranked = with_running_totals(
        null_safe_lookup(candidates, positive_quotas, keys, "inner"),
        keys,
        ["ticket"],
        {"rank": "1"},
    )
    return ranked.where("rank = quota").select(
        *keys, F.col("ticket").alias("last_ticket")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return a document quota per length, up to ``counts``, so that the total length is closest to ``budget``.

    All lengths are sampled at about the same rate, so the mix preserves the source's length distribution. Only about
    the last ``KNAPSACK_TOKENS`` go to the knapsack solver, which bounds its table size regardless of the budget.
    """
    rng = np.random.default_rng(seed % 2**64)
    quotas = np.zeros(len(lengths), np.int64)
    proportional_budget = budget - KNAPSACK_TOKENS - int(lengths.max(initial=0))
    if proportional_budget > 0:
        ideal_quotas = np.where(
            lengths > 0,
            counts * min(proportional_budget / max(int(lengths @ counts), 1), 1),
            0,
        )
        quotas = ideal_quotas.astype(np.int64)
        # Randomized rounding: round each quota up with probability equal to its fractional part, within the budget.
        fractional = np.flatnonzero(ideal_quotas > quotas)
        round_up_order = fractional[
            np.argsort(
                rng.random(len(fractional)) / (ideal_quotas - quotas)[fractional]
            )
        ]
        quotas[
            round_up_order[
                np.cumsum(lengths[round_up_order])
                <= proportional_budget - lengths @ quotas
            ]
        ] += 1
    return quotas + _bounded_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas), rng
    )


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts per length for the reachable sum closest to ``budget``. Ties go to the lower sum."""
    table_size = budget + min(budget, int(lengths.max(initial=0))) + 1
    items = [
        (length_index, quantity)
        for length_index in np.flatnonzero(lengths).tolist()
        for quantity in _binary_parts(
            min(counts[length_index], (table_size - 1) // lengths[length_index])
        )
    ]
    rng.shuffle(items)
    reachable = np.zeros(table_size, bool)
    last_item = np.zeros(table_size, np.int32)
    reachable[0] = True
    for item_index, (length_index, quantity) in enumerate(items):
        if reachable[budget]:
            break
        item_size = lengths[length_index] * quantity
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros(len(lengths), np.int64)
    while total:
        length_index, quantity = items[last_item[total]]
        selected_counts[length_index] += quantity
        total -= lengths[length_index] * quantity
    return selected_counts


def _binary_parts(count: int) -> Iterator[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, so that every number up to ``count`` is a subset sum."""
    part = 1
    while count > 0:
        yield min(part, count)
        count, part = count - part, 2 * part
