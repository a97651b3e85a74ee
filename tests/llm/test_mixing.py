"""Test source mixing: the knapsack solver against exhaustive search, and targets against iterative redistribution."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import random_text, split_words
from tests.support import assert_rows, data_folder, create_df
from twinsift.llm import mixing, queries, recipe
from twinsift.llm.corpus import read_corpus_table
from twinsift.llm.words import word_count

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (budget - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        targets = {source: budget_per_weight * weights[source] for source in uncapped}
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), max_size=5),
    st.integers(0, 400),
)
def test_fit_budget_finds_closest_subset_sum(histogram, budget):
    subset_sums = {0}
    for length, count in histogram.items():
        subset_sums = {
            total + length * num_selected
            for total in subset_sums
            for num_selected in range(count + 1)
        }
    lengths = np.array(list(histogram), np.int64)
    counts = np.array(list(histogram.values()), np.int64)
    quotas = mixing.fit_budget(lengths, counts, budget)
    assert ((0 <= quotas) & (quotas <= counts)).all()
    assert abs(lengths @ quotas - budget) == min(
        abs(total - budget) for total in subset_sums
    )


@pytest.mark.parametrize("most_documents", [3, 10**9])
def test_fit_budget_meets_large_budget_exactly_with_proportional_quotas(most_documents):
    lengths = np.arange(1, 20_000, 3)
    counts = np.random.default_rng(0).integers(1, most_documents, len(lengths))
    budget = int(lengths @ counts) * 2 // 5
    quotas = mixing.fit_budget(lengths, counts, budget)
    assert lengths @ quotas == budget and (quotas <= counts).all()
    for bucket in np.array_split(np.arange(len(lengths)), 4):
        assert quotas[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.4, abs=0.03
        )


def test_source_mix_meets_every_target(spark):
    folder = data_folder("sf0.01")
    docs_by_id = {
        row.doc_id: row
        for row in read_corpus_table(spark, folder, "documents").collect()
    }
    mix_rows = queries.source_mix(spark, folder).collect()
    assert_rows(
        [row[:2] for row in mix_rows],
        [(doc_id, len(split_words(row.text))) for doc_id, row in docs_by_id.items()],
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in mix_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row in mix_rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and abs(sampled_sizes[row.source] - row.target) <= 0.5
        )


def test_sampling_equal_length_documents_depends_only_on_seed(spark, small_batches):
    rows = [(doc_id, "hot", 10) for doc_id in range(3_000)]

    def sample_ids(rows: list, seed: int) -> set[int]:
        docs_df = create_df(spark, SIZED_DOCS_SCHEMA, rows)
        weights_df = create_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0)])
        plan_df = mixing.plan_mix(
            docs_df,
            weights_df,
            F.col("size"),
            budget_share=0.3,
            max_copies=1,
            seed=seed,
        )
        return {row.doc_id for row in mixing.apply_mix(plan_df).collect()}

    selected_ids = sample_ids(rows, 0)
    assert len(selected_ids) == 900 and selected_ids == sample_ids(
        random.Random(0).sample(rows, len(rows)), 0
    ) != sample_ids(rows, 1)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = create_df(
        spark,
        "source string",
        [("a",), (None,), ("\U0001f600",), ("～",), ("B",), ("a",)],
    )
    assert_rows(
        mixing.assign_cyclic_weights(sources_df, (5, 2, 1)),
        [("B", 5), ("a", 2), ("～", 1), ("\U0001f600", 5), (None, 2)],
    )


def test_handles_nulls_long_texts_duplicate_rows_and_column_name_collisions(
    spark, small_batches
):
    rows = [
        (1, None, random_text(1, 100_000)),
        (2, None, None),
        (3, "mute", ""),
        (4, "unweighed", "z"),
    ]
    docs_df = create_df(
        spark,
        "doc_id long, source string, text string",
        rows + [(None, "a", "x y")] * 2,
    )
    docs_df = docs_df.selectExpr("*", "7 AS tokens", "8 AS copies")
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [(None, 1.0), ("a", 1.0), ("mute", 1.0), ("unweighed", None), ("absent", 9.0)],
    )
    plan_df = mixing.plan_mix(
        docs_df, weights_df, word_count("text"), budget_share=5, max_copies=2
    )
    assert_rows(
        plan_df.select("doc_id", "tokens", "source_size", "target", "copies"),
        [
            (1, 7, 100_000, 2e5, 2),
            (2, 7, 100_000, 2e5, 2),
            (3, 7, 0, 0.0, 0),
            (4, 7, 1, 0.0, 0),
        ]
        + [(None, 7, 4, 8.0, 2)] * 2,
    )


def test_empty_input_returns_empty_mix_plan(spark):
    assert (
        recipe.plan_source_mix(
            create_df(spark, SIZED_DOCS_SCHEMA, []), F.col("size")
        ).collect()
        == []
    )
