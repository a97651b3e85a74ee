"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edited,
    jaccard,
    random_words,
    random_text,
    get_shingles,
    find_component_roots,
)
from tests.support import assert_rows, create_df
from twinsift.llm import set_clusters
from twinsift.llm.arrays import Ragged
from twinsift.llm.minhash import MinHashConfig
from twinsift.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from twinsift.llm.set_overlaps import compute_intersection_sizes


def brute_force_groups(rows: list[tuple], config: MinHashConfig) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, config.shingle_words) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard(shingles[a], shingles[b]) >= config.exact_threshold
    ]
    roots = find_component_roots(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_overlapping_sets(
    num_pairs: int, shared: int, own: int
) -> tuple[Ragged, Ragged]:
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, shared + 2 * own), dtype=np.uint64
    )
    sizes = np.full(num_pairs, shared + own)
    return Ragged.of_lengths(elements[:, :-own].ravel(), sizes), Ragged.of_lengths(
        elements[:, own:].ravel(), sizes
    )


def test_min_max_signatures_give_unbiased_jaccard_estimate_with_lower_variance():
    left, right = map(
        MinHashConfig(permutations=32).signatures,
        make_overlapping_sets(20_000, shared=2, own=1),
    )
    estimates = (left == right).mean(axis=(0, 1))
    assert (left == right).mean(axis=(1, 2)) == pytest.approx([0.5, 0.5], abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 64


def test_lsh_false_negative_rate_at_threshold_is_within_max_miss():
    config = MinHashConfig(permutations=28, max_miss=1e-3)
    left, right = map(config.band_keys, make_overlapping_sets(50_000, shared=40, own=5))
    assert config.band_rows == 4 and (left != right).all(axis=1).mean() <= 1e-3


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"shingle_words": 0}, {"permutations": 1}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MinHashConfig(**options)


@given(st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=8), st.integers(1, 7))
def test_intersection_sizes_are_exact_for_rare_and_frequent_elements(sets, repeats):
    sets *= repeats
    ragged_sets = Ragged.of_lengths(
        np.array([element for row in sets for element in row], np.uint64),
        list(map(len, sets)),
    )
    expected = [
        [len(left & right) * (i < j) for j, right in enumerate(sets)]
        for i, left in enumerate(sets)
    ]
    assert compute_intersection_sizes(ragged_sets).tolist() == expected


def test_clusters_match_brute_force(spark, small_batches):
    words = random_words(1, 400)
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 6)
    ]
    at_and_below_threshold = [
        random_text(2, 22),
        random_text(2, 19),
        random_text(3, 22),
        random_text(3, 18),
    ]
    variants = [
        edited(random_text(10 + seed % 8, 120), seed, seed % 5) for seed in range(80)
    ]
    edge_cases = [None, "", " \n", "One", "oNE\t", "one two", "one two one", "É", "é"]
    edge_cases += [random_text(4, 60_000), edited(random_text(4, 60_000), 0, 9)]
    rows = [
        (1_000 - 7 * index, text)
        for index, text in enumerate(
            sliding_windows + at_and_below_threshold + variants + edge_cases
        )
    ]
    config = MinHashConfig(shingle_words=3, threshold=0.85)
    assert_rows(
        cluster_near_duplicates(create_df(spark, DOCUMENTS_SCHEMA, rows), config),
        brute_force_groups(rows, config),
    )


@pytest.mark.parametrize("block_members", [2, 16])
def test_splitting_large_buckets_preserves_clusters(
    spark, small_batches, block_members
):
    borderline = [edited(random_text(1, 150), seed, 2) for seed in range(90)]
    templated = [
        f"{random_text(2, 100)} {random_text(100 + seed, 18)}" for seed in range(90)
    ]
    extended = [text + " more" for text in templated[:20]]
    rows = list(
        enumerate(borderline + templated + extended + [random_text(3, 40)] * 200)
    )
    clusters_df = cluster_near_duplicates(
        create_df(spark, DOCUMENTS_SCHEMA, rows), block_members=block_members
    )
    assert_rows(clusters_df, brute_force_groups(rows, MinHashConfig()))


def test_verification_cost_is_linear_for_variants_and_templated_documents(
    spark, small_batches, monkeypatch
):
    """Variants match their base document but not each other; templated documents fall just below the threshold."""
    variants = [
        random_text(1, 150),
        *(edited(random_text(1, 150), seed, 3) for seed in range(600)),
    ]
    templated = [
        f"{random_text(2, 100)} {seed} {random_text(100 + seed, 12)}"
        for seed in range(600)
    ]
    original_verify = set_clusters._verified_links
    row_counts = []

    def count_and_verify(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(set_clusters, "_verified_links", count_and_verify)
    clusters_df = cluster_near_duplicates(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(variants + templated)),
        block_members=8,
    )
    assert_rows(
        clusters_df.select("component_id"),
        [(0,)] * 601 + [(doc_id,) for doc_id in range(601, 1201)],
    )
    block_row_count, tile_row_count = row_counts
    assert block_row_count < 5 * 1201 and tile_row_count == 0


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, small_batches):
    a, b = random_text(1, 30), random_text(2, 30)
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (None, a), (4, None), (5, None)]
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "'own' AS kept", "0 AS id", "*"
    )
    assert_rows(
        drop_near_duplicates(documents_df),
        [("own", 0, *row) for row in rows if row[0] not in (2, 3)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_near_duplicates(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    )
