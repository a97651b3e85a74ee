"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import find_component_roots
from tests.support import INF, NAN, assert_rows, create_df
from twinsift.llm.embedding_duplicates import cluster_embeddings
from twinsift.llm.subspace_grid import SubspaceGrid

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each input vector, return a random unit vector with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_block_distances_stay_within_budget_when_distance_is_split_evenly():
    grid = SubspaceGrid.of(64, 8, 0.95, seed=0)
    rng = np.random.default_rng(0)
    blocks = rotate_vectors(rng.normal(size=(8 * 2_000, 8)), 1, rng)
    unrotated = (
        part.reshape(-1, 64) @ np.linalg.inv(grid.rotation)
        for part in (blocks, rotate_vectors(blocks, 0.95, rng))
    )
    left_codes, right_codes = (
        grid.codes(vectors).astype(int).reshape(-1, 8) for vectors in unrotated
    )
    squared_distances = np.square(left_codes - right_codes).sum(axis=1)
    assert (
        0.85 * grid.budget < np.median(squared_distances)
        and squared_distances.max() <= grid.budget
    )


@pytest.mark.parametrize(
    ("dims", "block_dims", "tile_rows"), [(64, 8, 4096), (64, 8, 40), (10, 4, 8)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, small_batches, dims, block_dims, tile_rows
):
    rng = np.random.default_rng(dims)
    base_vectors = rng.normal(size=(150, dims))
    large_cluster = rotate_vectors(np.repeat(base_vectors[:1], 150, axis=0), 0.974, rng)
    centres = np.vstack(
        [base_vectors[1:3], rotate_vectors(base_vectors[1:2], 0.93, rng)]
    )
    dense_clusters = np.vstack(
        [
            rotate_vectors(np.repeat(centres, 12, axis=0), cosine, rng)
            for cosine in (0.999, 0.988, 0.97)
        ]
    )
    above_threshold = rotate_vectors(base_vectors[:80], 0.95 + 1e-9, rng)
    below_threshold = rotate_vectors(base_vectors[70:], 0.95 - 1e-9, rng)
    duplicates = np.repeat(
        np.vstack([above_threshold[:3], dense_clusters[:1]]), 20, axis=0
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                large_cluster,
                dense_clusters,
                3 * above_threshold,
                below_threshold,
                duplicates,
            ]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert_rows(
        cluster_embeddings(
            create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)),
            block_dims=block_dims,
            tile_rows=tile_rows,
        ),
        [
            (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
            for vec_id, root in roots.items()
        ],
    )


def test_counts_edges_in_large_dense_cluster_without_comparing_all_pairs(spark):
    cluster_df = spark.range(100_000).selectExpr(
        "id AS vec_id", "array(1, 2, id / 1e6, 3, -id / 1e7) AS embedding"
    )
    result_df = cluster_embeddings(
        cluster_df.union(
            create_df(spark, EMBEDDINGS_SCHEMA, [(-1, [3.0, 0.0, 2.0, 0.0, 1.0])])
        )
    )
    assert_rows(
        result_df.groupBy("component_id", "n_links").count(),
        [(0, 99_999, 100_000), (-1, 0, 1)],
    )


def test_handles_edge_case_vectors_duplicate_rows_and_column_name_collisions(
    spark, small_batches
):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "0 AS vector", "0 AS id"
    )
    assert_rows(
        cluster_embeddings(embeddings_df),
        [
            (1, 2, 1, True),
            (2, 2, 1, False),
            (2, 2, 1, False),
            (3, 0, 3, True),
            (None, 0, None, True),
        ]
        + [(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
