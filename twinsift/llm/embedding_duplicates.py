"""Exact cosine-similarity clustering of embeddings using a subspace pigeonhole join.

1. Identical vectors are counted and deduplicated before the join. Members of a dense core (see ``vector_cores``) are
   also counted, and only probe points outside the cores.
2. Each block of rotated coordinates is range-joined on a grid within its share of the squared-distance budget (see
   ``subspace_grid``). This step shuffles only one-byte codes, and skewed cells are split into tiles.
3. Points that have a candidate in a cell are joined back to their full vectors, and the candidates are verified by
   cosine similarity in double precision. A pair is counted only in the first block that finds it.

No step emits pairs: tasks return the matched points, their link counts and a spanning forest. The join is exact, so
the number of comparisons still grows superlinearly with the row count, though as a shrinking fraction of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged, build_struct_list_array, union_components
from twinsift.llm.groups import map_groups
from twinsift.llm.subspace_grid import SubspaceGrid, to_padded_matrix
from twinsift.llm.vector_cores import NO_CORE, Cores
from twinsift.operators.graphs import connected_components
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.sources.frames import empty_frame
from twinsift.sources.scratch import written

# Approximate sample size for fitting cores and grid boundaries. These affect performance but not the result.
SAMPLE_ROWS = 2048
# Maximum total number of vector components on the build (host) side of a tile.
TILE_COMPONENTS = 1 << 21

_MATCH_RESULT_SCHEMA = "point long, first long, links long, joined_to long"
# A double uses eight times the memory of a one-byte code.
_CODES_PER_DOUBLE = 8


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    *,
    block_dims: int = 8,
    tile_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``(vec_id, embedding)`` row.

    Rows are linked if their cosine similarity is at least ``min_cosine``, with no false negatives. ``n_links`` counts
    a row's direct links. ``component_id`` is the smallest id in its connected component, and that row is kept. The
    other arguments only affect performance; ``tile_rows`` is derived from ``TILE_COMPONENTS`` by default.

    Null, empty and zero vectors, and vectors with null or non-finite components, are never linked. Vectors of
    different lengths are never linked to each other. Identical vectors are always linked, so duplicate rows count
    towards ``n_links``. Rows with the same id belong to the same component. A row with a null id has no links or
    component and is kept. Extra columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, not at {min_cosine}")
    if not 1 <= block_dims <= 32:
        raise ValueError(f"A block has 1 to 32 coordinates, not {block_dims}")
    [(_, input_type)] = embeddings.select("embedding").dtypes
    vector = F.col("embedding").cast(
        input_type if input_type == "array<float>" else "array<double>"
    )
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    content_hash = F.when(
        F.expr(is_valid), F.expr("struct(xxhash64(0, vector), xxhash64(1, vector))")
    )
    rows = rows.withColumn("content", content_hash)

    vector_counts = rows.groupBy("content", "vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    points = written(
        vector_counts.where("content IS NOT NULL").withColumn(
            "point", F.monotonically_increasing_id()
        )
    )
    members = written(
        null_safe_lookup(rows.drop("vector"), points.drop("vector"), ["content"]).drop(
            "content"
        )
    )
    matches = written(
        _findings(points.drop("content"), min_cosine, block_dims, tile_rows, seed)
    )

    edges = matches.selectExpr("first AS a", "joined_to AS b").unionByName(
        members.selectExpr("id AS a", "first AS b")
    )
    with_links = null_safe_lookup(
        members, matches.groupBy("point").agg(F.sum("links").alias("links")), ["point"]
    )
    return null_safe_lookup(
        with_links, connected_components(edges).toDF("id", "root"), ["id"]
    ).selectExpr(
        "id AS vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def _findings(
    points: DataFrame,
    min_cosine: float,
    block_dims: int,
    tile_rows: int | None,
    seed: int,
) -> DataFrame:
    """Return each matched ``point`` per core or tile, with its ``links`` count and a connected id (``joined_to``)."""
    num_points, dims = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if num_points < 2:
        return empty_frame(points.sparkSession, _MATCH_RESULT_SCHEMA)
    grid = SubspaceGrid.of(dims, block_dims, min_cosine, seed)
    sampled = (
        points.select("vector")
        .sample(min(SAMPLE_ROWS / num_points, 1.0), seed=0)
        .toArrow()
    )
    sample = _to_matrix(sampled["vector"].combine_chunks(), grid)
    tile_rows = tile_rows or TILE_COMPONENTS // grid.width
    cores = Cores.found_in(sample, min_cosine)
    # Target a cell load factor of two thirds so that few cells overflow into a second tile.
    non_core_sample = sample[cores.of(sample) == NO_CORE]
    grid = grid.fitted(
        grid.codes(non_core_sample),
        1.5 * num_points * len(non_core_sample) / len(sample) / tile_rows,
    )

    def encode_vectors(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, grid)
        is_full_length = vectors.value_lengths().to_numpy() == dims
        codes = Ragged.of_lengths(
            grid.codes(matrix).ravel(), np.full(len(matrix), grid.width)
        ).as_binary()
        fields = {
            "code": codes.cast(pa.binary()),
            "core": np.where(is_full_length, cores.of(matrix), NO_CORE),
        }
        return pa.record_batch(fields).to_struct_array()

    encoding = F.arrow_udf(encode_vectors, "struct<code: binary, core: long>")("vector")
    encoded = written(
        points.withColumn("place", encoding).select(
            "point", "first", "copies", "place.*"
        )
    )
    assignments = _assign_grid_cells(encoded, grid)
    candidates = written(
        _map_tiles(
            assignments,
            tile_rows,
            lambda tile: _filter_candidate_points(tile, grid),
            assignments.schema,
        ).distinct()
    )
    with_vectors = written(null_safe_lookup(candidates, points, ["point"], "inner"))
    verify_tile_rows = max(tile_rows // _CODES_PER_DOUBLE, 8)
    verified = _map_tiles(
        with_vectors,
        verify_tile_rows,
        lambda tile: _verify_candidates(tile, grid, min_cosine),
        _MATCH_RESULT_SCHEMA,
    )
    return verified.unionByName(
        _link_core_members(encoded.where(F.col("core") != NO_CORE))
    )


def _link_core_members(members: DataFrame) -> DataFrame:
    """Link each member to the rest of its core. The sample size bounds the number of cores to broadcast."""
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("first").alias("joined_to")
    )
    return members.join(F.broadcast(cores), "core").selectExpr(
        "point", "first", "rows - copies AS links", "joined_to"
    )


def _to_matrix(vectors: pa.Array, grid: SubspaceGrid) -> np.ndarray:
    return to_padded_matrix(Ragged.of_lists(vectors, 0), grid.width)


def _unpack_codes(column: pa.Array) -> np.ndarray:
    return Ragged.of_texts(column).values.view(np.int8).reshape(len(column), -1)


def _assign_grid_cells(encoded: DataFrame, grid: SubspaceGrid) -> DataFrame:
    """Replicate each point to every ``block`` and ``cell`` it probes, flagging its home cells with ``is_home``."""

    def list_cells(codes: pa.Array, cores: pa.Array) -> pa.Array:
        by_block = [
            grid.cells(_unpack_codes(codes), block, cores.to_numpy() != NO_CORE)
            for block in grid.blocks
        ]
        blocks = np.repeat(grid.blocks, [len(rows) for rows, _, _ in by_block])
        rows, cells, is_home = map(np.concatenate, zip(*by_block))
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(codes) + 1))
        return build_struct_list_array(
            offsets, block=blocks[order], cell=cells[order], is_home=is_home[order]
        )

    cells_udf = F.arrow_udf(
        list_cells, "array<struct<block: long, cell: long, is_home: boolean>>"
    )
    return encoded.select("point", "code", F.inline(cells_udf("code", "core")))


def _map_tiles(
    assignments: DataFrame,
    tile_rows: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
) -> DataFrame:
    """Apply ``func`` per tile, pairing a shard of a cell's home points (hosts) with one of all its points (guests)."""

    def process_tiles(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return (func(batch[start:end]) for start, end in pairwise(offsets))

    shard_counts = assignments.groupBy("block", "cell").agg(
        F.expr(f"ceil(count_if(is_home) / {tile_rows}) AS host_shares"),
        F.expr(f"ceil(count(*) / {4 * tile_rows}) AS guest_shares"),
    )
    host_tiles = "transform(sequence(0L, guest_shares - 1), share -> host_share * guest_shares + share)"
    guest_tiles = "transform(sequence(0L, host_shares - 1), share -> share * guest_shares + guest_share)"
    tiles = (
        null_safe_lookup(
            assignments,
            broadcast_if_small(written(shard_counts.where("host_shares > 0"))),
            ["block", "cell"],
            "inner",
        )
        .withColumns(
            {
                f"{role}_share": F.pmod(F.xxhash64("point"), f"{role}_shares")
                for role in ("host", "guest")
            }
        )
        .withColumn(
            "tile",
            F.expr(
                f"explode(if(is_home, array_union({host_tiles}, {guest_tiles}), {guest_tiles}))"
            ),
        )
        .selectExpr(
            *assignments.columns,
            "tile",
            "is_home AND tile div guest_shares = host_share AS is_host",
            "tile % guest_shares = guest_share AS is_guest",
        )
    )
    return map_groups(tiles, ["block", "cell", "tile"], process_tiles, schema)


def _iter_candidate_pairs(
    tile: pa.RecordBatch, grid: SubspaceGrid
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run the range join on one tile. A pair of home points appears once, with the lower point id on the probe side."""
    probe_rows, build_rows = (
        np.flatnonzero(tile[role]) for role in ("is_guest", "is_host")
    )
    home_ids = np.where(tile["is_home"], tile["point"], -1)
    for a, b, is_candidate in grid.candidates(
        _unpack_codes(tile["code"]), tile["block"][0].as_py(), probe_rows, build_rows
    ):
        yield a, b, is_candidate & (home_ids[a, None] < home_ids[b])


def _filter_candidate_points(
    tile: pa.RecordBatch, grid: SubspaceGrid
) -> pa.RecordBatch:
    has_candidate = np.zeros(len(tile), bool)
    for a, b, is_candidate in _iter_candidate_pairs(tile, grid):
        has_candidate[a] |= is_candidate.any(axis=1)
        has_candidate[b] |= is_candidate.any(axis=0)
    return tile.filter(has_candidate).drop_columns(["tile", "is_host", "is_guest"])


def _verify_candidates(
    tile: pa.RecordBatch, grid: SubspaceGrid, min_cosine: float
) -> pa.RecordBatch:
    matrix = _to_matrix(tile["vector"], grid)
    sizes = tile["vector"].value_lengths().to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for a, b, is_candidate in _iter_candidate_pairs(tile, grid):
        cosines = matrix[a] @ matrix[b].T / np.outer(norms[a], norms[b])
        is_match = is_candidate & (cosines >= min_cosine) & (sizes[a, None] == sizes[b])
        link_counts[a] += np.einsum("ij,j->i", is_match, copies[b])
        link_counts[b] += np.einsum("ij,i->j", is_match, copies[a])
        rows, columns = np.nonzero(is_match & (roots[a, None] != roots[b]))
        roots = union_components(roots, a[rows], b[columns])

    ids = tile["first"].to_numpy()
    matched_rows = np.flatnonzero(link_counts)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    fields = {
        "point": tile["point"].to_numpy(),
        "first": ids,
        "links": link_counts,
        "joined_to": min_ids[roots],
    }
    return pa.record_batch(
        {name: values[matched_rows] for name, values in fields.items()}
    )
