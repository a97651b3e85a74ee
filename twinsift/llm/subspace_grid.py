"""Rotation, quantisation and grid partitioning for the subspace pigeonhole similarity join.

Unit vectors with a cosine similarity of at least t have a squared distance of at most 2 - 2t. That distance is the sum
of the squared distances in m coordinate blocks, so at least one block contributes no more than 1/m of it. A random
rotation first distributes the variance evenly, so that every block is a selective filter.

Rotated coordinates are quantised to int8, and the distance threshold is increased to cover the rounding error. These
codes are cheap to shuffle and all arithmetic on them is exact, so every task agrees on which block emits a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from twinsift.llm.arrays import Ragged, ranges

# Codes cover +/- _CODE_SPAN standard deviations. Clipping larger values is safe because it can only reduce distances.
_MAX_CODE, _CODE_SPAN = 127, 3
_HOSTS_PER_LEAF, _GUESTS_AT_ONCE = 192, 2048


def to_padded_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, each scaled by a power of two so squares don't over- or underflow."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


@dataclass(frozen=True)
class SubspaceGrid:
    """A spatial grid over each coordinate block of the rotated, quantised vectors.

    ``budget`` is the squared distance threshold per block, in quantised units.
    ``edges[block][axis]`` holds the bin edges along one axis, from negative to positive infinity.
    """

    rotation: np.ndarray
    block_dims: int
    budget: int
    edges: tuple[tuple[np.ndarray, ...], ...] = ()

    @classmethod
    def of(
        cls, dims: int, block_dims: int, min_cosine: float, seed: int
    ) -> SubspaceGrid:
        """Create the rotation and threshold for vectors of up to ``dims`` dimensions. Call ``fitted`` to add cells."""
        num_blocks = math.ceil(dims / block_dims)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed % 2**64).normal(
                size=(num_blocks * block_dims,) * 2
            )
        )
        scale = _MAX_CODE / _CODE_SPAN * math.sqrt(len(rotation))
        radius = scale * math.sqrt(
            (2 - 2 * min_cosine) / num_blocks
        ) + 1.001 * math.sqrt(block_dims)
        return cls(rotation * scale, block_dims, math.ceil(radius**2))

    @property
    def width(self) -> int:
        """The number of dimensions, padded to a multiple of ``block_dims``."""
        return len(self.rotation)

    @property
    def blocks(self) -> range:
        """The block indices."""
        return range(self.width // self.block_dims)

    def codes(self, matrix: np.ndarray) -> np.ndarray:
        """Normalise and rotate the vectors, then quantise each coordinate to int8."""
        rotated = matrix @ self.rotation / np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.rint(rotated).clip(-_MAX_CODE, _MAX_CODE).astype(np.int8)

    def part(self, codes: np.ndarray, block: int) -> np.ndarray:
        """Return the coordinates of one block."""
        return codes[:, block * self.block_dims : (block + 1) * self.block_dims].astype(
            np.float32
        )

    def fitted(self, sample: np.ndarray, min_cells: float) -> SubspaceGrid:
        """Return a grid that splits each block into at least ``min_cells`` cells at quantiles of the sampled codes.

        The choice of bin edges does not affect which pairs are found.
        """
        bins_per_axis = [1] * self.block_dims
        while math.prod(bins_per_axis) < min_cells:
            bins_per_axis[bins_per_axis.index(min(bins_per_axis))] += 1

        def compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
            return np.unique(
                [
                    -np.inf,
                    *np.sort(values)[len(values) * np.arange(1, num_bins) // num_bins],
                    np.inf,
                ]
            )

        block_samples = (self.part(sample, block).T for block in self.blocks)
        return replace(
            self,
            edges=tuple(
                tuple(map(compute_bin_edges, axes, bins_per_axis))
                for axes in block_samples
            ),
        )

    def cells(
        self, codes: np.ndarray, block: int, is_probe_only: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign rows to grid cells, returning row indices, cell ids and a flag marking each row's primary cell.

        A row goes to the cell containing it (its primary cell) and to every higher-numbered cell within the distance
        threshold, so nearby points in different cells are compared once, in the higher cell. A probe-only row has no
        primary cell and goes to every cell in range, so it is compared with all nearby points that are not probe-only.
        """
        rows, remaining_budget = np.arange(len(codes)), np.full(
            len(codes), float(self.budget)
        )
        cells, primary_cells = np.zeros((2, len(codes)), np.int64)
        for values, edges in zip(
            self.part(codes, block).T.astype(np.float64), self.edges[block]
        ):
            primary_cells = primary_cells * len(edges) + np.searchsorted(
                edges, values, "right"
            )
            min_bin, max_bin = (
                np.searchsorted(
                    edges, values[rows] + sign * np.sqrt(remaining_budget), "right"
                )
                for sign in (-1, 1)
            )
            bins = ranges(min_bin, max_bin - min_bin + 1)
            rows, cells, remaining_budget = (
                np.repeat(column, max_bin - min_bin + 1)
                for column in (rows, cells, remaining_budget)
            )
            distances = np.maximum(
                np.maximum(edges[bins - 1] - values[rows], values[rows] - edges[bins]),
                0,
            )
            cells, remaining_budget = cells * len(edges) + bins, np.maximum(
                remaining_budget - distances**2, 0
            )
        primary_cells[is_probe_only] = -1
        keep_mask = cells >= primary_cells[rows]
        return (
            rows[keep_mask],
            cells[keep_mask],
            (cells == primary_cells[rows])[keep_mask],
        )

    def candidates(
        self,
        codes: np.ndarray,
        block: int,
        probe_rows: np.ndarray,
        build_rows: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Range-join ``probe_rows`` to ``build_rows``, yielding batches of probe rows, build rows and a pair mask.

        A pair is emitted if this is the first block in which it is within the distance threshold, and its total
        squared distance is within the combined threshold of all blocks.
        """
        points = self.part(codes, block)
        total_budget = len(self.blocks) * self.budget
        probe_matrix, build_matrix = _augment_for_distances(points)
        for probes, leaf in _split_into_kd_leaves(
            points, probe_rows, build_rows, self.budget
        ):
            probes, leaf, pair_mask = _drop_unpaired_points(
                probes,
                leaf,
                probe_matrix.take(probes, axis=0) @ build_matrix[leaf].T <= self.budget,
            )
            within_total = _within_distance_mask(
                codes[probes].astype(float), codes[leaf].astype(float), total_budget
            )
            probes, leaf, pair_mask = _drop_unpaired_points(
                probes, leaf, pair_mask & within_total & (probes[:, None] != leaf)
            )
            for prev_block in range(block):
                if len(probes):
                    already_matched = _within_distance_mask(
                        self.part(codes[probes], prev_block),
                        self.part(codes[leaf], prev_block),
                        self.budget,
                    )
                    probes, leaf, pair_mask = _drop_unpaired_points(
                        probes, leaf, pair_mask & ~already_matched
                    )
            if len(probes):
                yield probes, leaf, pair_mask


def _split_into_kd_leaves(
    points: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    max_sq_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the build rows into k-d tree leaves, yielding each with batches of probe rows near its bounding box."""
    if not len(probe_rows) or not len(build_rows):
        return
    build_points = points.take(build_rows, axis=0)
    probe_points = points.take(probe_rows, axis=0)
    box_min = build_points.min(axis=0)
    box_max = build_points.max(axis=0)
    probe_points -= probe_points.clip(box_min, box_max)
    probe_rows = probe_rows[
        np.einsum("ij,ij->i", probe_points, probe_points) <= max_sq_distance
    ]
    if len(build_rows) <= _HOSTS_PER_LEAF:
        for start in range(0, len(probe_rows), _GUESTS_AT_ONCE):
            yield probe_rows[start : start + _GUESTS_AT_ONCE], build_rows
    else:
        for half in np.array_split(
            build_rows[np.argsort(build_points[:, np.argmax(box_max - box_min)])], 2
        ):
            yield from _split_into_kd_leaves(points, probe_rows, half, max_sq_distance)


def _augment_for_distances(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices, each with two extra columns, such that ``left @ right.T`` gives the squared distances."""
    squared_norms = np.einsum("ij,ij->i", points, points)[:, None]
    ones = np.ones_like(squared_norms)
    return np.hstack([points, squared_norms, ones]), np.hstack(
        [-2 * points, ones, squared_norms]
    )


def _within_distance_mask(
    left: np.ndarray, right: np.ndarray, max_sq_distance: int
) -> np.ndarray:
    return (
        _augment_for_distances(left)[0] @ _augment_for_distances(right)[1].T
        <= max_sq_distance
    )


def _drop_unpaired_points(
    probe_rows: np.ndarray, build_rows: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the probe and build rows that have no match in ``pair_mask``."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero((pair_mask := pair_mask[rows]).any(axis=0))
    return probe_rows[rows], build_rows[columns], pair_mask[:, columns]
