"""Dense vector clusters for which pairwise comparisons can be skipped.

A core contains the vectors within half the threshold angle of a centroid, so by the triangle inequality they all match.
Centroids are more than twice the threshold angle apart, so members of different cores never match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NO_CORE = -1

_MIN_SAMPLED_MEMBERS = 4
# Angular safety margin, well above the error introduced by rounding a cosine.
_MARGIN = 1e-6


@dataclass(frozen=True)
class Cores:
    """Cluster cores, defined by unit-length centroids (``centres``) and an angular ``radius``."""

    centres: np.ndarray
    radius: float

    @classmethod
    def found_in(cls, sample: np.ndarray, min_cosine: float) -> Cores:
        """Find dense cluster cores in a sample, largest first. The choice of cores affects performance, not matches."""
        max_angle = math.acos(min_cosine)
        unit_vectors = _l2_normalize(sample)
        centroids = np.zeros((0, sample.shape[1]))
        adjacency = unit_vectors @ unit_vectors.T >= max(min_cosine, 0)
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if adjacency[row].sum() >= _MIN_SAMPLED_MEMBERS:
                [centroid] = _l2_normalize(
                    unit_vectors[adjacency[row]].sum(axis=0, keepdims=True)
                )
                if (_angles(centroids @ centroid) > 2 * max_angle).all():
                    centroids = np.vstack([centroids, centroid])
        return cls(centroids, max_angle / 2 - _MARGIN)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's core index, or ``NO_CORE`` if it lies outside every core."""
        assignments = np.full(len(vectors), NO_CORE)
        rows, core_indices = np.nonzero(
            _angles(_l2_normalize(vectors) @ self.centres.T) <= self.radius
        )
        assignments[rows] = core_indices
        return assignments


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
