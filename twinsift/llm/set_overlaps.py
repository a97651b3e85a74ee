"""Exact pairwise Jaccard similarity for the few hundred sets processed by a single task."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from twinsift.llm.arrays import Ragged

# Elements in more sets than this are counted by matrix multiplication, whose cost is independent of their frequency.
_RARE_ELEMENT_THRESHOLD = 16
_ELEMENTS_PER_BATCH = 2048


def compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``a < b`` at ``[a, b]`` and 0 elsewhere."""
    order = np.argsort(sets.values, kind="stable")
    elements = sets.values[order]
    offsets = np.concatenate(
        [[0], np.flatnonzero(elements[1:] != elements[:-1]) + 1, [len(elements)]]
    )
    postings = Ragged(sets.owners[order], offsets)
    counts = postings.lengths
    intersections = np.zeros(len(sets) ** 2, np.int64)

    remaining = (
        np.repeat(np.where(counts <= _RARE_ELEMENT_THRESHOLD, offsets[1:], 0), counts)
        - np.arange(len(elements))
        - 1
    )
    while len(indices := np.flatnonzero(remaining > 0)):
        np.add.at(
            intersections,
            postings.values[indices] * len(sets)
            + postings.values[indices + remaining[indices]],
            1,
        )
        remaining -= 1

    intersections = intersections.reshape(len(sets), len(sets))
    frequent = np.flatnonzero(counts > _RARE_ELEMENT_THRESHOLD)
    for start in range(0, len(frequent), _ELEMENTS_PER_BATCH):
        batch = postings.take(frequent[start : start + _ELEMENTS_PER_BATCH])
        incidence = np.zeros((len(sets), len(batch)), np.float32)
        incidence[batch.values, batch.owners] = 1
        intersections += np.triu(incidence @ incidence.T, 1).astype(np.int64)
    return intersections


def find_similar_pairs(
    sets: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs ``a < b`` whose Jaccard similarity is at least ``threshold``.

    The threshold must be positive. Empty sets never match.
    """
    intersections = compute_intersection_sizes(sets)
    sizes = sets.lengths
    unions = np.maximum(sizes[:, None] + sizes - intersections, 1)
    return np.nonzero(
        intersections * threshold.denominator >= unions * threshold.numerator
    )
