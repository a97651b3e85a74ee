"""Min-max hashing (Ji et al., 2013) and LSH banding of its signatures.

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard similarity, and
the same holds for the maximum. Keeping both gives two unbiased values per hash evaluation. They are slightly
negatively correlated, so the signature has lower variance than a plain MinHash signature of the same length.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from twinsift.llm.arrays import Ragged, mixed
from twinsift.llm.words import shingle_sets, word_hashes

# ``address`` and ``check`` are the halves of a 128-bit hash of the whole set.
SKETCH_FIELDS = "size: long, address: long, check: long, bands: array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles reaches ``threshold``.
    The false negative rate is at most ``max_miss`` for pairs exactly at the threshold, and much lower for more similar
    pairs. More ``permutations`` allow longer bands, which reduce collisions between dissimilar texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 128
    max_miss: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        if self.miss_probability(1) > self.max_miss:
            raise ValueError(
                f"{self.permutations} permutations miss more than {self.max_miss} of the pairs"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold's decimal value as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**9)

    def miss_probability(self, band_rows: int) -> float:
        """Return the probability that a pair at the threshold matches in no band, given ``band_rows`` rows per band."""
        return (1 - self.threshold**band_rows) ** (2 * (self.permutations // band_rows))

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that keeps the false negative rate within ``max_miss``."""
        return max(
            rows
            for rows in range(1, self.permutations + 1)
            if self.miss_probability(rows) <= self.max_miss
        )

    def sets_of(self, texts: Ragged) -> Ragged:
        """Return the sorted hashes of each text's distinct shingles."""
        return shingle_sets(word_hashes(texts), self.shingle_words)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return the min and max hashes of each set, with shape ``(2, permutations, sets)``. Empty sets get zeros."""
        multipliers = mixed(
            np.arange(self.permutations, dtype=np.uint64)
            + mixed(np.array([self.seed]).view(np.uint64))
        )
        non_empty = np.flatnonzero(sets.lengths)
        elements = sets.values.astype(np.uint32)
        starts = sets.offsets[non_empty]
        min_max = np.zeros((2, self.permutations, len(sets)), np.uint32)
        # The elements are already hashed, so multiplying by an odd number is a sufficient permutation.
        for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            permuted = elements * multiplier
            min_max[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            min_max[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return min_max

    def band_keys(self, sets: Ragged) -> np.ndarray:
        """Return one hash per set and band. A band holds only minima or only maxima to keep its rows independent."""
        band_rows = self.band_rows
        num_bands = 2 * (self.permutations // band_rows)
        values = self.signatures(sets)[:, : num_bands // 2 * band_rows].reshape(
            num_bands, band_rows, len(sets)
        )
        salts = np.arange(num_bands * band_rows, dtype=np.uint64).reshape(
            num_bands, band_rows, 1
        ) << np.uint64(32)
        return mixed(values + salts).sum(axis=1).T.view(np.int64)

    def sketches(self, sets: Ragged) -> dict[str, pa.Array]:
        """Build the ``SKETCH_FIELDS`` columns from sets of shingle hashes."""
        keys = self.band_keys(sets)
        return {
            "size": pa.array(sets.lengths),
            "address": pa.array(sets.sums().view(np.int64)),
            "check": pa.array(
                Ragged(mixed(sets.values), sets.offsets).sums().view(np.int64)
            ),
            "bands": Ragged(
                keys.ravel(), keys.shape[1] * np.arange(len(sets) + 1)
            ).as_lists(),
        }
