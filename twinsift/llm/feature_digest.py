"""Similarity digests from statistically improbable features (Roussev, "Data Fingerprinting with Similarity Digests").

Every 64-byte window of a text is ranked by how rare its entropy is in the corpus. Windows that outrank their
neighbors are selected as features and inserted into a sequence of Bloom filters. Selection depends only on nearby
bytes, so texts that share a passage share its features regardless of its position.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged, ranges, sliding_window_reduce, hash_spans
from twinsift.llm.batches import map_text_batches, iter_text_batches

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1001
# To become a feature, a window must rank best in at least this many of the 64-window runs that contain it.
MIN_WINS = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_FILTER_BYTES = FILTER_BITS // 8
# Shared bits count only above the expected random overlap plus this many standard deviations.
_CHANCE_DEVIATIONS = 3
_BATCH_BYTES = 1 << 17

# Entropy decreases as the sum of n * log2(n) over a window's byte counts increases. The terms are fixed-point
# numbers, so the running sum is exact and a window's class does not depend on the preceding bytes.
_FRACTION_BITS = 16
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_TERMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_TERMS = np.rint(
    _ENTROPY_TERMS / _ENTROPY_TERMS[-1] * ((ENTROPY_CLASSES - 1) << _FRACTION_BITS)
).astype(np.int32)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the entropy of the window at each position, from 0 (all bytes equal) to 1000 (all distinct).

    Windows that extend past the end are zero-padded.
    """
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)])
    matches_before, matches_after = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    term_diffs = np.diff(_ENTROPY_TERMS)
    deltas = np.empty(len(data) + 1, np.int32)
    deltas[0] = _ENTROPY_TERMS[np.bincount(padded[:WINDOW_BYTES])].sum()
    deltas[1:] = term_diffs.take(matches_before[WINDOW_BYTES:]) - term_diffs.take(
        matches_after[:-WINDOW_BYTES]
    )
    return (
        ENTROPY_CLASSES - 1 - (np.cumsum(deltas[:-1], dtype=np.int32) >> _FRACTION_BITS)
    )


def _window_classes(texts: Ragged) -> np.ndarray:
    """Return entropy classes, using a sentinel class for windows that extend past the end of their text."""
    classes = entropy_classes(texts.values)
    partial_counts = np.minimum(texts.lengths, WINDOW_BYTES - 1)
    classes[ranges(texts.offsets[1:] - partial_counts, partial_counts)] = (
        ENTROPY_CLASSES
    )
    return classes


def compute_entropy_ranks(documents: DataFrame) -> np.ndarray:
    """Rank the entropy classes by frequency over all windows of every ``text``, with 0 for the rarest.

    Digests are comparable only if they were built with the same ranks, so store the ranks alongside them. Ties are
    broken by descending entropy; for an empty table, all classes tie.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch["text"], _BATCH_BYTES):
                window_counts += np.bincount(
                    _window_classes(texts), minlength=len(window_counts)
                )
        seen_classes = np.flatnonzero(window_counts[:-1])
        yield pa.record_batch(
            {"entropy": seen_classes, "windows": window_counts[seen_classes]}
        )

    texts = documents.selectExpr("string(text) AS text")
    frequencies = np.zeros(ENTROPY_CLASSES, np.int64)
    totals = (
        texts.mapInArrow(count_classes, "entropy long, windows long")
        .groupBy("entropy")
        .sum("windows")
    )
    for entropy, window_count in totals.collect():
        frequencies[entropy] = window_count
    return np.argsort(np.lexsort((-np.arange(ENTROPY_CLASSES), frequencies)))


def select_windows(texts: Ragged, ranks: np.ndarray) -> np.ndarray:
    """Return the positions of windows that rank best in at least ``MIN_WINS`` runs. Ties go to the leftmost window."""
    position_bits, sentinel_rank = 40, ENTROPY_CLASSES
    padding = np.full(WINDOW_BYTES - 1, sentinel_rank << position_bits)
    keys = (np.append(ranks, sentinel_rank) << position_bits).take(
        _window_classes(texts)
    ) + np.arange(len(texts.values))
    min_keys = sliding_window_reduce(
        np.concatenate([padding, keys, padding]), WINDOW_BYTES, np.minimum
    )
    streak_starts = np.concatenate(
        [[0], np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1]
    )
    selected = min_keys[
        streak_starts[np.diff(streak_starts, append=len(min_keys)) >= MIN_WINS]
    ]
    return selected[selected >> position_bits < sentinel_rank] & (
        (1 << position_bits) - 1
    )


def _extract_features(texts: Ragged, ranks: np.ndarray) -> Ragged:
    """Return each text's distinct feature hashes in order. A text shorter than a window is a single feature."""
    is_short = (texts.lengths > 0) & (texts.lengths < WINDOW_BYTES)
    starts = np.sort(
        np.concatenate([select_windows(texts, ranks), texts.offsets[:-1][is_short]])
    )
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    hashes = hash_spans(
        texts.values,
        starts,
        np.minimum(starts + WINDOW_BYTES, texts.offsets[text_indices + 1]),
    )
    first_occurrences = Ragged(
        hashes, np.searchsorted(starts, texts.offsets)
    ).first_occurrences()
    return Ragged(
        hashes[first_occurrences],
        np.searchsorted(starts[first_occurrences], texts.offsets),
    )


def _build_bloom_filters(features: Ragged) -> Ragged:
    """Return each text's Bloom filters as bytes, starting a new filter whenever the previous one is full."""
    filter_counts = -(-features.lengths // FEATURES_PER_FILTER)
    filter_indices = (
        ranges(
            (np.cumsum(filter_counts) - filter_counts) * FEATURES_PER_FILTER,
            features.lengths,
        )
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_counts.sum(), FILTER_BITS), bool)
    for probe in range(BITS_PER_FEATURE):
        bits[
            filter_indices,
            features.values // np.uint64(FILTER_BITS**probe) % np.uint64(FILTER_BITS),
        ] = True
    return Ragged.of_lengths(np.packbits(bits), filter_counts * _FILTER_BYTES)


def digest(text: Column | str, ranks: np.ndarray) -> Column:
    """Return the base64 digest of a full text, about 4% of a long text's size. It is empty for null or empty text."""

    def compute_digests(texts: Ragged) -> pa.Array:
        filter_bytes = _build_bloom_filters(_extract_features(texts, ranks)).as_binary()
        return pa.array(map(base64.b64encode, filter_bytes.to_pylist()), pa.string())

    return map_text_batches(compute_digests, text, "string", _BATCH_BYTES)


def fingerprint_documents(
    documents: DataFrame, ranks: np.ndarray | None = None
) -> DataFrame:
    """Add the digest of ``text`` as ``fingerprint``, replacing any existing column of that name.

    By default, ``ranks`` is computed from ``documents``. All rows are preserved, including duplicates, and identical
    texts get identical fingerprints. Null or empty text gets an empty fingerprint, long texts are not truncated, and
    empty input produces empty output. Only the counts used to compute the ranks are shuffled.
    """
    return documents.withColumn(
        "fingerprint",
        digest("text", compute_entropy_ranks(documents) if ranks is None else ranks),
    )


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Score how much of the smaller digest is contained in the larger one, from 0 to 1.

    Each filter is matched with the one it overlaps most. Identical digests score 1; an empty or null digest scores 0
    against any non-empty digest.
    """

    def compare_digests(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(digest_likeness, left_digests.to_pylist(), right_digests.to_pylist()),
            pa.float64(),
        )

    return F.arrow_udf(compare_digests, "double")(first, second)


def digest_likeness(first: str | None, second: str | None) -> float:
    """Compute ``digest_similarity`` for a single pair of digests."""
    (smaller_bits, smaller), (larger_bits, larger) = sorted(
        map(_decode_digest, (first, second))
    )
    if not smaller_bits:
        return float(not larger_bits)
    return (
        sum(
            a.bit_count() * max(_filter_overlap_score(a, b) for b in larger)
            for a in smaller
        )
        / smaller_bits
    )


def _decode_digest(encoded: str | None) -> tuple[int, list[int]]:
    """Return the number of set bits in a digest and its Bloom filters as integers."""
    data = base64.b64decode(encoded or "")
    filters = [
        int.from_bytes(data[offset : offset + _FILTER_BYTES])
        for offset in range(0, len(data), _FILTER_BYTES)
    ]
    return sum(map(int.bit_count, filters)), filters


def _filter_overlap_score(first: int, second: int) -> float:
    """Score the bit overlap of two filters, from 0 (explained by chance) to 1 (all bits of the sparser filter)."""
    min_bits, max_bits = sorted((first.bit_count(), second.bit_count()))
    shared_bits = (first & second).bit_count()
    if shared_bits == min_bits:
        return 1.0
    fill_ratio = max_bits / FILTER_BITS
    cutoff = min_bits * fill_ratio + _CHANCE_DEVIATIONS * math.sqrt(
        min_bits * fill_ratio * (1 - fill_ratio)
    )
    return (
        (shared_bits - cutoff) / (min_bits - cutoff)
        if shared_bits > max(cutoff, BITS_PER_FEATURE - 1)
        else 0.0
    )
