"""Word splitting, hashing and shingling. Words are delimited by ASCII whitespace; only A to Z are lower-cased."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from twinsift.llm.arrays import Ragged, mixed, ranges, hash_spans
from twinsift.llm.batches import map_text_batches


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def ascii_lowercase(data: np.ndarray) -> np.ndarray:
    """Convert A to Z to lower case, leaving other bytes unchanged."""
    return data + ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
        ord("a") - ord("A")
    )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def word_hashes_with_offsets(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the hashes of each text's lower-cased words in order, and each word's offset in ``texts.values``."""
    starts, ends = find_runs(non_whitespace_mask(texts.values), texts.offsets)
    return (
        Ragged(
            hash_spans(ascii_lowercase(texts.values), starts, ends),
            np.searchsorted(starts, texts.offsets),
        ),
        starts,
    )


def word_hashes(texts: Ragged) -> Ragged:
    """Return the hashes of each text's lower-cased words in order."""
    return word_hashes_with_offsets(texts)[0]


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of the ``width``-word shingles in each row of word hashes.

    Rows with fewer than ``width`` words produce a single shingle, and empty rows produce none.
    """
    word_counts = words.lengths
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[ranges(starts, word_counts)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position, weight in enumerate(
        mixed(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes += padded[position : position - width] * weight
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return Ragged.of_lengths(
        mixed(hashes[ranges(starts, shingle_counts)]), shingle_counts
    ).distinct()


def word_count(text: Column | str) -> Column:
    """Count the words in each text, returning 0 for null."""

    def count_words(texts: Ragged) -> pa.Array:
        starts, _ = find_runs(non_whitespace_mask(texts.values), texts.offsets)
        return pa.array(np.diff(np.searchsorted(starts, texts.offsets)))

    return map_text_batches(count_words, text, "long")
