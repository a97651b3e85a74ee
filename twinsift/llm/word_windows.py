"""Exact duplicate passage detection, independent of paragraph boundaries.

Each sliding window of words is treated as a paragraph with a single-row LSH band: the MinHash of its long shingles.
Identical windows always collide. Adjacent windows usually share a MinHash, so they are grouped into a span, and
individual windows are compared only when colliding spans differ in content.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.llm.arrays import (
    Ragged,
    mixed,
    ranges,
    sliding_window_reduce,
    build_struct_list_array,
)
from twinsift.llm.batches import map_text_batches, iter_batch_slices
from twinsift.llm.groups import with_group_aggregates
from twinsift.llm.spans import KEY_AND_BYTES_EXPRS, TEXT_KEY, with_span_text
from twinsift.llm.words import word_hashes_with_offsets, find_runs
from twinsift.sources.frames import union_all
from twinsift.sources.scratch import written

_CHUNK_BYTES = 1 << 20


class _Windows(NamedTuple):
    """All sliding windows for a batch of texts. Each window ends at the start of the next word."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    minima: np.ndarray
    hashes: np.ndarray


def _windows(texts: Ragged, width: int) -> _Windows:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mixed(left) + right

    words, word_starts = word_hashes_with_offsets(texts)
    counts = np.maximum(words.lengths - width + 1, 0)
    start_indices = Ragged.of_lengths(ranges(words.offsets[:-1], counts), counts)
    text_starts = np.repeat(texts.offsets[:-1], counts)
    text_ends = np.repeat(texts.offsets[1:], counts)
    next_word_starts = np.append(word_starts, len(texts.values))[
        start_indices.values + width
    ]
    # Longer shingles reduce chance collisions; shorter ones produce longer spans.
    shingle_size = max(width // 3, 1)
    shingles = mixed(sliding_window_reduce(words.values, shingle_size, combine_hashes))
    return _Windows(
        start_indices.offsets,
        (word_starts[start_indices.values] - text_starts).astype(np.int32),
        (np.minimum(next_word_starts, text_ends) - text_starts).astype(np.int32),
        sliding_window_reduce(shingles, width - shingle_size + 1, np.minimum)[
            start_indices.values
        ].view(np.int64),
        mixed(
            sliding_window_reduce(shingles, width - shingle_size + 1, combine_hashes)
        )[start_indices.values].view(np.int64),
    )


def find_duplicate_windows(documents: DataFrame, width: int) -> DataFrame:
    """Return spans covering every window of ``width`` words that also occurs in a document with a smaller id.

    Windows are compared using two 64-bit hashes, ignoring case and the whitespace between words.
    """

    def build_spans(texts: Ragged) -> pa.Array:
        windows = _windows(texts, width)
        boundaries = np.union1d(
            windows.offsets,
            np.flatnonzero(windows.minima[1:] != windows.minima[:-1]) + 1,
        )
        return build_struct_list_array(
            np.searchsorted(boundaries, windows.offsets),
            start=windows.starts[boundaries[:-1]],
            end=windows.ends[boundaries[1:] - 1],
            band=windows.minima[boundaries[:-1]],
            content=Ragged(windows.hashes, boundaries).sums(),
        )

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                Ragged.of_texts(batch["text"]).lengths, _CHUNK_BYTES
            ):
                yield _extract_windows(batch[batch_slice], width)

    texts = documents.selectExpr(KEY_AND_BYTES_EXPRS).where("doc_id IS NOT NULL")
    spans_col = map_text_batches(
        build_spans,
        "bytes",
        "array<struct<start: int, end: int, band: long, content: long>>",
    )
    spans = written(texts.select(*TEXT_KEY, F.inline(spans_col)))
    aggregates = {
        "first": F.min("doc_id"),
        "last": F.max("doc_id"),
        "low": F.min("content"),
        "high": F.max("content"),
    }
    candidates = with_group_aggregates(spans, ["band"], **aggregates).where(
        "first < last"
    )
    candidates = written(
        candidates.selectExpr(
            *spans.columns, "first < doc_id AS is_repeat", "low < high AS varies"
        )
    )
    ambiguous = written(_flag_duplicates(candidates.where("varies")))

    schema = candidates.drop("varies").schema
    windows = written(
        with_span_text(ambiguous.where("NOT is_repeat"), documents).mapInArrow(
            split_spans, schema
        )
    )
    flagged_dfs = (
        candidates.where("NOT varies"),
        ambiguous,
        windows,
        _flag_duplicates(windows.where("NOT is_repeat")),
    )
    return union_all(
        df.where("is_repeat").select(*TEXT_KEY, "start", "end") for df in flagged_dfs
    )


def _extract_windows(spans: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Split spans into windows, flagging duplicates within the batch and merging consecutive ones into runs."""
    windows = _windows(Ragged.of_texts(spans["text"]), width)
    row_indices = Ragged(windows.hashes, windows.offsets).owners
    ranks = pc.rank(spans["doc_id"], tiebreaker="dense").to_numpy()[row_indices]
    group_ids = pc.dictionary_encode(windows.hashes).indices.to_numpy()
    min_ranks = np.full(len(group_ids), len(spans), ranks.dtype)
    np.minimum.at(min_ranks, group_ids, ranks)
    is_duplicate = min_ranks[group_ids] < ranks

    run_starts, run_ends = find_runs(is_duplicate, windows.offsets)
    first_indices, last_indices = (
        np.append(np.flatnonzero(~is_duplicate), bounds)
        for bounds in (run_starts, run_ends - 1)
    )
    base_offsets = spans["start"].to_numpy()[row_indices[first_indices]]
    fields = {
        "start": base_offsets + windows.starts[first_indices],
        "end": base_offsets + windows.ends[last_indices],
        "band": windows.minima[first_indices],
        "content": windows.hashes[first_indices],
        "is_repeat": is_duplicate[first_indices],
    }
    return pa.record_batch(
        {name: spans[name].take(row_indices[first_indices]) for name in TEXT_KEY}
        | fields
    )


def _flag_duplicates(spans: DataFrame) -> DataFrame:
    """Set ``is_repeat`` to whether a document with a smaller id has a span with the same words."""
    with_min_id = with_group_aggregates(
        spans, ["band", "content"], first=F.min("doc_id")
    )
    return with_min_id.withColumn("is_repeat", F.expr("first < doc_id")).drop("first")
