"""Test the NumPy array utilities against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import to_ragged, get_shingles, split_words
from tests.support import assert_rows, get_final_plan
from twinsift.llm.arrays import Ragged, sliding_window_reduce, hash_spans
from twinsift.llm.batches import iter_batch_slices
from twinsift.llm.groups import map_groups, with_group_aggregates
from twinsift.llm.words import shingle_sets, word_hashes

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x0c\r\x00\xa0", max_size=30), max_size=6
)


def test_ragged_array_respects_arrow_slice_offsets():
    texts = Ragged.of_texts(pa.array(["ab", None, "é", "", "xyz"])[1:4])
    assert texts.as_binary().to_pylist() == [b"", "é".encode(), b""]


@given(st.lists(st.binary(max_size=20), max_size=12))
def test_span_hashes_match_only_for_equal_spans(spans):
    rows = Ragged.of_texts(pa.array(spans, pa.binary()))
    hashes = hash_spans(rows.values, rows.offsets[:-1], rows.offsets[1:]).tolist()
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


@given(st.lists(st.lists(st.integers(0, 5)), max_size=6))
def test_first_occurrences_deduplicates_within_each_row(rows):
    hashes = Ragged.of_lengths(np.array(sum(rows, []), np.uint64), list(map(len, rows)))
    assert hashes.values[hashes.first_occurrences()].tolist() == [
        value for row in rows for value in dict.fromkeys(row)
    ]


@given(st.lists(st.integers(0, 99), max_size=30), st.integers(1, 12))
def test_sliding_window_reduce_covers_every_window(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_window_reduce(np.array(values), width, np.minimum).tolist() == expected
    )


@given(TEXTS, st.integers(1, 4))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    words = word_hashes(to_ragged(texts))
    assert words.lengths.tolist() == [len(split_words(text)) for text in texts]
    actual = shingle_sets(words, width)
    expected = [get_shingles(text, width) for text in texts]
    assert actual.lengths.tolist() == list(map(len, expected))
    for i, left in enumerate(expected):
        for j, right in enumerate(expected):
            assert len(np.intersect1d(actual[i], actual[j])) == len(left & right)


@given(st.lists(st.integers(0, 50), max_size=30))
def test_batch_slices_cover_each_row_once_with_bounded_size(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in iter_batch_slices(np.array(sizes, np.int64), 40)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 40 + max(batch, default=0) for batch in batches)


def test_map_groups_handles_groups_spanning_batches(spark, small_batches):
    def count_rows(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "rows": np.diff(offsets)}
        )

    df = spark.range(500).selectExpr("if(id < 200, 0, id % 40) AS key")
    assert_rows(
        map_groups(df, ["key"], count_rows, "key long, rows long"),
        df.groupBy("key").count(),
    )


def test_group_aggregates_use_one_window_and_keep_hot_key_distributed(spark):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id div 4) AS key", "id"
    )
    result_df = with_group_aggregates(df, ["key"], first=F.min("id"), rows=F.count("*"))
    assert_rows(
        result_df, df.join(df.groupBy("key").agg(F.min("id"), F.count("*")), "key")
    )
    assert get_final_plan(result_df).count(
        "Window "
    ) == 1 and "SortMergeJoin" not in get_final_plan(result_df)
    assert (
        result_df.where("key = -1").select(F.spark_partition_id()).distinct().count()
        > 1
    )
