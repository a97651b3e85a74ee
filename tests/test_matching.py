"""Tests for matching ids that exist on only one side."""

from __future__ import annotations

import random

import pytest

from tests.brute_force import edit_distance
from tests.support import NAN, assert_rows, create_comparison
from twinsift.analysis import matching
from twinsift.operators import similarity
from twinsift.operators.crowding import ROWS_PER_KEY_SETTING


def test_renumbered_rows_are_matched_by_content(spark, either_plan):
    left = [
        (1, NAN),
        (1, NAN),
        (2, None),
        (3, None),
        (4, None),
        (5, 1.0),
        (None, NAN),
        (6, 2.0),
    ]
    right = [(11, NAN), (12, None), (13, None), (5, 9.0), (15, 1.0)]
    expected = [(1, 11, True)] + [
        (old, new, False) for old in (2, 3, 4) for new in (12, 13)
    ]
    assert_rows(
        matching.find_renumbered_ids(
            create_comparison(spark, "id int, v double", left, right)
        ),
        expected,
    )


def test_each_pass_only_considers_unmatched_ids(spark):
    left = [
        (1, "t", "", 0),
        (2, "t", "m", 0),
        (3, "twice", "m", 0),
        (4, "twice", "", 0),
    ]
    left += [(5, "u", "", 0), (5, "u", "", 1)]
    right = [
        (1, "x", "", 0),
        (12, "t", None, 0),
        (13, "twice", "m", 0),
        (14, None, "", 0),
        (15, "u", "", 0),
    ]
    comparison = create_comparison(
        spark,
        "id int, tax string, mail string, other int",
        [*left, (None, "t", "m", 0)],
        right,
    )
    unmatched = [(4, None, None), (5, None, None), (None, 14, None), (None, 15, None)]
    matches_df = matching.match_in_passes(comparison, [["tax"], ["mail"]])
    assert_rows(matches_df, [(1, 1, 1), (2, 12, 2), (3, 13, 3), *unmatched])


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_match_finds_all_pairs_within_max_edits(spark, either_plan, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("ab🧾é ", k=length))
        for length in [*range(14), 60]
        for _ in range(3)
    ]

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(5)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "z"])
                + text[position + rng.randrange(2) :]
            )
        return text

    left = [(index // 2, text, 1) for index, text in enumerate(originals)] + [
        (90, None, 1),
        (91, "ab", None),
    ]
    right = [
        (key, add_typos(text), rng.choice([1, 1, 1, 2, None]))
        for key, text in enumerate(originals * 5, 100)
    ]
    min_distances = {}
    for old_id, old, old_day in left:
        for new_id, new, new_day in right:
            if None not in (old, old_day) and old_day == new_day:
                min_distances[old_id, new_id] = min(
                    edit_distance(old, new), min_distances.get((old_id, new_id), 99)
                )
    shared_rows = [(95, "ab", 1)]
    comparison = create_comparison(
        spark, "id int, name string, day int", left + shared_rows, right + shared_rows
    )
    expected = [
        (*ids, distance)
        for ids, distance in min_distances.items()
        if distance <= max_edits
    ]
    assert_rows(
        matching.fuzzy_match_remaining_ids(comparison, "name", ["day"], max_edits),
        expected,
    )


def test_edit_distance_join_splits_skewed_segments_without_losing_matches(
    spark, configure, monkeypatch
):
    configure(ROWS_PER_KEY_SETTING, 40)
    written_counts = []
    original_written = similarity.written
    monkeypatch.setattr(
        similarity,
        "written",
        lambda df: written_counts.append(df.count()) or original_written(df),
    )
    rng = random.Random(4)
    left, right = (
        {"no" + "".join(rng.choices("aaabé", k=rng.randint(4, 7))) for _ in range(500)}
        for _ in range(2)
    )
    comparison = create_comparison(
        spark,
        "day int, name string",
        *([(1, name) for name in side] for side in (left, right)),
    )

    matches_df = similarity.edit_distance_join(comparison, max_edits=2)

    all_pairs = [
        (1, old, new, edit_distance(old, new)) for old in left for new in right
    ]
    assert_rows(matches_df, [pair for pair in all_pairs if pair[3] <= 2])
    assert len(written_counts) > 2 and all(written_counts[:2])
