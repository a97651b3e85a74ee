"""Tests for change analysis by column, pattern, segment and content."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.brute_force import SCHEMA, VALUE_COLUMNS, make_edge_case_rows
from tests.support import NAN, assert_rows, create_comparison
from twinsift.analysis import columns, contents, segments
from twinsift.analysis.exclusions import select_greedy_exclusions
from twinsift.analysis.patterns import summarize_change_patterns

LEFT, RIGHT = make_edge_case_rows(seed=1, size=300)
CHANGED_PAIRS = brute_force.changed_pairs(LEFT, RIGHT)
DIFF = brute_force.diff(LEFT, RIGHT)


@pytest.fixture
def comparison(spark):
    return create_comparison(spark, SCHEMA, LEFT, RIGHT)


def changed(old: tuple, new: tuple) -> list[str]:
    return [
        name
        for name, before, after in zip(VALUE_COLUMNS, old[1:], new[1:])
        if before != after
    ]


def test_change_counts_match_brute_force(comparison, either_plan):
    expected = []
    for index, name in enumerate(VALUE_COLUMNS, start=1):
        changes = [(old, new) for old, new in CHANGED_PAIRS if old[index] != new[index]]
        to_null_count, from_null_count = (
            sum(pair[side][index] is None for pair in changes) for side in (1, 0)
        )
        single_column_count = sum(changed(*pair) == [name] for pair in changes)
        expected.append(
            (
                name,
                len(changes),
                to_null_count,
                from_null_count,
                single_column_count,
                len(changes) / len(CHANGED_PAIRS),
            )
        )
    assert_rows(columns.count_column_changes(comparison), expected)


def test_change_counts_include_unchanged_columns(spark):
    counts_df = columns.count_column_changes(
        create_comparison(spark, "k int, v int", [(1, 1)], [(2, 1)])
    )
    assert_rows(counts_df, [("v", 0, 0, 0, 0, None)])


def test_change_patterns_match_brute_force(spark, either_plan):
    rng = random.Random(2)
    left, right = (
        rows
        + [
            (
                7,
                rng.choice("pq"),
                float(rng.randrange(9)),
                rng.choice([None, *range(9)]),
            )
            for _ in range(40)
        ]
        for rows in (LEFT, RIGHT)
    )
    rows_by_pattern = defaultdict(list)
    for old, new in brute_force.changed_pairs(left, right):
        rows_by_pattern[brute_force.build_diff_row(old, new, VALUE_COLUMNS)[1]].append(
            old
        )
    expected = []
    for pattern, rows in rows_by_pattern.items():
        event_times = [row[3] for row in rows if row[3] is not None]
        keys = {row[0] for row in rows}
        expected.append(
            (
                pattern,
                len(rows),
                len(keys),
                min(event_times, default=None),
                max(event_times, default=None),
            )
        )
    assert_rows(
        summarize_change_patterns(create_comparison(spark, SCHEMA, left, right), "c"),
        expected,
    )


def test_value_transitions_match_brute_force(comparison, either_plan):
    transition_counts = Counter(
        (old[1], new[1]) for old, new in CHANGED_PAIRS if old[1] != new[1]
    )
    old_value_counts = Counter(old for old, _ in transition_counts.elements())
    expected = [
        ("a", old, new, count, count / old_value_counts[old])
        for (old, new), count in transition_counts.items()
    ]
    assert_rows(columns.count_value_transitions(comparison, ["a"]), expected)


def test_examples_are_lowest_keys_per_stratum(comparison, either_plan):
    strata = defaultdict(set)
    for change_type, pattern, key, *_ in DIFF:
        for stratum in (
            filter(None, pattern.split("::")) if change_type == "C" else [change_type]
        ):
            strata[stratum] |= {key} - {None}
    expected = [
        (stratum, rank, key, len(keys))
        for stratum, keys in strata.items()
        for rank, key in enumerate(sorted(keys)[:3], start=1)
    ]
    assert_rows(columns.get_example_keys(comparison, count=3), expected)


def test_changed_cells_separate_numeric_and_non_numeric_values(spark):
    comparison = create_comparison(
        spark,
        "k int, x double, f boolean, s string",
        [(1, NAN, True, "a")],
        [(1, 2.0, None, "a")],
    )
    assert_rows(
        columns.get_changed_cells(comparison),
        [(1, "x", NAN, 2.0, None, None), (1, "f", None, None, "true", None)],
    )


def test_rollup_matches_brute_force(comparison):
    counts_by_segment = defaultdict(Counter)
    for old, new in brute_force.pairs(*brute_force.get_unmatched_rows(LEFT, RIGHT)):
        _, a, _, c = old or new
        for segment in ((0, None, None), (1, a, None), (2, a, c)):
            counts_by_segment[segment][
                brute_force.build_diff_row(old, new, VALUE_COLUMNS)[0]
            ] += 1
    expected = [
        (*segment, counts["I"], counts["D"], counts["C"])
        for segment, counts in counts_by_segment.items()
    ]
    assert_rows(segments.rollup(comparison, ["a", "c"]), expected)


def test_rollup_attributes_changed_rows_to_left_segment_only(spark):
    rollup_df = segments.rollup(
        create_comparison(spark, "k int, s string", [(1, "old")], [(1, "new")]), ["s"]
    )
    assert_rows(rollup_df, [(0, None, 0, 0, 1), (1, "old", 0, 0, 1)])


def test_high_lift_segments_respect_min_rows_and_min_lift(spark):
    left = [
        (key, None if key < 4 else "fine", "tiny" if key == 0 else "rest")
        for key in range(16)
    ]
    comparison = create_comparison(spark, "k int, s string, t string", left, left[2:])
    segments_df = segments.find_high_lift_segments(
        comparison, ["s", "t"], min_rows=3, min_lift=4
    )
    assert_rows(segments_df, [("s", None, None, 4, 2, 4.0)])
    assert segments.find_high_lift_segments(
        comparison.where("k > 1"), ["s", "t"], min_rows=1
    ).isEmpty()


def test_text_changes_are_classified_using_full_text(spark):
    long_text = "🧾é" * 20_000
    # These values are corrupted on purpose.
    cases = [
        ("a", None, "blank", 1, None, None),
        ("", "a", "blank", 0, 1, 0),
        ("a b\t", "ab", "spacing", 4, 2, 1),
        ("aÉ", "aé", "case", 2, 2, 1),
        (long_text, long_text[:-1], "truncated", 40_000, 39_999, 39_999),
        ("a🧾é", "a??", "encoding", 3, 3, 1),
        (long_text + "ab", long_text + "ba", "other", 40_002, 40_002, 40_000),
        ("ab", "abc", "other", 2, 3, 2),
    ]
    left, right = (
        [(key, case[side], side) for key, case in enumerate(cases)]
        + [(99, "same", side)]
        for side in (0, 1)
    )
    classified_df = contents.classify_text_changes(
        create_comparison(spark, "k int, memo string, other int", left, right), "memo"
    )
    assert_rows(classified_df, [(key, *case[2:]) for key, case in enumerate(cases)])


def test_json_diff_reports_changes_by_json_pointer(spark):
    # Synthetic test data, including an intentionally truncated JSON document.
    left = [
        (1, '{"a/b": {"~": 1}, "n": 5, "l": [1, [], 3], "e": {}, "t": true}'),
        (2, "{}"),
        (3, '{"a": 1}'),
    ]
    right = [
        (1, '{"a/b": {"~": "1"}, "n": 5.0, "l": [1, {}], "e": {"": null}, "t": 1}'),
        (2, '{"x": 0}'),
        (3, '{"a"'),
    ]
    ambiguous_key_rows = [(4, '{"a": 1}'), (4, None), (None, '{"a": 1}')]
    comparison = create_comparison(
        spark,
        "k int, doc string",
        left + ambiguous_key_rows,
        [*right, (4, "{}"), (None, "{}")],
    )
    expected = [
        (1, "/a~1b/~0", "C", "number", "string"),
        (1, "/l/1", "C", "array", "object"),
        (1, "/l/2", "D", "number", None),
        (1, "/e", "D", "object", None),
        (1, "/e/", "I", None, "null"),
        (1, "/t", "C", "boolean", "number"),
        (2, "/x", "I", None, "number"),
    ]
    assert_rows(contents.diff_json_column(comparison, "doc"), expected)


def test_diffs_array_and_map_elements(spark):
    left = [
        (1, ["a", "b", "b", None], {"same": "1", "gone": None, "moved": "x"}),
        (2, None, None),
        (3, ["a"], None),
    ]
    right = [
        (1, ["c", "a"], {"moved": None, "same": "1"}),
        (2, [], {"new": "y"}),
        (3, [], None),
        (3, None, None),
    ]
    comparison = create_comparison(
        spark, "k int, tags array<string>, attrs map<string,string>", left, right
    )
    expected = [
        (1, "tags", "b", "D", None, None),
        (1, "tags", "c", "I", None, None),
        (1, "attrs", "gone", "D", None, None),
        (1, "attrs", "moved", "C", "x", None),
        (2, "attrs", "new", "I", None, "y"),
    ]
    assert_rows(
        contents.diff_collection_elements(comparison, ["tags"], ["attrs"]), expected
    )


def test_exclusions_match_reference_greedy_search(spark):
    rng, column_names = random.Random(3), "edcba"
    right = [
        (key, *(int(rng.random() < 0.35) for _ in column_names)) for key in range(40)
    ]
    unresolved_pairs = [
        changes
        for row in right
        if (changes := {name for name, value in zip(column_names, row[1:]) if value})
    ]
    expected = []
    while unresolved_pairs:
        ranking = [
            (
                -unresolved_pairs.count({name}),
                -sum(name in pair for pair in unresolved_pairs),
                name,
            )
            for name in set().union(*unresolved_pairs)
        ]
        neg_resolved_count, _, best_column = min(ranking)
        unresolved_pairs = [
            pair - {best_column} for pair in unresolved_pairs if pair - {best_column}
        ]
        expected.append(
            (len(expected) + 1, best_column, -neg_resolved_count, len(unresolved_pairs))
        )
    left = [(key, 0, 0, 0, 0, 0) for key in [*range(41), None]]
    schema = "k int, " + ", ".join(f"{name} int" for name in column_names)
    comparison = create_comparison(
        spark, schema, left, right + [(40, n, 1, 1, 1, 1) for n in (1, 2)]
    )
    assert_rows(select_greedy_exclusions(comparison), expected)
