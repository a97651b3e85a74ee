"""Tests for applying diffs as patches and for three-way comparisons."""

from __future__ import annotations

import pytest

from tests.brute_force import SCHEMA, make_edge_case_rows
from tests.support import NAN, assert_rows, create_df, plain
from twinsift import Labels, Rules, SchemaMismatch, diff
from twinsift.operators.patch import apply_diff, revert_diff
from twinsift.operators.three_way import edit_outcomes, merge_edits


@pytest.mark.parametrize("keys", [["k"], []])
def test_apply_and_revert_diff_reconstruct_opposite_side(spark, keys):
    left_rows, right_rows = make_edge_case_rows(seed=11)
    left = create_df(spark, SCHEMA, left_rows)
    right = create_df(spark, SCHEMA, right_rows)
    rules = Rules(keys, labels=Labels("mark.", "what", "was", "is", "+", "-", "~"))
    patch_df = diff(left, right, keys, labels=rules.labels)
    assert_rows(apply_diff(left, patch_df, rules), set(plain(right_rows)))
    assert_rows(revert_diff(right, patch_df, rules), set(plain(left_rows)))


def test_patched_rows_use_compared_columns_and_types(spark):
    left = create_df(
        spark,
        "v int, k int, m map<int,int>, note int",
        [(1, 1, [(2, 0), (1, 0)], 0), (2, 2, None, 0)],
    )
    right = create_df(
        spark,
        "v string, k int, m map<int,int>",
        [("1", 1, [(1, 0), (2, 0)]), ("n/a", 2, [])],
    )
    patched_df = apply_diff(
        left, diff(left, right, ["k"], exclude=["note"]), Rules(["k"], exclude=["note"])
    )
    assert_rows(patched_df, [(1, "1", [(1, 0), (2, 0)]), (2, "n/a", [])])


def test_edit_outcomes_classifies_edits_and_conflicts(spark):
    base = [(1, NAN), (2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0), (6, 0.0), (None, None)]
    left = [
        (1, NAN),
        (1, NAN),
        (2, 1.0),
        (3, -0.0),
        (4, 1.0),
        (7, 1.0),
        (None, None),
        (None, 1.0),
    ]
    right = [(1, NAN), (2, 0.0), (4, 1.0), (5, 2.0), (7, 2.0), (8, 0.0), (None, None)]
    typed_inputs = [("short", base), ("long", left), ("int", right)]
    dfs = (
        create_df(spark, f"k {key_type}, v double", rows)
        for key_type, rows in typed_inputs
    )
    expected = {
        "left_edit": [2, None],
        "right_edit": [3, 8],
        "same_edit": [4, 6],
        "conflict": [5, 7],
    }
    outcomes_df = edit_outcomes(*dfs, Rules(["k"]))
    assert_rows(
        outcomes_df,
        [(key, outcome) for outcome, keys in expected.items() for key in keys],
    )


def test_merge_combines_edits_to_different_columns_and_preserves_conflicts(spark):
    base = [(key, 0.0, 0.0) for key in (1, 2, 3, 4, 5, 6, None)]
    left = [
        (1, 0.0, 0.0),
        (3, NAN, 0.0),
        (4, 1.0, 0.0),
        (5, 1.0, 0.0),
        (6, 0.0, 0.0),
        (None, 1.0, 0.0),
    ]
    right = [
        (1, -0.0, 0.0),
        (2, 0.0, 0.0),
        (3, 0.0, None),
        (4, 2.0, 0.0),
        (6, 0.0, 2.0),
        (None, 0.0, 2.0),
    ]
    dfs = (
        create_df(spark, "k int, a double, b double", rows * 2)
        for rows in (base, left, right)
    )
    expected = {
        "unchanged": [(1, 0.0, 0.0)],
        "right_edit": [(6, 0.0, 2.0)],
        "combined": [(3, NAN, None)],
        "left_conflict": [(4, 1.0, 0.0), (5, 1.0, 0.0), (None, 1.0, 0.0)],
        "right_conflict": [(4, 2.0, 0.0), (None, 0.0, 2.0)],
    }
    merged_df = merge_edits(*dfs, Rules(["k"]))
    assert_rows(
        merged_df, [(*row, origin) for origin, rows in expected.items() for row in rows]
    )


def test_base_schema_mismatch_raises(spark):
    side_df = create_df(spark, "k int", [])
    with pytest.raises(SchemaMismatch):
        edit_outcomes(
            create_df(spark, "k int, extra int", []), side_df, side_df, Rules(["k"])
        )
