"""Tests that evaluate ML models on held-out synthetic rows with known patterns."""

from __future__ import annotations

import math
import random
import string
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    roc_auc,
    assert_close_rows,
    assert_rows,
    create_comparison,
    create_df,
)
from twinsift.learning import link_candidates
from twinsift.learning.classifiers import (
    run_adversarial_validation,
    score_defect_probability,
)
from twinsift.learning.clusters import cluster_changes
from twinsift.learning.conversions import fit_linear_conversions
from twinsift.learning.linkage import link_records
from twinsift.learning.rewrite_rules import learn_rewrite_rules


@pytest.fixture
def held_out(spark):
    return F.expr("k % 5 = 0")


@pytest.fixture
def amounts(spark):
    """Build a comparison with every third amount negated and the rest one cent lower, plus edge-case rows."""
    left = [(key, 10.0 + key, "memo") for key in range(300)] + [
        (300, NAN, None),
        (301, 1.0, "a"),
        (302, 1.0, "a"),
    ]
    right = [
        (key, -amount if key % 3 == 0 else amount - 0.01, memo)
        for key, amount, memo in left[:300]
    ]
    right += [(300, INF, ""), (301, 1.0, "a"), (302, 2.0, "a"), (302, 3.0, "a")]
    return create_comparison(spark, "k int, amount double, memo string", left, right)


def test_defect_classifier_learns_without_label_leakage(spark, amounts, held_out):
    def score_defects(flip_held_out: bool) -> list:
        labels = [
            (key, int((key % 3 == 0) != (flip_held_out and key % 5 == 0)))
            for key in range(300)
        ]
        return sorted(
            score_defect_probability(
                amounts,
                create_df(spark, "k int, label int", [*labels, (3, 0)]),
                held_out,
            ).collect()
        )

    rows = score_defects(flip_held_out=False)
    assert [row.k for row in rows] == list(range(301))
    assert (rows[3].label, rows[300].label) == (1, None)
    assert all(0 <= row.score <= 1 for row in rows)
    assert roc_auc((row.label, row.score) for row in rows[:300] if row.held_out) > 0.95
    assert [row.score for row in score_defects(flip_held_out=True)] == [
        row.score for row in rows
    ]


def test_defect_score_is_neutral_with_single_class_training_data(
    spark, amounts, held_out
):
    scores_df = score_defect_probability(
        amounts, create_df(spark, "k int, label int", [(1, 0), (5, 1)]), held_out
    )
    assert_rows(scores_df.select("score").distinct(), [(0.5,)])


def test_adversarial_validation_separates_sides_using_only_value_columns(
    spark, held_out
):
    rng = random.Random(1)
    edge_cases = [
        (1000, NAN, None),
        (1005, NAN, None),
        (1010, -INF, True),
        (1011, None, False),
        (None, 1.0, True),
    ]
    left, right = (
        [(key, rng.gauss(mean, 1), rng.random() < 0.5) for key in range(500)]
        + edge_cases * 2
        for mean in (0, 2)
    )
    rows = run_adversarial_validation(
        create_comparison(spark, "k int, x double, flag boolean", left, right), held_out
    ).collect()
    assert len(rows) == 2 * 103
    assert roc_auc((row.side == "right", row.score) for row in rows) > 0.8
    assert len({row.score for row in rows if row.k in (1000, 1005)}) == 1


def test_linear_conversions_recover_slope_and_intercept(spark):
    left = [(key, float(key), float(key), 1.0, None) for key in range(10)] + [
        (10, NAN, INF, None, None)
    ]
    right = [(key, 1.8 * key + 32, 4.0, float(key), 1.0) for key in range(11)]
    columns = ["degrees", "frozen", "constant", "unused"]
    comparison = create_comparison(
        spark, "k int, " + ", ".join(f"{name} double" for name in columns), left, right
    )
    expected = [
        ("degrees", 10, 1.8, 32.0, 1.0),
        ("frozen", 10, 0.0, 4.0, None),
        ("constant", 10, None, None, None),
        ("unused", 0, None, None, None),
    ]
    assert_close_rows(fit_linear_conversions(comparison, columns), expected)


def test_unchanged_column_with_large_values_fits_exactly(spark):
    rng = random.Random(4)
    rows = [(key, rng.uniform(0, 1e150)) for key in range(200)]
    assert_rows(
        fit_linear_conversions(
            create_comparison(spark, "k int, x double", rows, rows), ["x"]
        ),
        [("x", 200, 1.0, 0.0, 1.0)],
    )


def test_clusters_rows_by_changed_columns(spark):
    patterns = (
        [(1, 1, 0, 0, 0)] * 30
        + [(0, 0, 1, None, 0)] * 15
        + [(0, 0, 1, 1, 1)] * 5
        + [(0, 0, 0, 0, 0)]
    )
    right = [(key, *pattern) for key, pattern in enumerate(patterns)]
    left = [(key, 0, 0, 0, 0, 0) for key, *_ in right]
    comparison = create_comparison(
        spark, "k int, a int, b int, c int, d int, e int", left, right
    )
    rows = sorted(cluster_changes(comparison, groups=2).collect())
    assert [row.group_no == rows[0].group_no for row in rows] == [True] * 30 + [
        False
    ] * 20
    assert [row.description for row in rows] == ["a"] * 30 + ["not a"] * 20
    assert [row.changed_count for row in rows] == [2] * 45 + [3] * 5
    assert [row.squared_distance for row in rows] == pytest.approx(
        [0] * 30 + [0.25**2] * 15 + [0.75**2] * 5
    )
    assert_rows(cluster_changes(comparison.where("k IN (0, 50)")), [(0, 2, 0, 0.0, "")])
    assert cluster_changes(comparison.where("k = 50")).isEmpty()


def test_links_records_despite_typos_and_frequent_values(spark, held_out):
    rng = random.Random(2)

    # Synthetic people. A third share one email address, and a few are identifiable only by (city, band, day).
    def make_person(key: int) -> tuple:
        name = (
            None if key % 25 == 0 else "".join(rng.choices(string.ascii_lowercase, k=9))
        )
        email = (
            None
            if name is None
            else "none@example.invalid" if key % 3 == 0 else f"{name}@example.invalid"
        )
        return (
            key,
            name,
            email,
            f"city of {'abcdefghij'[key % 10] * 4}",
            key // 10 % 10,
            key // 100,
        )

    def perturb_name(key: int, name: str | None, *rest) -> tuple:
        return key, name and rng.choice([name, name.upper(), name[1:]]), *rest

    left = [make_person(key) for key in range(600)]
    unmatched_row = (1000, "nobody known", "nobody@example.invalid", "nowhere", 1, 77)
    schema = "k int, name string, mail string, city string, band int, day int"
    comparison = create_comparison(
        spark,
        schema,
        [*left, unmatched_row, (1001, *[None] * 5)],
        [perturb_name(*row) for row in left],
    )
    links = {
        row.left_id: row
        for row in link_records(comparison, list(comparison.values), held_out).collect()
    }
    assert sorted(links) == [*range(0, 600, 5), 1000, 1001]
    assert sum(row.right_id == key for key, row in links.items()) >= 0.97 * 120
    assert links[1000][1:] == links[1001][1:] == (None, None)


def test_link_requires_exact_match_on_at_least_one_column(spark, held_out):
    left = [(5, "ab", None), (10, "cd", "ef")]
    right = [(1, "AB", None), (2, "CD", "ef")]
    links_df = link_records(
        create_comparison(spark, "k int, x string, y string", left, right),
        ["x", "y"],
        held_out,
    )
    assert_rows(links_df.drop("score"), [(5, None), (10, 2)])


def test_links_misspelled_names_when_other_columns_are_constant(spark, held_out):
    rng = random.Random(5)
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(30)]
    left = [(key, name, "one city", "retail") for key, name in enumerate(names)]
    right = [(100 + key, f"{name[:5]}#{name[6:]}", *rest) for key, name, *rest in left]
    comparison = create_comparison(
        spark, "k int, name string, city string, segment string", left, right
    )
    links_df = link_records(comparison, list(comparison.values), held_out)
    assert_rows(links_df.drop("score"), [(key, 100 + key) for key in range(30)])


@pytest.mark.parametrize("rare_rows", [1, 12])
def test_link_scores_match_best_brute_force_scores(
    spark, held_out, monkeypatch, rare_rows
):
    monkeypatch.setattr(link_candidates, "RARE_ROWS", rare_rows)
    rng = random.Random(6)
    texts = [
        None,
        "AAAAx",
        *(letter * 4 + suffix for letter in "abc" for suffix in "xy"),
    ]
    left, right = (
        [(key, *rng.choices(texts, k=4)) for key in keys]
        for keys in (range(80), range(100, 200))
    )

    def score_agreement(old: str | None, new: str | None) -> float:
        if old is None or new is None:
            return 0 if old is None else -1
        return (
            1
            if old.lower() == new.lower()
            else 0.5 if old[0].lower() == new[0].lower() else -1
        )

    def compute_best_score(left_values: list) -> float | None:
        candidates = [
            right_values
            for _, *right_values in right
            if any(a and a == b for a, b in zip(left_values, right_values))
        ]
        log_odds = max(
            (
                sum(map(score_agreement, left_values, right_values))
                for right_values in candidates
            ),
            default=-1,
        )
        return 1 / (1 + math.exp(-log_odds)) if log_odds >= 0 else None

    comparison = create_comparison(
        spark, "k int, a string, b string, c string, d string", left, right
    )
    links_df = link_records(comparison, list(comparison.values), held_out)
    assert_close_rows(
        links_df.drop("right_id"),
        [(key, compute_best_score(left_values)) for key, *left_values in left],
    )


def test_rewrite_rules_preserve_labels_for_high_cardinality_mappings(spark):
    left = [(key, f"old {key % 150}", date(2024, 1, 1)) for key in range(3000)]
    right = [(key, f"new {key % 150}", day) for key, _, day in left]
    rules_df = learn_rewrite_rules(
        create_comparison(spark, "k int, code string, day date", left, right),
        ["code"],
        "day",
        500,
    )
    assert_rows(
        rules_df.select("rewrite"),
        [(f"changed from 'old {code}' to 'new {code}'",) for code in range(150)],
    )


def test_rewrite_rules_recover_injected_transformations(spark):
    rng = random.Random(3)

    def make_transaction(key: int) -> tuple:
        kind = rng.choice(["fee", "sale", None])
        unit = rng.choice("xy")
        day = date(2024, rng.randint(1, 6), 1)
        return key, kind, unit, day, rng.uniform(1, 99)

    def apply_rewrites(
        key: int, kind: str | None, unit: str, day: date, amount: float
    ) -> tuple:
        factor = 100 if kind == "fee" and day.month > 4 else 1
        return (
            key,
            kind,
            "z" if (kind, unit) == (None, "x") else unit,
            day,
            amount * factor,
        )

    left = [make_transaction(key) for key in range(3000)]
    right = [apply_rewrites(*row) for row in left]
    edge_cases = [(5000, None, None, None, NAN), (None, "fee", "x", None, 1.0)]
    schema = "k int, kind string, unit string, day date, amount double"
    comparison = create_comparison(
        spark, schema, left + edge_cases, [*right, (5000, "fee", None, None, INF)]
    )
    rules_df = learn_rewrite_rules(comparison, ["kind", "unit"], "day")
    expected = [
        (
            1,
            "if kind is null and unit = 'x' then unit changed from 'x' to 'z'",
            1.0,
            1.0,
        ),
        (
            2,
            "if kind = 'fee' and day since 2024-05 then amount multiplied by 100.0",
            1.0,
            1.0,
        ),
    ]
    assert_rows(
        rules_df.select("rule_no", "rule", "confidence", "held_out_confidence"),
        expected,
    )
