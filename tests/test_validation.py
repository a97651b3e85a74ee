"""Tests for column selection and column name validation."""

from __future__ import annotations

import pytest

from twinsift import Labels, Rules, SchemaMismatch, diff, schema_problem

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("left", "right", "rules", "summary"),
    [
        ("k v v", "k v", Rules(["k"]), "The datasets have duplicate columns."),
        ("k v w", "k v v", Rules(["k"]), "The datasets have duplicate columns."),
        ("k v w", "k v", Rules(["other"]), "The number of columns doesn't match."),
        (
            "k v",
            "k",
            Rules(["k"], exclude_patterns=[".*"]),
            "The schema must not be empty",
        ),
        ("k v", "v k", Rules(["k"]), "The datasets do not have the same schema."),
        ("k v", "k V", Rules(["k"]), "The datasets do not have the same schema."),
        ("k v", "k v", Rules(["K"]), "Some pk columns do not exist"),
        ("k v", "k v", Rules(["k", "k"]), "Some pk columns do not exist"),
        ("k v", "k v", Rules(["k"], exclude=["k"]), "Some pk columns do not exist"),
        (
            "diff_type v",
            "diff_type v",
            Rules(),
            "The pk columns must not contain the diffType column name",
        ),
        (
            "k v",
            "k v",
            Rules(["k"], labels=Labels(changed_column="k")),
            "The pk columns must not contain the changed columns column name",
        ),
        ("k a A", "k a A", Rules(["k"]), "Some column names differ only by case."),
        (
            "left_v v",
            "left_v v",
            Rules(["left_v"]),
            "The diff would have several columns of one name.",
        ),
    ],
)
def test_reports_first_schema_problem(left, right, rules, summary):
    problem = schema_problem(left.split(), right.split(), rules)
    assert problem.summary == summary
    assert problem.message.startswith(summary)


@pytest.mark.parametrize(
    ("left", "right", "rules"),
    [
        ("k v", "k v", Rules()),
        ("k diff_type changed_columns", "k diff_type changed_columns", Rules(["k"])),
        (
            "k x x v",
            "k v etl_1",
            Rules(["k"], exclude=["x"], exclude_patterns=[r"etl_\d"]),
        ),
    ],
)
def test_compatible_schemas_pass_validation(left, right, rules):
    assert schema_problem(left.split(), right.split(), rules) is None


def test_error_messages_include_column_names():
    assert schema_problem(["k", "v"], ["k"], Rules()).message.splitlines()[1:] == [
        "Left column names (2): k::v",
        "Right column names (1): k",
    ]
    assert "absent" in schema_problem(["k"], ["k"], Rules(["k", "absent"])).message


def test_exclude_patterns_require_case_sensitive_full_match():
    rules = Rules(exclude_patterns=["etl_.*", "stat", "KIND", "a|b"])
    assert rules.kept(["etl_batch", "my_etl_", "status", "kind", "a", "ab"]) == [
        "my_etl_",
        "status",
        "kind",
        "ab",
    ]


def test_exclude_patterns_use_java_regex_syntax():
    rules = Rules(exclude_patterns=[r"\Qa.b\E", r"\p{Alpha}+_\p{Digit}", "[a-z&&[^e]]"])
    assert rules.kept(["a.b", "axb", "code_1", "cöde_1", "d", "e"]) == [
        "axb",
        "cöde_1",
        "e",
    ]


def test_excluded_names_are_matched_literally():
    assert Rules(exclude=["a.c"]).kept(["abc", "a.c"]) == ["abc"]


def test_rules_reject_string_instead_of_column_list():
    with pytest.raises(TypeError):
        Rules("id")


def test_diff_raises_schema_mismatch_with_reason(spark):
    with pytest.raises(SchemaMismatch, match="Some pk columns do not exist"):
        diff(spark.range(1), spark.range(1), ["absent"])
