"""Build a migration scorecard using per-dataset keys and column exclusions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from twinsift.functions.names import literal
from twinsift.operators.comparison import Comparison
from twinsift.operators.key_counts import key_states
from twinsift.operators.rules import Rules
from twinsift.sources.datasets import Dataset
from twinsift.sources.frames import union_all


def build_scorecard(
    datasets: Iterable[Dataset], rules: Mapping[str, Rules]
) -> DataFrame:
    """Return the left-only, right-only, matching and changed key counts and the match rate for each dataset.

    ``rules`` is keyed by dataset name. All datasets are validated before any is read.
    """
    return union_all(
        key_states(
            Comparison.of(dataset.left, dataset.right, rules[dataset.name])
        ).selectExpr(
            f"{literal(dataset.name)} AS dataset",
            "count_if(key_state = 'D') AS left_only_keys",
            "count_if(key_state = 'I') AS right_only_keys",
            "count_if(key_state IS NULL) AS matching_keys",
            "count_if(key_state = 'C') AS changed_keys",
            "try_divide(count_if(key_state IS NULL), count(*)) AS match_rate",
        )
        for dataset in datasets
    )
