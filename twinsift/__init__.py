"""Compare two snapshots of tabular data on Spark: find, explain, track and repair their differences."""

from twinsift.functions.types import IncomparableTypes
from twinsift.operators.comparison import Comparison
from twinsift.operators.narrowing import narrow_to_differing_keys
from twinsift.operators.row_diff import diff, diff_rows
from twinsift.operators.rules import Labels, Rules
from twinsift.operators.validation import SchemaMismatch, schema_problem
from twinsift.plans.collection import CollectionRun, compare_folders
from twinsift.plans.judging import judge_dataset
from twinsift.sources.datasets import Dataset
from twinsift.sources.stored_table import StoredTable
from twinsift.verdicts import Status, Verdict

__all__ = [
    "CollectionRun",
    "Comparison",
    "Dataset",
    "IncomparableTypes",
    "Labels",
    "Rules",
    "SchemaMismatch",
    "Status",
    "StoredTable",
    "Verdict",
    "compare_folders",
    "diff",
    "diff_rows",
    "judge_dataset",
    "narrow_to_differing_keys",
    "schema_problem",
]
