"""List the ready-made checks, or run one on a folder of exported tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from twinsift.queries import (
    breakdowns,
    causes,
    counterparts,
    daily_balances,
    drift,
    estimates,
    key_checks,
    learned,
    reconciliation,
    row_diffs,
    stored_results,
)
from twinsift.session import session_builder

Check = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    row_diffs,
    breakdowns,
    causes,
    reconciliation,
    drift,
    key_checks,
    counterparts,
    stored_results,
    daily_balances,
    estimates,
    learned,
)


def discover_checks(topics: Sequence[ModuleType] = TOPICS) -> dict[str, Check]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for topic in topics
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


def format_catalog(topics: Sequence[ModuleType] = TOPICS) -> str:
    """Format a listing of the topics and their checks, each with the first line of its docstring."""
    lines = []
    for topic in topics:
        lines += [
            _docstring_summary(topic),
            *(
                f"  {name}: {_docstring_summary(check)}"
                for name, check in discover_checks([topic]).items()
            ),
            "",
        ]
    return "\n".join(lines)


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def main(
    argv: Sequence[str] | None = None,
    topics: Sequence[ModuleType] = TOPICS,
    program: str = "twinsift-check",
) -> None:
    """Run the CLI with the checks from the given topic modules."""
    checks = discover_checks(topics)
    parser = argparse.ArgumentParser(
        program,
        description=__doc__,
        epilog=format_catalog(topics),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "check", choices=checks, metavar="CHECK", help="one of the checks below"
    )
    parser.add_argument(
        "folder", metavar="FOLDER", help="where the tables lie, each as NAME.parquet"
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for the whole result; default: show its start",
    )
    args = parser.parse_args(argv)

    result_df = checks[args.check](
        session_builder(args.check).getOrCreate(), args.folder
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
