"""Compare all Parquet datasets under two folders; write samples of the differences and a report."""

from __future__ import annotations

import argparse
import json
import logging
import sys
import time
from collections.abc import Sequence
from pathlib import Path
from typing import NoReturn
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.patterns import InvalidPatternError
from twinsift.operators.first_differences import SAMPLE_ROWS
from twinsift.operators.rules import Rules
from twinsift.plans.collection import CollectionRun, compare_folders
from twinsift.session import session_builder
from twinsift.verdicts import get_failed_datasets, get_invalid_datasets

EXIT_MATCH = 0
EXIT_MISMATCH = 1
EXIT_USAGE = 2
EXIT_FAILURES = 3
# Config key for passing arguments to a Spark shell, which takes no application arguments of its own.
ARGUMENTS_CONF_KEY = "spark.driver.args"

_log = logging.getLogger(__name__)


class _RaisingArgumentParser(argparse.ArgumentParser):
    """Argument parser that raises on errors instead of exiting, since it may be running in a notebook."""

    def knows(self, token: str) -> bool:
        """Return whether a token is a recognized flag, or a recognized option in ``--name=value`` form."""
        name, has_value, _ = token.partition("=")
        option = self._option_string_actions.get(name)
        return (
            option is not None
            and option.dest != "help"
            and bool(has_value) == (option.nargs != 0)
        )

    def error(self, message: str) -> NoReturn:
        raise ValueError(f"{message}\n{self.format_usage()}")


def _path(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("the path is empty")
    return text


def _resolve_local_path(text: str) -> str:
    """Resolve a path with no URI scheme against the local filesystem rather than the cluster's storage."""
    return text if urlsplit(_path(text)).scheme else f"file://{Path(text).absolute()}"


def _parse_names(text: str) -> list[str]:
    return [name for name in text.split(",") if name.strip()]


def _load_rules_file(path: str) -> dict[str, Rules]:
    """Load a local JSON file such as ``{"ledger": {"keys": ["id"], "exclude": ["note"], "exclude_patterns": []}}``."""
    try:
        return {
            dataset: Rules(**rules)
            for dataset, rules in dict(json.loads(Path(path).read_bytes())).items()
        }
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = _RaisingArgumentParser(
        prog="twinsift", description=__doc__, allow_abbrev=False
    )
    add = parser.add_argument
    # The six original options. If one is repeated, its first value is used.
    required_kwargs = {"action": "append", "required": True, "metavar": "PATH"}
    add(
        "--firstPath",
        type=_path,
        help="parent folder of the #1 (left) datasets",
        **required_kwargs,
    )
    add(
        "--secondPath",
        type=_path,
        help="parent folder of the #2 (right) datasets",
        **required_kwargs,
    )
    add(
        "--localResultPath",
        type=_resolve_local_path,
        help="folder for the report",
        **required_kwargs,
    )
    add(
        "--hdfsResultPath",
        type=_path,
        help="folder for the samples of differences",
        **required_kwargs,
    )
    add(
        "--primaryKeys",
        type=_parse_names,
        action="append",
        metavar="A,B",
        help="key columns; default: whole rows",
    )
    add(
        "--excluded",
        type=_parse_names,
        action="append",
        metavar="A,B",
        help="Java patterns of column names to ignore",
    )

    add(
        "--rulesFile",
        type=_load_rules_file,
        default={},
        metavar="FILE",
        help="JSON with keys and exclusions by dataset",
    )
    add(
        "--sampleRows",
        type=int,
        default=SAMPLE_ROWS,
        metavar="N",
        help="rows per sample; default: %(default)s",
    )
    add(
        "--statePath",
        type=_path,
        metavar="PATH",
        help="keep progress here, and resume from it",
    )
    add(
        "--includeFiles",
        action="store_true",
        help="take single NAME.parquet files for datasets too",
    )
    add(
        "--withReasons",
        action="store_true",
        help="explain schema mismatches and failures in the report",
    )
    return parser


def parse_arguments(arguments: Sequence[str]) -> CollectionRun:
    """Parse command-line arguments into a ``CollectionRun``. Raises ``ValueError`` if any are missing or unknown."""
    args = _build_parser().parse_args(arguments)
    [keys, *_], [patterns, *_] = args.primaryKeys or [[]], args.excluded or [[]]
    return CollectionRun(
        left_folder=args.firstPath[0],
        right_folder=args.secondPath[0],
        report_folder=args.localResultPath[0],
        sample_folder=args.hdfsResultPath[0],
        rules=Rules(keys, exclude_patterns=patterns),
        dataset_rules=args.rulesFile,
        sample_rows=args.sampleRows,
        state_folder=args.statePath,
        include_files=args.includeFiles,
        with_reasons=args.withReasons,
    )


def run_with_arguments(
    spark: SparkSession, arguments: Sequence[str] | None = None
) -> DataFrame:
    """Run a comparison from command-line arguments in an existing session and return its summary.

    By default the arguments are read from ``ARGUMENTS_CONF_KEY`` in the session config.
    """
    if arguments is None:
        arguments = extract_arguments(spark.conf.get(ARGUMENTS_CONF_KEY, ""))
    return compare_folders(spark, parse_arguments(arguments))


def extract_arguments(conf_value: str) -> list[str]:
    """Return the first occurrence of each recognized option in a config value, and warn about unknown tokens."""
    parser = _build_parser()
    known_args = {}
    unknown_args = []
    for token in conf_value.split():
        if parser.knows(token):
            known_args.setdefault(token.partition("=")[0], token)
        else:
            unknown_args.append(token)
    if unknown_args:
        # Log option names only: values meant for other tools may contain secrets.
        names = (
            token.partition("=")[0] if token.startswith("--") else "..."
            for token in unknown_args
        )
        _log.warning("Ignoring words in %s: %s", ARGUMENTS_CONF_KEY, " ".join(names))
    return list(known_args.values())


def main(arguments: Sequence[str] | None = None) -> int:
    """Run from the command line and return the exit code."""
    try:
        run = parse_arguments(sys.argv[1:] if arguments is None else arguments)
    except ValueError as error:
        print(error, file=sys.stderr)
        return EXIT_USAGE
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("twinsift").setLevel(logging.INFO)

    start_time = time.monotonic()
    try:
        summary_df = compare_folders(session_builder().getOrCreate(), run)
    except InvalidPatternError as error:
        print(error, file=sys.stderr)
        return EXIT_USAGE
    except Exception:
        # An uncaught exception would exit with code 1, which is indistinguishable from EXIT_MISMATCH.
        _log.exception("The run could not be completed")
        return EXIT_FAILURES
    invalid_count = get_invalid_datasets(summary_df).count()
    failed_count = get_failed_datasets(summary_df).count()
    _log.info(
        "Done in %.0f s: %d not matching, %d failed",
        time.monotonic() - start_time,
        invalid_count - failed_count,
        failed_count,
    )
    if failed_count:
        return EXIT_FAILURES
    return EXIT_MISMATCH if invalid_count else EXIT_MATCH
