"""Compare all Parquet datasets under two parent folders."""

from __future__ import annotations

import logging
from collections.abc import Callable, Generator, Mapping
from contextlib import closing
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.patterns import validate_patterns
from twinsift.operators.first_differences import SAMPLE_ROWS
from twinsift.operators.ordered import MAX_RANK
from twinsift.operators.rules import Rules
from twinsift.plans.journal import Journal
from twinsift.plans.judging import DatasetBatch, failure_verdict
from twinsift.plans.parallel import CONCURRENT_JOBS, run_in_parallel
from twinsift.sinks.report import write_report
from twinsift.sinks.samples import place_sample, stage_samples
from twinsift.sources.datasets import (
    DATASET_NO,
    Dataset,
    DatasetPaths,
    batch_by_schema,
    find_datasets,
    open_dataset,
)
from twinsift.sources.files import Files, join_path
from twinsift.sources.frames import metadata_frame
from twinsift.sources.scratch import get_checkpoint_folder
from twinsift.verdicts import Status, Verdict, build_summary

BATCH_SIZE, BATCH_BYTES = 32, 64 << 30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionRun:
    """Inputs, outputs and settings of a collection run.

    Attributes:
        left_folder, right_folder: Parent folders; each sub-folder is one Parquet dataset.
        report_folder: Output folder for the text report and the JSON summary.
        sample_folder: Output folder for samples, with one JSON Lines sub-folder per differing dataset.
        rules: Default keys and exclusions for datasets without an override.
        dataset_rules: Key and exclusion overrides by dataset name.
        sample_rows: Number of diff rows per sample.
        state_folder: If set, progress is persisted here so that a run with the same settings can resume.
        include_files: Whether to also treat single ``NAME.parquet`` files as datasets.
        with_reasons: Whether the report includes the reasons for schema mismatches and dataset failures.
        batch_size, batch_bytes: Maximum number and total size of same-schema datasets compared in the same Spark
            jobs. Work on in-flight batches is lost if the run is interrupted.
        concurrency: Maximum number of concurrent batches.
    """

    left_folder: str
    right_folder: str
    report_folder: str
    sample_folder: str
    rules: Rules = Rules()
    dataset_rules: Mapping[str, Rules] = field(default_factory=dict)
    sample_rows: int = SAMPLE_ROWS
    state_folder: str | None = None
    include_files: bool = False
    with_reasons: bool = False
    batch_size: int = BATCH_SIZE
    batch_bytes: int = BATCH_BYTES
    concurrency: int = CONCURRENT_JOBS

    def __post_init__(self) -> None:
        if not 1 <= self.sample_rows <= MAX_RANK:
            raise ValueError(
                f"A sample has 1 to {MAX_RANK} rows; publish the diff to get more"
            )
        if min(self.batch_size, self.concurrency) < 1:
            raise ValueError("Batch size and concurrency must be positive")

    def rules_for(self, dataset: str) -> Rules:
        """Return the rules for a dataset, falling back to the defaults."""
        return self.dataset_rules.get(dataset, self.rules)

    def result_settings(self) -> dict:
        """Return the settings that stored verdicts and samples depend on."""
        folders = [
            folder.removesuffix("/")
            for folder in (self.left_folder, self.right_folder, self.sample_folder)
        ]
        return {
            "folders": folders,
            "rules": asdict(self.rules),
            "dataset_rules": {
                name: asdict(rules) for name, rules in self.dataset_rules.items()
            },
            "sample_rows": self.sample_rows,
        }


class _Outcome(NamedTuple):
    verdict: Verdict
    staged_sample: str | None = None


def compare_folders(
    spark: SparkSession,
    run: CollectionRun,
    on_verdict: Callable[[Verdict], None] | None = None,
) -> DataFrame:
    """Compare every dataset, write the samples and the report, and return a summary with one row per dataset.

    A dataset that cannot be read, compared or sampled is reported as failed and the run continues. An existing
    sample folder also fails its dataset and is left untouched, unless an interrupted attempt of this run created it.
    ``on_verdict`` is called as each dataset finishes; any exception it raises aborts the run.
    An invalid exclusion pattern raises ``InvalidPatternError`` before anything is read.
    """
    for rules in (run.rules, *run.dataset_rules.values()):
        validate_patterns(rules.exclude_patterns)
    get_checkpoint_folder(spark)
    files = Files(spark)
    dataset_paths = find_datasets(
        spark, run.left_folder, run.right_folder, include_files=run.include_files
    )
    if unknown_datasets := sorted(
        run.dataset_rules.keys() - {paths.name for paths in dataset_paths}
    ):
        _log.warning(
            "There are rules for %s, but neither folder has such a dataset",
            ", ".join(unknown_datasets),
        )
    journal = None
    if run.state_folder:
        journal = Journal(
            files, run.state_folder, run.result_settings(), run.sample_folder
        )
    completed = dict(journal.finished) if journal else {}

    pending = [paths for paths in dataset_paths if paths.name not in completed]
    with closing(_evaluate_pending(spark, run, pending)) as outcomes:
        for outcome in outcomes:
            verdict = _commit_outcome(files, run, journal, outcome)
            completed[verdict.dataset] = verdict
            _log.info(
                "%s: %s (%d of %d)",
                verdict.dataset,
                verdict.status,
                len(completed),
                len(dataset_paths),
            )
            if on_verdict:
                on_verdict(verdict)

    verdicts = [completed[name] for name in sorted(completed)]
    write_report(files, run.report_folder, verdicts, with_reasons=run.with_reasons)
    return build_summary(spark, verdicts)


def _evaluate_pending(
    spark: SparkSession, run: CollectionRun, pending: list[DatasetPaths]
) -> Generator[_Outcome, None, None]:
    def try_open_dataset(paths: DatasetPaths) -> Dataset | Verdict:
        try:
            return open_dataset(spark, paths)
        except Exception as error:
            return failure_verdict(paths.name, error)

    open_results = list(
        run_in_parallel(spark, try_open_dataset, pending, run.concurrency)
    )
    yield from (_Outcome(item) for item in open_results if isinstance(item, Verdict))
    datasets = [item for item in open_results if isinstance(item, Dataset)]
    batches = [[dataset] for dataset in datasets if dataset.name in run.dataset_rules]
    default_rule_datasets = (
        dataset for dataset in datasets if dataset.name not in run.dataset_rules
    )
    batches += batch_by_schema(default_rule_datasets, run.batch_size, run.batch_bytes)
    with closing(
        run_in_parallel(spark, partial(_evaluate_batch, run), batches, run.concurrency)
    ) as results:
        for outcomes in results:
            yield from outcomes


def _evaluate_batch(run: CollectionRun, datasets: list[Dataset]) -> list[_Outcome]:
    """Compare a batch. On error, bisect it and retry, so that only the faulty datasets are marked as failed."""
    try:
        batch = DatasetBatch(datasets, run.rules_for(datasets[0].name))
        verdicts, staged_samples = batch.verdicts(), {}
        if any(verdict.status == Status.DIFFERENT for verdict in verdicts):
            staged_samples = stage_samples(batch.samples(run.sample_rows), DATASET_NO)
        return [
            _Outcome(verdict, staged_samples.get(index))
            for index, verdict in enumerate(verdicts)
        ]
    except Exception as error:
        if len(datasets) == 1:
            return [_Outcome(failure_verdict(datasets[0].name, error))]
    midpoint = len(datasets) // 2
    return _evaluate_batch(run, datasets[:midpoint]) + _evaluate_batch(
        run, datasets[midpoint:]
    )


def _commit_outcome(
    files: Files, run: CollectionRun, journal: Journal | None, outcome: _Outcome
) -> Verdict:
    """Commit the staged sample before recording the verdict, so that a finished dataset always has its sample."""
    verdict = outcome.verdict
    name = outcome.verdict.dataset
    if outcome.staged_sample:
        folder = join_path(run.sample_folder, name)
        can_overwrite = journal is not None and journal.may_replace_sample(name)
        try:
            place_sample(files, outcome.staged_sample, folder, replace=can_overwrite)
            verdict = replace(verdict, sample_path=folder)
        except Exception as error:
            verdict = failure_verdict(name, error)
    return journal.record(verdict) if journal else verdict


def list_datasets(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    *,
    include_files: bool = False,
) -> DataFrame:
    """List datasets without comparing them. Returns ``dataset``, ``presence``, ``left_count`` and ``right_count``."""
    dataset_paths = find_datasets(
        spark, left_folder, right_folder, include_files=include_files
    )
    opened_datasets = run_in_parallel(
        spark, partial(open_dataset, spark), dataset_paths
    )

    def summarize_batch(datasets: list[Dataset]) -> list[tuple]:
        batch = DatasetBatch(datasets)
        presence = batch.missing or "BOTH_PRESENT"
        return [
            (dataset.name, presence, sizes.left, sizes.right)
            for dataset, sizes in zip(datasets, batch.sizes)
        ]

    rows = chain.from_iterable(
        run_in_parallel(
            spark,
            summarize_batch,
            batch_by_schema(opened_datasets, BATCH_SIZE, BATCH_BYTES),
        )
    )
    return metadata_frame(
        spark,
        sorted(rows),
        "dataset string, presence string, left_count long, right_count long",
    )
