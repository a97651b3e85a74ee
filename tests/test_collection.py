"""Tests for folder comparison: dataset discovery, verdicts, samples, reports, failures, resuming and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows, create_df
from twinsift import (
    CollectionRun,
    Dataset,
    Rules,
    Status,
    Verdict,
    cli,
    compare_folders,
    judge_dataset,
)
from twinsift.plans import judging
from twinsift.plans.collection import list_datasets
from twinsift.sinks.report import format_report_lines
from twinsift.sources.datasets import DatasetPaths, batch_by_schema, open_dataset
from twinsift.verdicts import get_failed_datasets, get_invalid_datasets

STARS = "*" * 82


def write_table(folder: Path, **columns: list) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    file = folder / "part-0.parquet"
    pq.write_table(
        pa.table(
            {
                name: values or pa.array([], pa.int64())
                for name, values in columns.items()
            }
        ),
        file,
    )
    return file


def create_collection_run(root: Path, **settings) -> CollectionRun:
    folders = (str(root / name) for name in ("left", "right", "report", "samples"))
    return CollectionRun(
        *folders, Rules(["k"], exclude_patterns=["etl_.*"]), **settings
    )


def sample(root: Path, dataset: str) -> list[dict]:
    files = [
        file
        for file in (root / "samples" / dataset).iterdir()
        if file.suffix == ".json"
    ]
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def collect_outcomes(summary_df) -> list[tuple]:
    return [tuple(row[:5]) for row in summary_df.collect()]


def test_run_produces_verdicts_samples_and_report(spark, tmp_path):
    left = tmp_path / "left"
    right = tmp_path / "right"
    write_table(left / "same", k=[1, 1], v=["a", "a"], etl_run=[1, 2])
    write_table(right / "same", k=[1], v=["a"])
    write_table(left / "changed", k=[1, 2], v=["a", "b"])
    write_table(right / "changed", k=[1, 1], v=["é", None])
    write_table(left / "drifted", k=[1], v=["a"], etl_run=[1])
    write_table(right / "drifted", v=["a"], k=[1])
    write_table(left / "clash", k=[1], v=[True])
    write_table(right / "clash", k=[1], v=[1])
    write_table(left / "lost", k=[1])
    write_table(right / "new", k=[])
    (left / "void").mkdir()
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "comparison_result.txt").write_text("older report\n" * 500)

    summary_df = compare_folders(spark, create_collection_run(tmp_path))

    assert collect_outcomes(summary_df) == [
        ("changed", "DIFFERENT", 2, 2, 3),
        ("clash", "FAILED", None, None, None),
        ("drifted", "SCHEMA_MISMATCH", 1, 1, None),
        ("lost", "RIGHT_MISSING", 1, None, None),
        ("new", "LEFT_MISSING", None, 0, None),
        ("same", "MATCH", 2, 1, 0),
        ("void", "BOTH_MISSING", None, None, None),
    ]
    invalid_datasets = [
        row.dataset for row in get_invalid_datasets(summary_df).collect()
    ]
    assert invalid_datasets == ["changed", "clash", "drifted", "lost", "new"]
    assert "Column v" in get_failed_datasets(summary_df).first().message
    assert summary_df.where("dataset = 'same'").first().ignored_columns == ["etl_run"]
    assert [folder.name for folder in (tmp_path / "samples").iterdir()] == ["changed"]
    assert sample(tmp_path, "changed") == [
        {"diff_type": "C", "changed_columns": "v", "k": 1, "left_v": "a"},
        {
            "diff_type": "C",
            "changed_columns": "v",
            "k": 1,
            "left_v": "a",
            "right_v": "é",
        },
        {"diff_type": "D", "changed_columns": "", "k": 2, "left_v": "b"},
    ]
    summary_lines = (
        (tmp_path / "report" / "comparison_summary.json").read_text().splitlines()
    )
    assert [Verdict.from_json(line).status for line in summary_lines] == [
        row[1] for row in collect_outcomes(summary_df)
    ]
    assert (tmp_path / "report" / "comparison_result.txt").read_text() == (
        f"""[INFO]: Valid data information is omitted.
{STARS}

[changed] discrepancies:
\t[INFO] #1 dataset count: 2
\t[INFO] #2 dataset count: 2
\t[WARN] 3 records have data discrepancies.
\t\tDiscrepancies' HDFS path: {tmp_path}/samples/changed


[drifted] discrepancies:
\t[INFO] #1 dataset count: 1
\t[INFO] #2 dataset count: 1
\t[WARN] #1 dataset schema differs from #2 dataset schema.
\t\t #1 schema: k::v::etl_run
\t\t #2 schema: v::k


[lost] discrepancies:
\t[INFO] #1 dataset count: 1
\t[WARN] #2 dataset is empty.


[new] discrepancies:
\t[INFO] #2 dataset count: 0
\t[WARN] #1 dataset is empty.


{STARS}
[INFO]: Parquet comparison finished.
[ERROR] Directory [clash] comparison failed.
"""
    )


def test_report_includes_reasons_when_requested():
    verdicts = [
        Verdict.failure("b", OSError("disk full")),
        Verdict("a", Status.SCHEMA_MISMATCH, 1, 1, message="why"),
    ]
    reason_lines = [
        line
        for line in format_report_lines(verdicts, with_reasons=True)
        if line not in format_report_lines(verdicts)
    ]
    assert reason_lines == ["\t\t why", "\t\t OSError: disk full"]


@pytest.mark.parametrize("batch_size", [2, 32])
def test_batched_datasets_with_special_characters_in_names_are_isolated(
    spark, tmp_path, batch_size
):
    names = ["a b+c%20", "day=1", "it's [x]*", "é#?"]
    for extra_row_count, name in enumerate(names):
        write_table(tmp_path / "left" / name, k=list(range(extra_row_count + 1)))
        write_table(tmp_path / "right" / name, k=[0])
    summary_df = compare_folders(
        spark, create_collection_run(tmp_path, batch_size=batch_size, sample_rows=2)
    )
    assert collect_outcomes(summary_df) == [
        (name, "DIFFERENT" if n else "MATCH", n + 1, 1, n)
        for n, name in enumerate(names)
    ]
    assert [[row["k"] for row in sample(tmp_path, name)] for name in names[1:]] == [
        [1],
        [1, 2],
        [1, 2],
    ]


def test_datasets_with_equal_row_counts_are_compared_by_content(spark, tmp_path):
    for name, right_keys in {
        "identical": [2, 1, 1],
        "other_repeats": [1, 2, 2],
        "other_rows": [3, 3, 2],
    }.items():
        write_table(tmp_path / "left" / name, k=[1, 1, 2])
        write_table(tmp_path / "right" / name, k=right_keys)
    summary_df = compare_folders(spark, create_collection_run(tmp_path))
    assert_rows(
        summary_df.select("dataset", "diff_count"),
        [("identical", 0), ("other_repeats", 0), ("other_rows", 2)],
    )


def test_partition_columns_are_compared(spark, tmp_path):
    for name, day in (("moved", 2), ("stayed", 1)):
        write_table(tmp_path / "left" / name / "day=1", k=[1])
        write_table(tmp_path / "right" / name / f"day={day}", k=[1])
    summary_df = compare_folders(spark, create_collection_run(tmp_path))
    assert collect_outcomes(summary_df) == [
        ("moved", "DIFFERENT", 1, 1, 1),
        ("stayed", "MATCH", 1, 1, 0),
    ]


def test_dataset_rules_override_defaults(spark, tmp_path):
    for name in ("by_default", "lenient", "without_key"):
        write_table(tmp_path / "left" / name, k=[1], v=[1])
        write_table(tmp_path / "right" / name, k=[1], v=[2])
    overrides = {"lenient": Rules(["k"], exclude=["v"]), "without_key": Rules()}
    summary_df = compare_folders(
        spark, create_collection_run(tmp_path, dataset_rules=overrides)
    )
    assert_rows(
        summary_df.select("dataset", "diff_count"),
        [("by_default", 1), ("lenient", 0), ("without_key", 2)],
    )


def test_detects_differences_regardless_of_file_layout(spark, tmp_path):
    for side, value, zone in (("left", 1, "0042"), ("right", 2, "42")):
        parent = tmp_path / side
        first_file = write_table(parent / "grown", k=[1])
        pq.write_table(
            pa.table({"k": [2], "late": [value]}),
            first_file.with_name("part-1.parquet"),
        )
        write_table(parent / "late", k=[1], v=[0])
        write_table(parent / "late" / "more", k=[2], v=[value])
        write_table(parent / "mixed", k=[1])
        write_table(parent / "mixed" / "plain" / f"zone={zone}" / "deeper", k=[2])
        write_table(parent / "nested" / "2024" / "01", k=[1], v=[value])
        write_table(parent / "retyped", k=[1], v=[1])
        write_table(parent / "retyped" / "later", k=[2], v=[str(value)])
        write_table(parent / "zoned" / f"zone={zone}", k=[1])
    assert collect_outcomes(
        compare_folders(spark, create_collection_run(tmp_path))
    ) == [
        ("grown", "DIFFERENT", 2, 2, 1),
        ("late", "DIFFERENT", 2, 2, 1),
        ("mixed", "DIFFERENT", 2, 2, 1),
        ("nested", "DIFFERENT", 1, 1, 1),
        ("retyped", "FAILED", None, None, None),
        ("zoned", "DIFFERENT", 1, 1, 1),
    ]


def test_partitioned_dataset_matches_unpartitioned_copy(spark, tmp_path):
    root = tmp_path / "the zone=above"
    df = create_df(
        spark,
        "k int, `the zone` string",
        enumerate(["0042", "n/a", "a b+c", "100%", "x=y:%41", None]),
    )
    df.write.partitionBy("the zone").parquet(str(root / "left" / "t"))
    df.write.parquet(str(root / "right" / "t"))
    for side in ("left", "right"):
        create_df(spark, "k int", [(9,)]).write.parquet(
            str(root / side / "t" / "unzoned")
        )
    assert collect_outcomes(compare_folders(spark, create_collection_run(root))) == [
        ("t", "MATCH", 7, 7, 0)
    ]


def test_dataset_with_extra_folder_is_counted_and_compared_in_one_scan(spark, tmp_path):
    left = tmp_path / "left"
    right = tmp_path / "right"
    for side in (left, right):
        write_table(side, k=[1, 1, None], v=[0, 0, 0])
    write_table(right / "late", k=[2], v=[0])
    rows_read = spark.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    dataset = open_dataset(spark, DatasetPaths("t", str(left), str(right)))
    instrumented = replace(
        dataset,
        left=dataset.left.where(count_read_udf()),
        right=dataset.right.where(count_read_udf()),
    )
    assert judge_dataset(instrumented, Rules(["k"])).verdict == Verdict(
        "t", Status.DIFFERENT, 3, 4, 1
    )
    assert rows_read.value == 3 + 4


@pytest.mark.parametrize("keys", [["k"], ["b", "a"], []])
def test_late_arriving_files_give_same_verdict_and_sample_as_flat_layout(
    spark, tmp_path, keys
):
    left, right = brute_force.make_edge_case_rows(seed=3)
    rows_by_folder = {
        "left/flat": left,
        "right/flat": right,
        "left/t": left,
        "right/t": right[:9],
        "right/t/late": right[9:],
    }
    for folder, rows in rows_by_folder.items():
        create_df(spark, brute_force.SCHEMA, rows).write.parquet(str(tmp_path / folder))
    flat_outcome, nested_outcome = collect_outcomes(
        compare_folders(
            spark, replace(create_collection_run(tmp_path), rules=Rules(keys))
        )
    )
    assert nested_outcome == ("t", "DIFFERENT", len(left), len(right), flat_outcome[-1])
    assert sample(tmp_path, "t") == sample(tmp_path, "flat")


def test_extra_folder_on_one_side_does_not_determine_verdict(spark, tmp_path):
    for name, initial_keys, late_keys in [
        ("empty", [], []),
        ("filled", [], [None, 1]),
        ("repeated", [1, None], [None, 1, 1]),
    ]:
        write_table(tmp_path / "left" / name, k=initial_keys)
        write_table(tmp_path / "right" / name, k=initial_keys)
        write_table(tmp_path / "right" / name / "late", k=late_keys)
    for side in ("left", "right"):
        write_table(tmp_path / side / "widened", k=[1])
    write_table(tmp_path / "right" / "widened" / "late", k=[2], v=[0])
    assert collect_outcomes(
        compare_folders(spark, create_collection_run(tmp_path))
    ) == [
        ("empty", "MATCH", 0, 0, 0),
        ("filled", "DIFFERENT", 0, 2, 2),
        ("repeated", "MATCH", 2, 5, 0),
        ("widened", "SCHEMA_MISMATCH", 1, 2, None),
    ]
    assert [folder.name for folder in (tmp_path / "samples").iterdir()] == ["filled"]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (["a", "b"], ["a", "b"]),
        (["a", "b"], ["c", "d"]),
        (["etl_day=1", "etl_day=2"], ["etl_day=2", "etl_day=3"]),
    ],
)
def test_checksums_are_used_unless_layout_suggests_mismatch(
    spark, tmp_path, monkeypatch, left, right
):
    for side, folders in (("left", left), ("right", right)):
        for key, folder in enumerate(folders):
            write_table(tmp_path / side / "t" / folder, k=[key])
    monkeypatch.setattr(
        judging, "unequal_groups", checksum_spy := Mock(wraps=judging.unequal_groups)
    )
    assert collect_outcomes(
        compare_folders(spark, create_collection_run(tmp_path))
    ) == [("t", "MATCH", 2, 2, 0)]
    checksum_spy.assert_called_once()


def test_batches_are_limited_by_size_in_bytes(spark):
    empty_df = create_df(spark, "k int", [])
    sizes = {"a": 40, "b": 50, "c": 500, "d": 1, "e": 1, "f": 1, "g": 1}
    datasets = [
        Dataset(name, empty_df, empty_df, DatasetPaths(name, name, name), size)
        for name, size in sizes.items()
    ]
    batches = [
        "".join(dataset.name for dataset in batch)
        for batch in batch_by_schema(datasets, count=3, size=100)
    ]
    assert batches == ["ab", "c", "def", "g"]


def test_failures_are_isolated_per_dataset(spark, tmp_path):
    for name in ("damaged", "fine", "not_parquet", "taken"):
        write_table(tmp_path / "left" / name, k=[1])
        write_table(tmp_path / "right" / name, k=[2])
    # Corrupt two files on purpose: one is not Parquet, the other has a valid footer but unreadable pages.
    (tmp_path / "right" / "not_parquet" / "part-0.parquet").write_text("made-up junk")
    corrupt_file = tmp_path / "right" / "damaged" / "part-0.parquet"
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 40 + corrupt_file.read_bytes()[44:])
    (tmp_path / "samples" / "taken").mkdir(parents=True)
    (tmp_path / "samples" / "taken" / "sample.json").write_text('{"mine": 1}')

    summary_df = compare_folders(spark, create_collection_run(tmp_path))

    assert [row[1] for row in collect_outcomes(summary_df)] == [
        "FAILED",
        "DIFFERENT",
        "FAILED",
        "FAILED",
    ]
    assert all(
        row.message and "\tat " not in row.message
        for row in get_failed_datasets(summary_df).collect()
    )
    assert len(sample(tmp_path, "fine")) == 2
    assert sample(tmp_path, "taken") == [{"mine": 1}]


def test_interrupted_run_resumes_from_saved_state(spark, tmp_path):
    for name in "abcd":
        write_table(tmp_path / "left" / name, k=[1])
        write_table(tmp_path / "right" / name, k=[2])
    (tmp_path / "samples" / "d").mkdir(parents=True)
    run = create_collection_run(tmp_path, state_folder=str(tmp_path / "state"))

    def interrupt_run(verdict: Verdict) -> None:
        raise InterruptedError(verdict.dataset)

    with pytest.raises(InterruptedError, match="a"):
        compare_folders(spark, run, on_verdict=interrupt_run)
    assert not (tmp_path / "report").exists()
    # Simulate a sample truncated by the interruption, and corrupt the completed dataset so rereading it would fail.
    (tmp_path / "samples" / "b").mkdir()
    (tmp_path / "samples" / "b" / "sample.json").write_text('{"diff_ty')
    (tmp_path / "left" / "a" / "part-0.parquet").write_text("junk")

    summary_df = compare_folders(spark, run)

    expected = [
        ("a", "DIFFERENT", 1),
        ("b", "DIFFERENT", 2),
        ("c", "DIFFERENT", 2),
        ("d", "FAILED", 2),
    ]
    assert_rows(summary_df.select("dataset", "status", "attempt"), expected)
    assert sample(tmp_path, "a") == sample(tmp_path, "b") == sample(tmp_path, "c")
    assert (tmp_path / "report" / "comparison_result.txt").read_text().count(
        "] discrepancies:"
    ) == 3
    with pytest.raises(ValueError, match="other settings"):
        compare_folders(spark, replace(run, rules=Rules()))


def test_list_datasets_distinguishes_missing_from_empty(spark, tmp_path):
    left = tmp_path / "left"
    right = tmp_path / "right"
    write_table(left / "nested" / "day=1", k=[1, 1])
    write_table(left / "nested" / "2024" / "01", k=[2])
    write_table(right / "nested", k=[])
    write_table(left / "marker", k=[1])
    (right / "marker").mkdir()
    (right / "marker" / "_SUCCESS").touch()
    write_table(left, k=[1])
    expected = [("marker", "RIGHT_MISSING", 1, None), ("nested", "BOTH_PRESENT", 3, 0)]
    assert_rows(list_datasets(spark, f"{left}/", str(right)), expected)
    with_files_df = list_datasets(spark, str(left), str(right), include_files=True)
    assert_rows(with_files_df, [*expected, ("part-0", "RIGHT_MISSING", 1, None)])
    with pytest.raises(FileNotFoundError):
        list_datasets(spark, str(left), str(tmp_path / "mistyped"))


def test_judge_dataset_returns_diff_only_when_rows_differ(spark):
    single_row_df = create_df(spark, "k int", [(1,)])
    empty_df = create_df(spark, "k int", [])
    mismatch_result = judge_dataset(Dataset("t", single_row_df, empty_df))
    assert mismatch_result.verdict == Verdict("t", Status.DIFFERENT, 1, 0, 1)
    assert_rows(mismatch_result.diff, [("D", "", 1)])
    for right_df, status in (
        (single_row_df, "MATCH"),
        (None, "RIGHT_MISSING"),
        (create_df(spark, "k boolean", []), "FAILED"),
    ):
        result = judge_dataset(Dataset("t", single_row_df, right_df))
        assert (result.verdict.status, result.diff) == (status, None)


PATH_ARGS = [
    "--firstPath=a/",
    "--secondPath=b",
    "--localResultPath=/c",
    "--hdfsResultPath=d",
]


def test_parse_arguments_builds_collection_run():
    run = cli.parse_arguments(
        [*PATH_ARGS, "--primaryKeys=x,y", "--excluded=etl_.*,z", "--firstPath=ignored"]
    )
    assert run == CollectionRun(
        "a/", "b", "file:///c", "d", Rules(["x", "y"], exclude_patterns=["etl_.*", "z"])
    )


@pytest.mark.parametrize("extra", [[], ["--primaryKeys=", "--excluded=,"]])
def test_keys_and_exclusions_are_empty_by_default(extra):
    rules = cli.parse_arguments(PATH_ARGS + extra).rules
    assert not rules.keys and not rules.exclude_patterns


@pytest.mark.parametrize("missing", PATH_ARGS)
def test_all_path_arguments_are_required(missing, capsys):
    assert cli.main([arg for arg in PATH_ARGS if arg != missing]) == cli.EXIT_USAGE
    assert f"required: {missing.split('=')[0]}" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("right", "code"),
    [([1], cli.EXIT_MATCH), ([2], cli.EXIT_MISMATCH), ([True], cli.EXIT_FAILURES)],
)
def test_exit_code_reflects_outcome(spark, tmp_path, right, code):
    write_table(tmp_path / "a" / "t", k=[1])
    write_table(tmp_path / "b" / "t", k=right)
    assert cli.main([arg.replace("=", f"={tmp_path}/") for arg in PATH_ARGS]) == code
    assert (tmp_path / "c" / "comparison_result.txt").exists()


def test_startup_error_exits_with_failure_code(spark, tmp_path):
    assert (
        cli.main([arg.replace("=", f"={tmp_path}/") for arg in PATH_ARGS])
        == cli.EXIT_FAILURES
    )


def test_reads_arguments_from_spark_conf(spark, tmp_path, configure):
    write_table(tmp_path / "a" / "t", k=[1], v=[1])
    write_table(tmp_path / "b" / "t", k=[1], v=[2])
    args = [
        *(arg.replace("=", f"={tmp_path}/") for arg in PATH_ARGS),
        "--primaryKeys=k",
    ]
    configure(cli.ARGUMENTS_CONF_KEY, " \n ".join(["nightly", *args, "--queue=etl"]))
    assert collect_outcomes(cli.run_with_arguments(spark)) == [
        ("t", "DIFFERENT", 1, 1, 1)
    ]


def test_unknown_arguments_are_ignored_in_spark_conf_but_rejected_by_cli(caplog):
    # The token is a dummy value.
    conf_value = "-h -- --primaryKeys --token=abc123 --primaryKeys=k --withReasons --firstPath=a --firstPath= --help"
    assert cli.extract_arguments(conf_value) == [
        "--primaryKeys=k",
        "--withReasons",
        "--firstPath=a",
    ]
    assert "--token" in caplog.text and "abc123" not in caplog.text
    with pytest.raises(ValueError, match="unrecognized"):
        cli.parse_arguments([*PATH_ARGS, "--queue=etl"])


def test_loads_dataset_rules_from_file(tmp_path):
    file = tmp_path / "rules.json"
    file.write_text('{"ledger": {"keys": ["id"], "exclude": ["note"]}}')
    assert cli.parse_arguments([*PATH_ARGS, f"--rulesFile={file}"]).rules_for(
        "ledger"
    ) == Rules(["id"], ["note"])
    file.write_text('{"ledger": {"key": ["id"]}}')
    with pytest.raises(ValueError, match="unexpected keyword"):
        cli.parse_arguments([*PATH_ARGS, f"--rulesFile={file}"])


def test_invalid_exclude_regex_fails_fast(spark, capsys):
    assert cli.main([*PATH_ARGS, "--excluded=*_at"]) == cli.EXIT_USAGE
    assert "not a regular expression" in capsys.readouterr().err
