"""Reporting for comparison runs: a human-readable text report and a JSON summary for downstream jobs."""

from __future__ import annotations

from collections.abc import Iterable

from twinsift.functions.names import NAME_SEPARATOR
from twinsift.sources.files import Files, join_path
from twinsift.verdicts import Status, Verdict

REPORT_FILE = "comparison_result.txt"
SUMMARY_FILE = "comparison_summary.json"

# These templates follow the established report format. Side #1 is the left, side #2 the right.
_SEPARATOR_LINE = "*" * 82
_HEADER = ["[INFO]: Valid data information is omitted.", _SEPARATOR_LINE, ""]
_TITLE = "[{dataset}] discrepancies:"
_COUNT = "\t[INFO] #{side} dataset count: {count}"
_FINDINGS = {
    Status.DIFFERENT: [
        "\t[WARN] {diff_count} records have data discrepancies.",
        "\t\tDiscrepancies' HDFS path: {sample_path}",
    ],
    Status.SCHEMA_MISMATCH: [
        "\t[WARN] #1 dataset schema differs from #2 dataset schema.",
        "\t\t #1 schema: {left_columns}",
        "\t\t #2 schema: {right_columns}",
    ],
    Status.LEFT_MISSING: ["\t[WARN] #1 dataset is empty."],
    Status.RIGHT_MISSING: ["\t[WARN] #2 dataset is empty."],
}
_FOOTER = [_SEPARATOR_LINE, "[INFO]: Parquet comparison finished."]
_FAILURE = "[ERROR] Directory [{dataset}] comparison failed."


def format_report_lines(
    verdicts: Iterable[Verdict], *, with_reasons: bool = False
) -> list[str]:
    """Format one section per mismatched dataset, sorted by name, followed by the failures.

    ``with_reasons`` adds the message for each schema mismatch and failure, which the established format omits.
    """
    body, failures = [], []
    for verdict in sorted(verdicts, key=lambda verdict: verdict.dataset):
        reasons = [
            f"\t\t {line}"
            for line in (verdict.message or "").splitlines()
            if with_reasons
        ]
        if verdict.status == Status.FAILED:
            failures += [_FAILURE.format(dataset=verdict.dataset), *reasons]
        elif not verdict.is_valid:
            body += [*_format_verdict(verdict), *reasons, "", ""]
    return [*_HEADER, *body, *_FOOTER, *failures]


def _format_verdict(verdict: Verdict) -> list[str]:
    template_values = vars(verdict) | {
        "left_columns": NAME_SEPARATOR.join(verdict.left_columns or ()),
        "right_columns": NAME_SEPARATOR.join(verdict.right_columns or ()),
    }
    counts = enumerate((verdict.left_count, verdict.right_count), start=1)
    return [
        _TITLE.format_map(template_values),
        *(
            _COUNT.format(side=side, count=count)
            for side, count in counts
            if count is not None
        ),
        *(line.format_map(template_values) for line in _FINDINGS[verdict.status]),
    ]


def write_report(
    fs: Files, folder: str, verdicts: list[Verdict], *, with_reasons: bool = False
) -> None:
    """Write the text report and a summary with one JSON line per verdict, overwriting any previous output."""
    lines_by_file = {
        REPORT_FILE: format_report_lines(verdicts, with_reasons=with_reasons),
        SUMMARY_FILE: [verdict.to_json() for verdict in verdicts],
    }
    for name, lines in lines_by_file.items():
        fs.write_text(join_path(folder, name), "".join(f"{line}\n" for line in lines))
