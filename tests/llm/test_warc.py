"""Tests for WARC archives: round trips, indexed reads and corrupt input."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from tests.llm.support import random_text
from tests.support import assert_rows, create_df
from twinsift.llm import warc
from twinsift.llm.warc_format import Header, extract_payload, serialize_record

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page contents; the first mimics a WARC record boundary.
FORGED_RECORD_TEXT = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = random_text(1, 400_000)
RECORDS = [
    serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<n:{n}>"},
        random_text(n, 300).encode(),
    )
    for n in range(9)
]


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def round_trip(pages_df, folder: Path, **options):
    archives_df = warc.write_archives(pages_df, str(folder / "whole"), **options)
    assert (
        warc.normalize_archives(archives_df, str(folder / "members"))
        .where("damage IS NOT NULL")
        .isEmpty()
    )
    return warc.read_records(
        warc.read_index(pages_df.sparkSession, str(folder / "members"))
    )


def run_normalization(spark, tmp_path: Path, files: dict[str, bytes]) -> dict:
    for name, content in files.items():
        (path := tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    results = warc.normalize_archives(
        warc.list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    ).collect()
    return {result.source.partition("/in/")[2]: result for result in results}


def read_gzip_members(path: str) -> list[bytes]:
    """Decompress each indexed byte range of an archive independently."""
    archive = Path(path).read_bytes()
    entries = [
        json.loads(line)
        for line in Path(path + warc.INDEX_SUFFIX).read_text().splitlines()
    ]
    assert sum(entry["length"] for entry in entries) == len(archive)
    return [
        zlib.decompress(archive[entry["offset"] :][: entry["length"]], 31)
        for entry in entries
    ]


def test_payloads_round_trip_and_revisits_refer_to_lowest_page_id(spark, tmp_path):
    pages = [(5, "a", "é"), (2, "b", "é"), (9, None, "é"), (3, "c", None), (4, "d", "")]
    pages += [(6, "e", FORGED_RECORD_TEXT), (-7, "f", LONG_TEXT)]
    records_df = round_trip(create_df(spark, PAGES_SCHEMA, pages), tmp_path)
    assert_rows(
        records_df.where("record_type = 'response'").select(
            "page_id", "url", "payload"
        ),
        [
            (2, "b", "é".encode()),
            (3, "c", b""),
            (6, "e", FORGED_RECORD_TEXT.encode()),
            (-7, "f", LONG_TEXT.encode()),
        ],
    )
    refers_to = {5: 2, 9: 2, 4: 3}
    assert_rows(
        warc.resolve_revisits(records_df).select(
            "page_id", "payload_bytes", "payload_digest", "refers_to"
        ),
        [
            (
                page_id,
                len((html or "").encode()),
                digest(html or ""),
                refers_to.get(page_id),
            )
            for page_id, _, html in pages
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    records_df = round_trip(pages_df, tmp_path, min_revisit_bytes=3)
    assert_rows(records_df.where("record_type = 'revisit'").select("page_id"), [(4,)])


def test_handles_duplicate_rows_null_ids_line_breaks_and_conflicting_columns(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "a"), (1, "u", "a"), (None, "u\r\nX: y", "a"), (None, "", "b")],
    )
    records_df = round_trip(
        pages_df.selectExpr("*", "1 AS payload", "2 AS original", "3 AS content"),
        tmp_path,
    )
    assert_rows(
        warc.resolve_revisits(records_df).select(
            "page_id", "url", "record_type", "refers_to"
        ),
        [(1, "u", "response", None)] * 2
        + [(None, "u%0D%0AX:%20y", "revisit", 1), (None, "", "response", None)],
    )


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_payload_starts_after_first_blank_line(line_end):
    header = Header(b"", {"content-type": "application/http"})
    status_line = b"HTTP/1.1 200 OK" + line_end
    assert (
        extract_payload(header, status_line + line_end + b"\na\r\n\r\nb")
        == b"\na\r\n\r\nb"
    )
    assert extract_payload(header, status_line) == b""


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.resolve_revisits(
        round_trip(create_df(spark, PAGES_SCHEMA, []), tmp_path)
    ).isEmpty()


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "older.warc.gz").touch()
    with pytest.raises(FileExistsError):
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_normalization_writes_one_gzip_member_per_record_and_is_idempotent(
    spark, tmp_path
):
    uncompressed = b"".join(RECORDS)
    files = {
        "one stream 100%.warc.gz": gzip.compress(uncompressed),
        "a/x.warc.gz": gzip.compress(uncompressed[:777])
        + gzip.compress(uncompressed[777:]),
        "b/x.warc": uncompressed,
    }
    for _ in range(2):
        results = run_normalization(spark, tmp_path, files)
        assert results.keys() == files.keys()
        assert all(
            read_gzip_members(result.path) == RECORDS and not result.damage
            for result in results.values()
        )
        assert len(list((tmp_path / "out").iterdir())) == 2 * len(files)
    filtered_index_df = warc.read_index(spark, str(tmp_path / "out")).where(
        "record_id = '<n:4>'"
    )
    assert_rows(
        warc.read_records(filtered_index_df).select("payload"),
        [(random_text(4, 300).encode(),)] * 3,
    )


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # These archives are corrupted on purpose.
    files = {
        "cut.warc.gz": gzip.compress(b"".join(RECORDS))[:-500],
        "short.warc": b"".join(RECORDS[:3])[:-50],
        "junk.warc": RECORDS[0] + b"not a record",
        "no-length.warc": b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n",
    }
    results = run_normalization(spark, tmp_path, files)
    assert [results[name].records for name in files] == [8, 2, 1, 0]
    for result in results.values():
        assert (
            result.damage
            and read_gzip_members(result.path) == RECORDS[: result.records]
        )
