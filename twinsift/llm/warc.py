"""WARC I/O: write pages, make whole-file gzip archives seekable, and read records by offset.

A single gzip stream is not splittable, so one task must read it from the start. ``normalize_archives`` decompresses
it once and writes each record as a separate gzip member. A sidecar index for each archive enables parallel reads
and lets filters skip records without reading them.

Tasks open files through ``pyarrow.fs``, so folders must be URIs with a supported scheme (file, hdfs, s3, gs) or
absolute paths. Each file is renamed to a deterministic final name only once complete, so task retries are
idempotent and never produce duplicate or partial records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.llm.warc_format import (
    RECORD_END,
    CorruptArchiveError,
    Header,
    payload_digest,
    extract_payload,
    read_block,
    read_header,
    serialize_record,
)
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.session import shuffle_partitions
from twinsift.sources.files import Files, without_wildcards
from twinsift.sources.frames import empty_frame
from twinsift.sources.scratch import written

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, original_id string, page_id long, "
    "url string, payload binary, payload_digest string"
)

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_MAGIC, _GZIP_WINDOW_BITS = b"\x1f\x8b", 31
_BUFFER_BYTES = 1 << 20
_SPLIT_BYTES = 1 << 23


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    level: int = 6,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per ``(page_id, url, html)`` row to a new or empty folder, using one gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and the rest become revisit records. Rows tied for that id are all responses, and null ids sort last.
    Null html becomes an empty payload, html is never truncated, null ids and URLs are omitted from the header, and
    extra columns are ignored. Returns ``path`` and ``records`` for each file written; empty input writes no files.
    """
    if Files(pages.sparkSession).entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("content", F.expr("unhex(sha2(payload, 256))"))
    originals = written(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def write_archive(rows: Iterator[dict]) -> Iterator[dict]:
        if (first_row := next(rows, None)) is None:
            return
        path = posixpath.join(
            folder, f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        with _open_atomic_output(path) as file, gzip.GzipFile(
            "", "wb", level, file, mtime=0
        ) as stream:
            for record_count, page in enumerate(chain([first_row], rows), 1):
                stream.write(
                    _build_page_record(
                        page["page_id"],
                        page["url"],
                        page["payload"],
                        page["original"],
                        date,
                    )
                )
        yield {"path": path, "records": record_count}

    with_originals = null_safe_lookup(
        payloads, broadcast_if_small(originals), ["content"]
    ).drop("content")
    return written(
        _map_rows(with_originals, write_archive, "path string, records long")
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    digest = payload_digest(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}/{digest}').urn}>"

    is_revisit = original_page_id not in (None, page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _SAME_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_page_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc{,.gz}", recursiveFileLookup=True
    )
    return reader.load(without_wildcards(folder)).select("path")


def normalize_archives(
    archives: DataFrame, folder: str, *, level: int = 6
) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder`` with one gzip member per record, and index it.

    Sources may be single-member gzip, multi-member gzip or uncompressed. Record bytes and order are preserved, and
    each task buffers only one compressed record at a time. Null and duplicate paths and extra columns are ignored.
    Returns ``source``, ``path``, ``records`` and ``damage`` per archive. For a corrupt archive, records before the
    corruption are kept and ``damage`` holds the error message. Reruns overwrite the same files.
    """

    def normalize(rows: Iterator[dict]) -> Iterator[dict]:
        return (_normalize_archive(row["path"], folder, level) for row in rows)

    sources = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(archives.sparkSession))
    )
    return written(
        _map_rows(
            sources,
            normalize,
            "source string, path string, records long, damage string",
        )
    )


def _normalize_archive(source: str, folder: str, level: int) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    path = posixpath.join(folder, name)
    offset, record_count, error_message = 0, 0, None
    # The index is committed last, so its presence means the archive is complete.
    with _open_input(source) as file, _open_atomic_output(
        path + INDEX_SUFFIX
    ) as index, _open_atomic_output(path) as archive:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        try:
            while header := read_header(stream):
                compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
                chunks = chain([header.raw], read_block(stream, header), [RECORD_END])
                member = b"".join(map(compressor.compress, chunks)) + compressor.flush()
                archive.write(member)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    **_record_identifiers(header),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset, record_count = offset + len(member), record_count + 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return {
        "source": source,
        "path": path,
        "records": record_count,
        "damage": error_message,
    }


def _record_identifiers(header: Header) -> dict:
    column_to_field = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {
        column: header.fields.get(field) for column, field in column_to_field.items()
    }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index entries of all normalised archives in a folder, using ``INDEX_SCHEMA``."""
    if not Files(spark).exists(folder):
        return empty_frame(spark, INDEX_SCHEMA)
    reader = spark.read.schema(INDEX_SCHEMA).options(
        mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    entries = reader.json(without_wildcards(folder))
    return entries.withColumn(
        "archive", F.concat(F.lit(posixpath.join(folder, "")), "archive")
    )


def read_records(index: DataFrame, *, with_payloads: bool = True) -> DataFrame:
    """Read the record for each index entry, returning the ``RECORD_SCHEMA`` columns plus ``payload_bytes``.

    Filter the index first to read a subset. Size and digest are computed from the stored payload, which is empty for
    revisit records; see ``resolve_revisits``. If ``with_payloads`` is false, the ``payload`` column is null.
    """

    def read_members(entries: Iterator[dict]) -> Iterator[dict]:
        for archive, archive_entries in groupby(
            entries, lambda entry: entry["archive"]
        ):
            with _open_input(archive) as file:
                for entry in archive_entries:
                    file.seek(entry["offset"])
                    record = _parse_record(
                        zlib.decompress(file.read(entry["length"]), _GZIP_WINDOW_BITS)
                    )
                    yield entry | record | ({} if with_payloads else {"payload": None})

    splits = (
        index.select("archive", "offset", "length")
        .dropna()
        .repartition(
            shuffle_partitions(index.sparkSession),
            "archive",
            F.expr(f"offset div {_SPLIT_BYTES}"),
        )
        .sortWithinPartitions("archive", "offset")
    )
    return _map_rows(splits, read_members, f"{RECORD_SCHEMA}, payload_bytes long")


def _parse_record(record: bytes) -> dict:
    header = read_header(stream := io.BytesIO(record))
    payload = extract_payload(header, b"".join(read_block(stream, header)))
    page_id = header.fields.get("page-id", "")
    return _record_identifiers(header) | {
        "original_id": header.fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload": payload,
        "payload_digest": payload_digest(payload),
        "payload_bytes": len(payload),
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and fill in each revisit record's payload size and digest from the response it references.

    ``refers_to`` is the page id of that response. All three columns are null if the response is missing.
    """
    metadata = written(records.drop("payload"))
    is_revisit = F.expr("record_type <=> 'revisit'")
    originals = metadata.where(
        "record_type = 'response' AND record_id IS NOT NULL"
    ).selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = null_safe_lookup(revisits, originals.distinct(), ["original_id"])
    return metadata.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _map_rows(df: DataFrame, partition_fn, schema: str) -> DataFrame:
    """Apply ``partition_fn`` to each partition's rows as dictionaries, buffering about 1 MiB of output at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in partition_fn(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += 256 + len(row.get("payload") or b"")
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path's filesystem. Arrow needs Spark and Hadoop URIs percent-encoded, with ``s3`` for ``s3a``."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    )


def _open_input(path: str) -> io.BufferedReader:
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)


@contextmanager
def _open_atomic_output(path: str) -> Iterator[BinaryIO]:
    """Open a temporary file and rename it to ``path`` on success, so readers never see a partial write."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(folder := posixpath.dirname(fs_path))
    temp_path = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, fs_path)
