"""Serialisation and stream parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

# Some servers terminate header lines with a bare LF instead of CRLF.
_BLANK_LINE = re.compile(rb"\n\r?\n")
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in a stream is malformed or truncated."""


class Header(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lower-case name."""

    raw: bytes
    fields: dict[str, str]


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields set to None. Field values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case Base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def extract_payload(header: Header, block: bytes) -> bytes:
    """Return the raw message body for HTTP records, or the entire block for other records."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return b"".join(_BLANK_LINE.split(block, maxsplit=1)[1:]) if is_http else block


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"Expected a record, found {line[:40]!r}")
    raw, fields, name = bytearray(line), {}, None
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("A record header does not end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record states no valid Content-Length")
    return Header(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows a header in chunks of up to 1 MiB."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
            raise CorruptArchiveError(f"A record ends {remaining_bytes} bytes early")
        remaining_bytes -= len(chunk)
        yield chunk
