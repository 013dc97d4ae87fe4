"""Build and parse WARC 1.1 records (ISO 28500), one gzip member each to allow random access."""

import gzip
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class DamagedRecordError(Exception):
    """Raised when a record is corrupt or does not match its index entry."""


class Record(NamedTuple):
    """A WARC record. A revisit has no ``payload``; ``refers_to`` is the id of the page that does."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes | None


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def build_warcinfo_member(date: str, first_member: bytes) -> bytes:
    """Build the ``warcinfo`` record that starts a file. Its id is derived from the next record."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(hashlib.sha256(first_member).hexdigest()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: quarterbook\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(
    record: Record, url: str | None, payload_bytes: int, date: str
) -> bytes:
    """Build a response or revisit record, percent-encoding URL characters unsafe in a header."""
    is_revisit = record.record_type == "revisit"
    original_id = (
        _record_id(record.refers_to, record.payload_digest, date)
        if is_revisit
        else None
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": original_id,
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http;msgtype=response",
    }
    return _build_gzip_member(
        fields, _HTTP_HEAD % payload_bytes + _BLANK_LINE + (record.payload or b"")
    )


def parse_member(member: bytes) -> Record:
    """Parse a record built by :func:`build_page_member`. The gzip checksum verifies integrity."""
    try:
        header, body = gzip.decompress(member).split(_BLANK_LINE, 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        _, payload = body[: int(fields["Content-Length"])].split(_BLANK_LINE, 1)
        ids = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
        page_id, refers_to = (int(text) if text else None for text in ids)
        record_type = fields["WARC-Type"]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    except (gzip.BadGzipFile, zlib.error, EOFError, ValueError, KeyError) as error:
        raise DamagedRecordError(repr(error)) from error
    return Record(
        page_id,
        record_type,
        refers_to,
        digest,
        payload if record_type == "response" else None,
    )
