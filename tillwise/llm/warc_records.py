"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"
GZIP_LEVEL = 3


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or its payload does not match its digest."""


class Capture(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no `payload`, but carries the original payload's size and digest."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def compute_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the usual encoding in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, warc_date: str) -> bytes:
    """Build the warcinfo record written at the start of each archive file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillwise\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, digest: str, warc_date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if `original` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original.url),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _serialize_record(
        headers, http_header + BLANK_LINE + (b"" if original else payload)
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a compressed response or revisit record, validating its length and, for a response, its digest."""
    warc_header, _, body = gzip.decompress(gzip_member).partition(BLANK_LINE)
    headers = _fields(warc_header)
    content_length = int(headers.get("content-length", -1))
    if not warc_header.startswith(b"WARC/1.") or body[content_length:] != BLANK_LINE:
        raise CorruptRecordError(f"not a whole WARC record: {warc_header[:200]!r}")
    http_header, _, payload = body[:content_length].partition(BLANK_LINE)
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    if is_response and compute_digest(payload) != digest:
        raise CorruptRecordError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return Record(
        page_id,
        headers["warc-target-uri"],
        headers["warc-type"],
        refers_to,
        len(payload) if is_response else int(_fields(http_header)["content-length"]),
        digest,
        payload if is_response else None,
    )


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    warc_header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
    return gzip.compress(
        warc_header + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, mtime=0
    )


def _fields(raw_header: bytes) -> dict[str, str]:
    header_lines = (
        line.partition(":") for line in raw_header.decode().split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in header_lines}


def _make_record_id(page: Capture, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page.url} {page.page_id} {digest}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so that the URL cannot corrupt the header."""
    return quote(url, safe=punctuation) if url else MISSING_URL
