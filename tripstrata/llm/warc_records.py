"""Serialise and parse WARC 1.1 records. Each is a separate gzip member, which allows random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HEADER_TERMINATOR = b"\r\n\r\n"
PLACEHOLDER_URL = "about:blank"


class WarcRecord(NamedTuple):
    """A page's record. Size and digest describe the full payload even for a revisit, whose ``payload`` is None."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def compute_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> WarcRecord:
    """Build a response record, or a revisit if ``refers_to`` is set. Invalid URI characters are percent-encoded."""
    target_uri = quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL
    record_type, body = (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    return WarcRecord(
        page_id,
        target_uri,
        record_type,
        refers_to,
        len(payload),
        compute_digest(payload),
        body,
    )


def serialise(record: WarcRecord, date: str) -> bytes:
    """Serialise a record as a gzip member. By convention, a revisit keeps the HTTP headers and omits the body."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _format_record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(
            record.refers_to, record.payload_digest
        )
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + HEADER_TERMINATOR,
        compresslevel=1,
        mtime=0,
    )


def parse(gzip_member: bytes) -> WarcRecord:
    """Parse a record written by :func:`serialise`. Raises ``ValueError`` on a length or digest mismatch."""
    fields, rest = _split_headers(gzip.decompress(gzip_member))
    length = int(fields["Content-Length"])
    if rest[length:] != HEADER_TERMINATOR:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated length"
        )
    http_headers, body = _split_headers(rest[:length])
    page_id = _parse_page_id(fields["WARC-Record-ID"])
    url = fields["WARC-Target-URI"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == REVISIT:
        refers_to = _parse_page_id(fields["WARC-Refers-To"])
        return WarcRecord(
            page_id,
            url,
            REVISIT,
            refers_to,
            int(http_headers["Content-Length"]),
            digest,
            None,
        )
    if compute_digest(body) != digest:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated digest"
        )
    return WarcRecord(page_id, url, RESPONSE, None, len(body), digest, body)


def _format_headers(start_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + HEADER_TERMINATOR
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = message.partition(HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.split(":")[2]
    return int(raw_id) if raw_id else None
