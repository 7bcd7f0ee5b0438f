"""Serialization and parsing of individual WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The WARC version line and the standard profile URI for identical-payload revisits.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no payload and refers to the record that stores it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, "
    "refers_to_record string, payload binary"
)


def make_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id for a page and payload, so a revisit can reference its response."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_warcinfo_record(file_name: str, warc_date: str) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: hazeworks\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    revisited_page_id: int | None,
    warc_date: str,
) -> tuple[str, bytes]:
    """Return a record's id and bytes: a revisit if `revisited_page_id` is set, else a response."""
    digest = hashlib.sha1(payload, usedforsecurity=False).digest()
    record_id = make_record_id(page_id, digest.hex())
    fields = {
        "WARC-Type": RESPONSE if revisited_page_id is None else REVISIT,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if revisited_page_id is None:
        return record_id, _serialize_record(fields, http_headers + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<{make_record_id(revisited_page_id, digest.hex())}>"
    return record_id, _serialize_record(fields, http_headers)


def parse_record(data: bytes) -> WarcRecord:
    """Parse one complete response or revisit record. Raises `ValueError` if it is malformed."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    content_length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError("This is not one whole WARC record.")
    record_type = fields["warc-type"]
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    return WarcRecord(
        record_id=fields["warc-record-id"].strip("<>"),
        record_type=record_type,
        page_id=int(fields["page-id"]) if "page-id" in fields else None,
        url=None if url == _PLACEHOLDER_URL else url,
        refers_to_record=fields.get("warc-refers-to", "").strip("<>") or None,
        payload=(
            None
            if record_type == REVISIT
            else body[:content_length].partition(_BLANK_LINE)[2]
        ),
    )
