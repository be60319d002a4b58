"""Serialize and parse individual WARC 1.1 records, including their headers and digests."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Constants defined by the WARC 1.1 standard.
_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

_PLACEHOLDER_URL = "about:blank"
_GZIP_WBITS = 31


class PageKey(NamedTuple):
    """Unique key of a page record. ``copy`` distinguishes rows with the same id and content."""

    page_id: int | None
    url: str | None
    content: bytes
    copy: int = 0

    @property
    def record_id(self) -> str:
        """The deterministic WARC record id."""
        return _record_id(f"{self.page_id} {self.content.hex()} {self.copy}")

    @property
    def target(self) -> str:
        """The target URI, with characters that are unsafe in a header percent-encoded."""
        return quote(self.url or _PLACEHOLDER_URL, safe=string.punctuation)


class PageRecord(NamedTuple):
    """A parsed response or revisit record. A revisit has payload metadata but no payload."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the compressed ``warcinfo`` record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: freightstar\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: PageKey, payload: bytes, date: str, original: PageKey | None = None
) -> bytes:
    """Build a compressed response record, or a revisit if ``original`` stores the same payload."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_headers = _format_headers("HTTP/1.1 200 OK", http_fields)
    if not original:
        return _build_gzip_member(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, http_headers)


def read_page_records(stream: BinaryIO) -> Iterator[PageRecord]:
    """Yield a decompressed file's page records. Raise ``ValueError`` on a bad length or digest."""
    while version := stream.readline():
        if version.rstrip() != _VERSION.encode():
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        fields = _fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged.")
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> PageRecord:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    size = int(_fields(http_headers.split(b"\r\n")[1:])["Content-Length"])
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"]
    if record_type == "revisit":
        payload = None
    elif (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} is damaged."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    url = fields["WARC-Target-URI"]
    digest_value = digest.removeprefix("sha1:")
    return PageRecord(page_id, url, record_type, refers_to, size, digest_value, payload)


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record as a standalone gzip member with no timestamp."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_headers(_VERSION, all_fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
