"""Serialize and parse WARC 1.1 records (ISO 28500), compressed individually for random access."""

from __future__ import annotations

import gzip
from collections.abc import Mapping

PAGE_ID_HEADER = "WARC-Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a WARC record, omitting headers whose value is None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compresslevel=3, mtime=0)


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers, keyed by lowercase name, and its payload.

    For HTTP messages, the payload is the raw body, with no transfer or content decoding.
    """
    if raw.startswith(_GZIP_MAGIC):
        raw = gzip.decompress(raw)
    raw_headers, _, rest = raw.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("The bytes are not a whole WARC record")
    block = rest[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block
