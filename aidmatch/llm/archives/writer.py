"""Write pages to WACZ packages, deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import itertools
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    sha1,
    struct,
    when,
)

from aidmatch import files
from aidmatch.llm.archives.records import PAGE_ID_HEADER, format_record
from aidmatch.llm.corpus import slice_by_bytes
from aidmatch.llm.storage import create_file, store
from aidmatch.operators.arrow import Batches, map_batches
from aidmatch.operators.joins import lookup

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_NAME = "data.warc.gz"
# Cap the record count because each package's index is sorted in memory.
_RECORDS_PER_PACKAGE = 250_000


def _encode_uri(url: str | None) -> str | None:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return url and quote(url, safe=string.punctuation)


def _surt_key(uri: str | None) -> str:
    """Build the SURT lookup key used by replay tools: the reversed host followed by the path."""
    host, _, path = (
        (uri or "").lower().partition("#")[0].split("://", 1)[-1].partition("/")
    )
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _make_record_id(page: dict, digest: str) -> str:
    name = json.dumps([page["page_id"], page["url"], digest])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_record(page: dict, captured_at: datetime) -> bytes:
    original = page["original"]
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['n_bytes']}\r\n\r\n"
    )
    return format_record(headers, http_headers.encode() + page["payload"])


def _write_package(
    stream: pa.NativeFile,
    pages: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write pages until the package reaches its size or record limit; return the record count."""
    index = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = _build_record(page, captured_at)
            uri = _encode_uri(page["url"])
            entry = {
                "url": uri,
                "filename": _RECORDS_NAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(
                f"{_surt_key(uri)} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"
            )
            yield record
            offset += len(record)
            if offset >= package_bytes or len(index) == _RECORDS_PER_PACKAGE:
                return

    def write_member(path: str, chunks: Iterable[bytes]) -> dict:
        digest, n_bytes = hashlib.sha256(), 0
        with package.open(path, "w", force_zip64=True) as member:
            for chunk in chunks:
                digest.update(chunk)
                n_bytes += member.write(chunk)
        name = path.rpartition("/")[2]
        checksum = f"sha256:{digest.hexdigest()}"
        return {"name": name, "path": path, "hash": checksum, "bytes": n_bytes}

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        resources = [write_member(f"archive/{_RECORDS_NAME}", generate_records())]
        resources.append(
            write_member("indexes/index.cdxj", map(str.encode, sorted(index)))
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor, indent=1))
    return len(index)


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark duplicate pages as revisits by setting ``original`` and clearing their payload."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    hashed_df = hashed_df.withColumns(
        {"digest": sha1("payload"), "n_bytes": length("payload")}
    )
    originals_df = store(
        hashed_df.filter(col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(struct("page_id", "url")).alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return lookup(hashed_df, originals_df, "digest", "left").withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to packages in a new directory; return ``path``, ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated across packages: the page
    with the highest ID is written as a response and the others as revisits. The result is also
    saved to ``_manifest`` under ``output_dir`` and lists only packages from successful task attempts.

    A null ``html`` is written as an empty payload. Null IDs sort lowest, and the header for a null
    ID or URL is omitted. Rows tied for the highest ID are all written as responses. Empty input
    produces no packages.
    """
    output_dir = files.qualify_path(pages_df.sparkSession, output_dir)
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Batches) -> Batches:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
        )
        remaining_pages = (page for chunk in chunks for page in chunk.to_pylist())
        for first_page in remaining_pages:
            path, stream = create_file(output_dir, ".wacz")
            with stream:
                next_pages = itertools.chain([first_page], remaining_pages)
                n_records = _write_package(
                    stream, next_pages, captured_at_utc, package_bytes
                )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    marked_df = _mark_revisits(pages_df, min_revisit_bytes)
    packages_df = map_batches(
        marked_df, write_partition, "path string, n_records bigint"
    )
    return store(packages_df, f"{output_dir}/_manifest")
