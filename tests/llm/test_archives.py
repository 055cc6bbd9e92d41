"""Tests for web archive round trips and packages written by zipfile. All pages are synthetic."""

import gzip
import json
import zipfile

import duckdb
import pyarrow as pa
import pytest

from aidmatch.llm.archives.reader import (
    fetch_records,
    locate_records,
    read_archives,
    resolve_revisits,
)
from aidmatch.llm.archives.writer import write_archives
from aidmatch.llm.archives.zip_directory import iter_members
from aidmatch.llm.jobs import archive_pages
from aidmatch.llm.jobs_sql import ARCHIVE_RECORDS_SQL
from tests.comparison import assert_same_table
from tests.llm.samples import make_df, same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, NEARLY_LARGE = "é" * 500, "x" * 999


def test_round_trip_preserves_pages(spark, tmp_path):
    expected = [
        (1, LARGE, "revisit", 7),
        (1, LARGE, "revisit", 7),
        (None, LARGE, "revisit", 7),
        (7, LARGE, "response", None),
        (7, LARGE, "response", None),
        (2, NEARLY_LARGE, "response", None),
        (3, NEARLY_LARGE, "response", None),
        (4, None, "response", None),
        (-5, "", "response", None),
        (6, "\r\n\r\nWARC/1.1\r\nPK\x05\x06" * 100_000, "response", None),
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: x",
        "https://www.example.org/é?q={1}",
    ]
    rows = [(row[0], urls[i % 4], row[1]) for i, row in enumerate(expected)]
    pages = make_df(spark, rows, "digest", "payload", schema=PAGE_SCHEMA)
    packages = write_archives(pages, str(tmp_path / "new folder"), package_bytes=600)
    records = resolve_revisits(read_archives(packages), "payload").collect()
    assert same_rows(
        [(r.page_id, r.payload.decode(), r.record_type, r.refers_to) for r in records],
        [(page_id, html or "", *rest) for page_id, html, *rest in expected],
    )
    package_paths = list((tmp_path / "new folder").glob("*.wacz"))
    assert len(package_paths) == packages.count() > 2
    assert all(zipfile.ZipFile(path).testzip() is None for path in package_paths)


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{small_dir}/pages.parquet'")
        expected = pa.table(connection.sql(ARCHIVE_RECORDS_SQL))
    assert_same_table(archive_pages(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize("zip64", [False, True])
def test_fetches_selected_records_from_third_party_package(
    spark, tmp_path, monkeypatch, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    records = [
        f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 6\r\n\r\npage {i}\r\n\r\n".encode()
        for i in range(3)
    ]
    size = len(records[0])
    path = tmp_path / "foreign.wacz"
    entries = [
        {
            "url": f"u{i}",
            "filename": "ü.warc",
            "offset": str(i * size),
            "length": str(size),
        }
        for i in range(3)
    ]
    index = [
        gzip.compress(f"key 2026 {json.dumps(entry)}\n".encode()) for entry in entries
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06 in a comment must not pass for the directory"
        package.writestr("indexes/index.cdx.gz", b"".join(index), zipfile.ZIP_DEFLATED)
        package.writestr("archive/ü.warc", b"".join(records))
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    packages = make_df(
        spark, [(str(path),), (str(path),), (None,)], schema="path string"
    )
    fetched = fetch_records(locate_records(packages).filter("url != 'u1'")).collect()
    assert sorted(record.payload for record in fetched) == [b"page 0", b"page 2"]


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"no package at all" * 10])
def test_rejects_corrupt_package(content):
    with pytest.raises(ValueError, match="ZIP directory"):
        list(iter_members(pa.BufferReader(content)))


def test_empty_input(spark, tmp_path):
    packages = write_archives(
        make_df(spark, [], schema=PAGE_SCHEMA), str(tmp_path / "none")
    )
    assert read_archives(packages).isEmpty()
