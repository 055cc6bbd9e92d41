"""Read records directly from archive packages using range reads, without extracting them.

``locate_records`` reads only ZIP directories and indexes. Filter its output, for example by URL,
and ``fetch_records`` reads only the byte ranges of the remaining records. Reads are distributed
evenly across the cluster regardless of individual package sizes.
"""

from __future__ import annotations

import itertools
import json
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from aidmatch.llm.archives.records import PAGE_ID_HEADER, parse_record
from aidmatch.llm.archives.zip_directory import (
    DEFLATED,
    STORED,
    ZipMember,
    iter_members,
)
from aidmatch.llm.storage import open_file
from aidmatch.operators.arrow import Batches, map_batches
from aidmatch.operators.joins import lookup
from aidmatch.runtime import repartition_for_compute

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_READ_BYTES = 1 << 20
# Records separated by a larger gap are cheaper to fetch with separate range reads.
_MAX_GAP_BYTES = 64 << 10
_RAW_DEFLATE = -zlib.MAX_WBITS
_GZIP = 16 + zlib.MAX_WBITS

_LOCATION_SCHEMA = pa.schema(
    {"path": "string", "url": "string", "offset": "int64", "length": "int64"}
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "refers_to_record": "string",
        "page_id": "int64",
        "url": "string",
        "date": "string",
        "payload": "binary",
    }
)


def _decompress_streams(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("A compressed index ends early")


def _read_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    start = index.data_offset(file)
    end = start + index.size
    chunks = (
        file.read_at(min(_READ_BYTES, end - pos), pos)
        for pos in range(start, end, _READ_BYTES)
    )
    if index.method not in (STORED, DEFLATED):
        raise ValueError(f"{index.name} is neither stored nor deflated")
    chunks = (
        _decompress_streams(chunks, _RAW_DEFLATE)
        if index.method == DEFLATED
        else chunks
    )
    partial_line = b""
    for chunk in (
        _decompress_streams(chunks, _GZIP) if index.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_record_locations(file: pa.NativeFile) -> Iterator[dict]:
    archives, indexes = {}, []
    for member in iter_members(file):
        directory, _, name = member.name.partition("/")
        if directory == "archive" and member.method == STORED:
            archives[name] = member.data_offset(file), member.size
        elif directory == "indexes" and name.endswith(_INDEX_SUFFIXES):
            indexes.append(member)
    if not indexes:
        raise ValueError("The package has no index")
    for line in itertools.chain.from_iterable(
        _read_index_lines(file, index) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!meta "):
            entry = json.loads(line.split(b" ", 2)[-1])
            offset = int(entry["offset"])
            length = int(entry["length"])
            start, size = archives.get(
                entry["filename"].removeprefix("archive/"), (0, 0)
            )
            if not 0 <= offset < offset + length <= size:
                raise ValueError(
                    f"The index entry {entry} points into no stored archive member"
                )
            yield {"url": entry.get("url"), "offset": start + offset, "length": length}


def locate_records(packages_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``url``, byte ``offset`` and ``length`` of each indexed record.

    Null and duplicate ``path`` values are ignored. A package that is corrupt, has no index or
    contains deflated archives raises an error that includes its path.
    """

    def read_locations(path: str) -> Iterator[dict]:
        with open_file(path) as file:
            try:
                yield from (
                    {"path": path, **location}
                    for location in _read_record_locations(file)
                )
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(f"{path}: {error}") from error

    def locate(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for rows in itertools.batched(
            itertools.chain.from_iterable(map(read_locations, paths)), 10_000
        ):
            yield pa.RecordBatch.from_pylist(list(rows), _LOCATION_SCHEMA)

    paths_df = repartition_for_compute(
        packages_df.select("path").dropna().distinct(), "path"
    )
    return map_batches(paths_df, locate, from_arrow_schema(_LOCATION_SCHEMA))


def _coalesce_ranges(locations: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted record locations so that each group can be fetched with one range read."""
    group = []
    for location in locations:
        if group and (
            (location["path"], location["stripe"])
            != (group[-1]["path"], group[-1]["stripe"])
            or location["offset"]
            > group[-1]["offset"] + group[-1]["length"] + _MAX_GAP_BYTES
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _parse_record_row(raw: bytes) -> dict:
    headers, payload = parse_record(raw)
    page_id = headers.get(PAGE_ID_HEADER.lower(), "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload": payload,
    }


def fetch_records(locations_df: DataFrame) -> DataFrame:
    """Fetch one record per ``locate_records`` row. Revisit records have an empty ``payload``."""

    def fetch(batches: Batches) -> Batches:
        groups = _coalesce_ranges(
            location for batch in batches for location in batch.to_pylist()
        )
        for path, file_groups in itertools.groupby(
            groups, lambda group: group[0]["path"]
        ):
            with open_file(path) as file:
                for group in file_groups:
                    start = group[0]["offset"]
                    spans = [
                        (location["offset"] - start, location["length"])
                        for location in group
                    ]
                    data = file.read_at(max(map(sum, spans)), start)
                    records = [
                        _parse_record_row(data[pos : pos + length])
                        for pos, length in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    stripe = expr(f"offset DIV {_READ_BYTES}").alias("stripe")
    partitioned_df = repartition_for_compute(
        locations_df.select("path", "offset", "length", stripe), "path", "stripe"
    )
    sorted_df = partitioned_df.sortWithinPartitions("path", "offset")
    return map_batches(sorted_df, fetch, from_arrow_schema(_RECORD_SCHEMA))


def read_archives(packages_df: DataFrame) -> DataFrame:
    """Read all indexed records from the packages listed in the ``path`` column."""
    return fetch_records(locate_records(packages_df))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, whose page ID is ``refers_to``.

    Pass ``"payload"`` to restore full pages, or columns derived from it to shuffle less data.
    Revisits with no matching response in ``records_df`` get nulls.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = non_revisits_df.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["refers_to_record"])
    revisits_df = records_df.where(is_revisit).drop("refers_to", *columns)
    resolved_df = lookup(revisits_df, originals_df, "refers_to_record", "left")
    return non_revisits_df.withColumn(
        "refers_to", lit(None).cast("bigint")
    ).unionByName(resolved_df)
