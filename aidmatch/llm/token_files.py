"""Flat token files: documents concatenated as little-endian token ids, with no header or index."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    replace,
    size,
    url_decode,
)

from aidmatch import files
from aidmatch.llm.corpus import slice_by_bytes
from aidmatch.llm.storage import create_file, open_file, store
from aidmatch.llm.tokenizing import Tokenizer
from aidmatch.operators.arrow import Batches, map_batches
from aidmatch.runtime import repartition_for_compute

_DOCUMENTS_PER_FILE = 1_000_000


def id_width(tokenizer: Tokenizer) -> int:
    """Return the number of bytes used to store one token id."""
    return 2 if tokenizer.n_ids() <= 1 << 16 else 4


def write_token_files(
    docs: DataFrame, tokenizer: Tokenizer, folder: str, file_bytes: int = 256 << 20
) -> DataFrame:
    """Tokenize documents and write them to files of about ``file_bytes`` each.

    Returns a manifest of ``path``, ``n_bytes`` and ``doc_ids``, which lists only files from
    successful task attempts. It is also saved as ``_manifest`` under ``folder``, which must be new.
    Every row is written, including duplicates and rows with a null id. Null or empty text is
    written as a single EOS token (``end_id``). An EOS token inside a document raises an error.
    """
    folder, width = files.qualify_path(docs.sparkSession, folder), id_width(tokenizer)

    def encode_batches(batches: Batches) -> Iterator[tuple[list[int], bytes]]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                token_ids, bounds = tokenizer.encode(batch["text"][row_slice])
                if np.count_nonzero(token_ids == tokenizer.end_id) != len(bounds) - 1:
                    raise ValueError(f"Id {tokenizer.end_id} occurs inside a document")
                yield batch["doc_id"][row_slice].to_pylist(), token_ids.astype(
                    f"<u{width}"
                ).tobytes()

    def write_partition(batches: Batches) -> Batches:
        chunks = encode_batches(batches)
        for first_chunk in chunks:
            path, stream = create_file(folder, ".tokens")
            doc_ids, n_bytes = [], 0
            with stream:
                for chunk_doc_ids, content in itertools.chain([first_chunk], chunks):
                    doc_ids += chunk_doc_ids
                    n_bytes += stream.write(content)
                    if n_bytes >= file_bytes or len(doc_ids) >= _DOCUMENTS_PER_FILE:
                        break
            doc_ids_array = pa.array([doc_ids], pa.list_(pa.int64()))
            yield pa.record_batch(
                {"path": [path], "n_bytes": [n_bytes], "doc_ids": doc_ids_array}
            )

    schema = "path string, n_bytes bigint, doc_ids array<bigint>"
    return store(
        map_batches(docs.select("doc_id", "text"), write_partition, schema),
        f"{folder}/_manifest",
    )


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``n_bytes`` of matching files, for use when there is no manifest."""
    files_df = spark.read.format("binaryFile").load(pattern)
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    return files_df.select(path.alias("path"), col("length").alias("n_bytes"))


def _scan_blocks(
    token_files: DataFrame, end_id: int, width: int, block_ids: int
) -> DataFrame:
    """Find the EOS token offsets in each block, adding a final offset for an unterminated file."""

    def scan_partition(batches: Batches) -> Batches:
        for path, n_bytes, block_start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with open_file(path) as file:
                if n_bytes % width or n_bytes != file.size():
                    raise ValueError(
                        f"{path} is not {n_bytes} bytes of {width}-byte ids"
                    )
                block_bytes = min(block_ids * width, n_bytes - block_start * width)
                token_ids = np.frombuffer(
                    file.read_at(block_bytes, block_start * width), f"<u{width}"
                )
            end_offsets = block_start + np.flatnonzero(token_ids == end_id)
            n_ids = n_bytes // width
            if block_start + len(token_ids) == n_ids and token_ids[-1] != end_id:
                end_offsets = np.append(end_offsets, n_ids)
            if len(end_offsets):
                block = dict(
                    path=path,
                    n_ids=n_ids,
                    n_ends=len(end_offsets),
                    last=end_offsets[-1],
                    ends=end_offsets,
                )
                yield pa.RecordBatch.from_pylist([block])

    block_starts = expr(
        f"explode(sequence(0L, (n_bytes - 1) DIV {width}, {block_ids}L)) AS first"
    )
    non_empty_files = token_files.select("path", "n_bytes").filter(
        "path IS NOT NULL AND n_bytes > 0"
    )
    blocks = repartition_for_compute(
        non_empty_files.distinct().select("*", block_starts), "path", "first"
    )
    schema = "path string, n_ids bigint, n_ends bigint, last bigint, ends array<bigint>"
    return store(map_batches(blocks, scan_partition, schema))


def count_tokens(
    token_files: DataFrame, end_id: int, width: int = 2, block_ids: int = 1 << 21
) -> DataFrame:
    """Count the tokens of each document in the files listed by ``path`` and ``n_bytes``.

    Returns ``path``, ``ordinal`` (0-based within each file), ``start`` (token offset), ``n_tokens``
    (excluding the EOS token ``end_id``) and ``terminated``. Blocks are scanned independently, so
    even a single large file is processed in parallel. A prefix scan over one summary row per block
    then gives each block the number of preceding documents and its first document's start offset.

    Consecutive EOS tokens delimit an empty document, and a document may span any number of blocks.
    Tokens after a file's last EOS token form a document with ``terminated`` set to false. Empty
    files, null paths and duplicate listings are ignored. A file truncated mid-id raises an error.
    """
    blocks = _scan_blocks(token_files, end_id, width, block_ids)
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "last",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    spans = arrays_zip(previous_ends.alias("previous"), col("ends"))
    return (
        blocks.join(block_offsets, ["path", "last"])
        .select("path", "n_ids", "n_before", posexplode(spans).alias("at", "span"))
        .selectExpr(
            "path",
            "n_before + at AS ordinal",
            "span.previous + 1 AS start",
            "span.ends - span.previous - 1 AS n_tokens",
            "span.ends < n_ids AS terminated",
        )
    )
