"""Helpers for reading corpus tables and annotating documents with arbitrary extra columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aidmatch.functions.columns import alias_columns
from aidmatch.operators.arrow import Batches
from aidmatch.operators.joins import lookup
from aidmatch.runtime import ship_package

# NumPy uses about 30 bytes of memory per byte of text, so tasks process slices of this size.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def doc_key() -> Column:
    """Build the document key. Rows with the same ID and text are duplicates of one document.

    Keys sort by ID, nulls last, and then by text hash.
    """
    key_columns = alias_columns(
        unnumbered=isnull("doc_id"), doc_id=col("doc_id"), text=xxhash64("text")
    )
    return struct(*key_columns)


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with the caller's columns."""
    return f"_working_{uuid.uuid4().int % 10**12}"


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    fields = df.schema[name].dataType.names
    return df.drop(*fields).select("*", f"{name}.*").drop(name)


def join_on_doc_key(
    docs_df: DataFrame, annotations_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join documents to annotations, whose ``doc`` column must be a unique ``doc_key``."""
    key_col = temp_column_name()
    struct_col = temp_column_name()
    value_columns = [column for column in annotations_df.columns if column != "doc"]
    lookup_df = annotations_df.select(
        col("doc").alias(key_col), struct(*value_columns).alias(struct_col)
    )
    keyed_df = docs_df.withColumn(key_col, doc_key() if key is None else key)
    return flatten_struct(
        lookup(keyed_df, lookup_df, key_col, "left").drop(key_col), struct_col
    )


def rebatch(
    batches: Batches, max_rows: int, target_bytes: int = 32 << 20
) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most ``max_rows``, flushing early at ``target_bytes``."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            chunk = batch[: max_rows - n_rows]
            batch = batch[max_rows - n_rows :]
            buffer.append(chunk)
            n_rows = n_rows + len(chunk)
            n_bytes = n_bytes + chunk.nbytes
            if n_rows == max_rows or n_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, without splitting any text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def annotate(
    df: DataFrame,
    column: str,
    annotator: Callable[[pa.Array], dict[str, pa.Array | np.ndarray | list]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``annotator`` to slices of a text column.

    Requires no shuffle, and only the text column is serialized to the Python workers.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def annotate_slice(texts: pa.Array) -> pa.Array:
        values = annotator(texts)
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def annotation_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                annotate_slice(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its result.
    struct_col = temp_column_name()
    return flatten_struct(
        df.withColumn(struct_col, annotation_udf.asNondeterministic()(column)),
        struct_col,
    )
