"""Curate a raw catalog: normalize column names, fill null text and add a search string per row."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    translate,
    when,
)

from aidmatch.functions.text import or_empty

# Required catalog columns, and the columns concatenated (in order) into the search string.
TEXT_COLUMNS = (
    "scheme_name",
    "details",
    "benefits",
    "eligibility",
    "schemecategory",
    "tags",
    "level",
)
SEARCH_COLUMNS = (
    "scheme_name",
    "schemecategory",
    "level",
    "tags",
    "details",
    "eligibility",
)
SEARCH_SEPARATOR = " | "

# Spreadsheet exports replace blank headers with names such as "Unnamed: 7".
UNNAMED_MARKER = "unnamed"


def drop_unnamed_columns(catalog: DataFrame, marker: str = UNNAMED_MARKER) -> DataFrame:
    """Drop columns whose lowercased name is empty or contains ``marker``."""
    return catalog.drop(
        *(name for name in catalog.columns if not name or marker in name.lower())
    )


def normalize_column_names(catalog: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    names = [name.lower().replace(" ", "_") for name in catalog.columns]
    name_counts = Counter(names)
    collisions = [
        old for old, new in zip(catalog.columns, names) if name_counts[new] > 1
    ]
    if collisions:
        raise ValueError(f"These columns would share a name: {collisions}")
    return catalog.toDF(*names)


def normalize_header_field(header_field: Column) -> Column:
    """Return the normalized column name for a header value, or null for an unnamed column."""
    name = translate(lower(header_field), " ", "_")
    return when((name != "") & ~name.contains(UNNAMED_MARKER), name)


def fill_missing_text(
    catalog: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, value: str = ""
) -> DataFrame:
    """Cast ``columns`` to string and fill their nulls. Other columns are unchanged."""
    return catalog.withColumns(
        {name: coalesce(col(name).cast("string"), lit(value)) for name in columns}
    )


def search_context(
    columns: Sequence[str] = SEARCH_COLUMNS, sep: str = SEARCH_SEPARATOR
) -> Column:
    """Concatenate columns into a search string. Null and empty values are kept as empty fields."""
    return concat_ws(sep, *map(or_empty, columns))


def curate(
    catalog: DataFrame,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    search_columns: Sequence[str] = SEARCH_COLUMNS,
) -> DataFrame:
    """Clean up the columns, fill null text and add ``search_context``. This is idempotent."""
    normalized = normalize_column_names(drop_unnamed_columns(catalog))
    filled = fill_missing_text(normalized, text_columns)
    return filled.withColumn("search_context", search_context(search_columns))


def require_unique_key(catalog: DataFrame, key: str) -> None:
    """Raise ``ValueError`` unless ``key`` is unique and non-null, as an index requires."""
    violation = (
        catalog.groupBy(key).count().filter(isnull(key) | (col("count") > 1)).first()
    )
    if violation:
        raise ValueError(
            f"{key} cannot be a key: {violation[1]} rows have {violation[0]!r}"
        )


def preview(
    df: DataFrame,
    n: int = 10,
    columns: Sequence[str] = ("*",),
    order_by: str | None = None,
) -> DataFrame:
    """Return up to ``n`` rows for inspection. Pass ``order_by`` for a deterministic result."""
    return (df.orderBy(order_by) if order_by else df).limit(n).select(*columns)
