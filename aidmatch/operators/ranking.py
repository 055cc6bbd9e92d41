"""Top-k rows per group.

Spark applies the limit within each map partition before the shuffle (``WindowGroupLimit``), so
the reducer for a skewed group receives only a few rows from each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_k(
    rows: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    rank: str | None = "hit_rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank`` column unless it is None."""
    rank_col = rank or "_place"
    ranked_df = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    top_df = ranked_df.filter(col(rank_col) <= k)
    return top_df if rank else top_df.drop(rank_col)


def latest(rows: DataFrame, by: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the row with the highest version in each group. Null versions count as oldest."""
    return top_k(rows, by, [desc(name) for name in version], 1, rank=None)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates."""
    return top_k(rows, [key], [key], 1, rank=None)
