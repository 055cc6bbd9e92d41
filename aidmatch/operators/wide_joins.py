"""Joins between wide rows that contain vectors and narrow rows with a few small columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aidmatch.operators.joins import lookup, hide_size_estimate
from aidmatch.operators.search.blocks import JoinSide
from aidmatch.runtime import materialize_wide

# Per-row overhead of a JVM hash table, on top of up to twice the size of its values.
_ENTRY_BYTES = 48
# Maximum narrow rows per join key before it counts as skewed: one task copies the wide row for each.
_HOT_KEY_THRESHOLD = 10_000


def _has_hot_key(side: JoinSide, join_key: str) -> bool:
    hot_keys = (
        side.rows.groupBy(join_key).count().filter(col("count") > _HOT_KEY_THRESHOLD)
    )
    return side.n_rows > _HOT_KEY_THRESHOLD and not hot_keys.isEmpty()


def join_with_minimal_shuffle(
    wide_df: DataFrame, narrow_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, semi or anti join that shuffles ``wide_df`` as little as possible.

    The narrow side is materialized and measured. If it fits the search's broadcast limit, it is
    broadcast and the wide side is not shuffled. Otherwise the wide side is shuffled once, and
    sorted only if the narrow side is too large for a hash join.
    """
    is_filter_join = how != "inner"
    build_side = JoinSide(
        materialize_wide(
            narrow_df.select(join_key).distinct() if is_filter_join else narrow_df
        )
    )
    can_broadcast = (
        2 * build_side.n_bytes + _ENTRY_BYTES * build_side.n_rows
        <= build_side.settings.broadcast_bytes
    )
    is_skewed = not is_filter_join and _has_hot_key(build_side, join_key)
    if is_skewed or not build_side.is_small:
        return lookup(wide_df, hide_size_estimate(build_side.rows), join_key, how)
    return wide_df.join(
        build_side.rows.hint("broadcast" if can_broadcast else "shuffle_hash"),
        join_key,
        how,
    )
