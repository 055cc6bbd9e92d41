"""Join helpers for skewed keys and inputs whose size Spark underestimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, xxhash64

_KEY_HASH = "_key_hash"

# Maximum size of a key bitmap, in 64-bit words. The bitmap is sent to every task.
_MAX_BITMAP_WORDS = 1 << 18


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``dimension`` so that AQE can split skewed keys in ``facts``.

    Spark splits a skewed join partition only if both inputs come directly from the join's own
    shuffles and no downstream operator relies on its partitioning. Aggregating by the same key
    before or after the join silently disables this. Joining on both the key and its hash gives the
    join a partitioning that no other operator shares, so skew handling always applies. A dimension
    below Spark's broadcast threshold is still broadcast.
    """
    keys = [key] if isinstance(key, str) else key
    left = facts.select(keys)
    right = dimension.select(keys)
    hash_cols = keys
    if left.dtypes != right.dtypes:
        # Cast to a common type, since equal values of different types hash differently.
        hash_cols = [
            col(field.name).cast(field.dataType) for field in left.union(right).schema
        ]
    key_hash = xxhash64(*hash_cols)
    joined = facts.withColumn(_KEY_HASH, key_hash).join(
        dimension.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def might_contain_key(keys_df: DataFrame, key: str) -> Column:
    """Build a single-hash Bloom filter predicate that tests whether ``key`` is in ``keys_df``.

    It can return false positives, but never false negatives or null. ``keys_df`` is scanned twice
    and should be materialized. The key must have the same type on both sides.
    """
    n_words = min(_MAX_BITMAP_WORDS, keys_df.count() // 2 + 1)
    word_index = f"pmod(shiftright(hash({key}), 6), {n_words}L)"
    bit_mask = f"shiftleft(1L, hash({key}))"
    zero_words = keys_df.sparkSession.range(n_words).selectExpr("id", "0L AS bit")
    bits = zero_words.union(keys_df.selectExpr(word_index, bit_mask))
    words = bits.groupBy("id").agg(bit_or("bit").alias("bits"))
    bitmap = words.selectExpr(
        "sort_array(collect_list(struct(id, bits))).bits"
    ).scalar()
    return (
        bitmap[expr(word_index)].bitwiseAND(expr(bit_mask)).eqNullSafe(expr(bit_mask))
    )


def prefilter_by_join_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` might be in ``keys_df``, without shuffling ``df``.

    This prunes most of the input to a selective join, though false positives may remain.
    ``keys_df`` should be materialized, and the key must have the same type on both sides.
    """
    return df.filter(might_contain_key(keys_df, key))


def hide_size_estimate(df: DataFrame) -> DataFrame:
    """Discard the plan's size estimate so that Spark only broadcasts based on the runtime size.

    Spark estimates a result's size from its input files and ignores growth from ``explode`` or
    Python UDFs, so it can broadcast gigabytes that it estimated as megabytes. A union with an
    empty RDD, whose size is unknown, invalidates that estimate without changing the rows.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))
