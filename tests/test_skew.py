"""A hot key holding a third of the rows is split across tasks without changing the results."""

import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, explode, lit, sequence, when

from aidmatch.operators.components import connected_components
from aidmatch.operators.joins import lookup, hide_size_estimate
from aidmatch.operators.ranking import latest
from aidmatch.operators.search.blocks import JoinSide, partition_into_tiles
from aidmatch.operators.search.exact import drop_excess_duplicates
from aidmatch.plans import generation, retrieval


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(1 + col("id") % 500)
    return spark.range(0, 30_000, 1, 8).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("x")
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(configure, skewed):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    joined = lookup(skewed, skewed.groupBy("key").count(), "key")
    totals = joined.groupBy("key").agg(
        F.max("id"), count("*").alias("n"), F.max("count").alias("m")
    )
    assert "skew=true" in get_final_plan(totals)
    assert all(row.n == row.m for row in totals.collect())


def test_hide_size_estimate_prevents_broadcast_of_exploded_rows(
    configure, spark, skewed
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    exploded = spark.range(1).select(explode(sequence("id", lit(99_999))).alias("id"))
    assert "Broadcast" in get_final_plan(skewed.join(exploded, "id"))
    joined = skewed.join(hide_size_estimate(exploded), "id")
    assert "Broadcast" not in get_final_plan(joined) and joined.count() == 30_000


def test_latest_applies_group_limit_before_shuffle(skewed):
    _, before_shuffle = get_final_plan(latest(skewed, ["key"], ["id"])).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


def test_tiles_stay_small_when_all_vectors_are_equal(configure, spark):
    configure({"spark.aidmatch.search.block_bytes": 24_000})
    duplicates = spark.range(6_000).withColumn(
        "embedding", array_repeat(lit(1).cast("float"), 2)
    )
    queries = duplicates.toDF("query_id", "embedding")
    items = duplicates.toDF("item_id", "embedding")
    tiles = partition_into_tiles(JoinSide(queries), JoinSide(items))
    query_counts, item_counts = (
        dict(df.groupBy("tile").count().collect())
        for df in (tiles.queries, tiles.items)
    )
    assert max(*query_counts.values(), *item_counts.values()) < 1_200
    assert (
        sum(query_counts[tile] * item_counts[tile] for tile in range(tiles.n_tiles))
        == 6_000**2
    )
    assert sorted(
        row.item_id for row in drop_excess_duplicates(items, 2).collect()
    ) == [0, 1, 2]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = [n * 37 % 101 for n in range(101)]
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 1400)),
        (7000, 7000),
    ]
    components = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
    )
    expected = {n: 0 for n in range(1, 101)} | {
        n: 1000 for n in [*range(1001, 1400), 5000]
    }
    assert sorted(components.collect()) == sorted(expected.items())


def test_small_index_search_avoids_shuffle(spark, small_dir):
    plan = get_final_plan(retrieval.nearest_schemes(spark, small_dir))
    assert "Exchange" not in plan and "Join" not in plan


def test_render_prompts_prunes_unused_columns(spark, small_dir):
    plan = get_final_plan(generation.render_prompts(spark, small_dir))
    assert "details" not in plan and "response" not in plan
