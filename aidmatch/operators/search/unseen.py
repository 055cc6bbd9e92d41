"""Exact nearest-neighbour search that excludes the items each viewer has already seen."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    floor,
    sort_array,
)

from aidmatch.operators.joins import lookup
from aidmatch.operators.search.blocks import JoinSide, partition_into_tiles
from aidmatch.operators.search.conditions import not_seen
from aidmatch.operators.search.exact import (
    ExactSearch,
    build_hits_schema,
    knn_join,
    merge_hits,
)
from aidmatch.operators.search.kernel import NearestKernel, SearchRule
from aidmatch.runtime import materialize, materialize_wide

# Extra neighbours to over-fetch in the first pass; enough for all but the most active viewers.
SPARE_HITS = 14

# Number of viewers, ranked by incomplete queries, to list directly on the items they have seen.
BUSIEST_VIEWERS = 64


def _search_with_viewer_lists(
    queries: DataFrame, items: DataFrame, seen: DataFrame, rule: SearchRule
) -> DataFrame:
    """Search with full per-item viewer lists, which allows cell pruning. Requires few viewers."""
    seen_by = seen.groupBy("item_id").agg(
        sort_array(collect_list("viewer")).alias("seen_by")
    )
    annotated_items = materialize_wide(items.join(seen_by, "item_id", "left"))
    return ExactSearch(annotated_items, "item_id", rule).search(queries, "query_id")


def _search_with_exclusions(
    queries: JoinSide, items: JoinSide, seen: DataFrame, rule: SearchRule
) -> DataFrame:
    """Search with per-tile exclusion lists, to avoid collecting any viewer's full history."""
    tiles = partition_into_tiles(queries, items)
    # Tiles in the same query block are numbered consecutively.
    grid_row = floor(col("tile") / items.n_blocks()).alias("grid_row")
    viewers = tiles.queries.select("viewer", grid_row).distinct()
    seen_by = (
        lookup(seen, viewers, "viewer")
        .groupBy("grid_row", "item_id")
        .agg(collect_set("viewer").alias("seen_by"))
    )
    annotated_items = tiles.items.select("*", grid_row).join(
        seen_by, ["grid_row", "item_id"], "left"
    )
    schema = build_hits_schema(queries.rows, items.rows, rule)
    return merge_hits(
        replace(tiles, items=annotated_items).join(NearestKernel(rule), schema), rule
    )


def find_nearest_unseen(
    queries: DataFrame, items: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each query's ``k`` nearest items that its viewer has not seen.

    ``queries`` has ``query_id``, a non-null ``viewer`` and ``embedding``; ``items`` has
    ``item_id`` and ``embedding``; ``seen`` has distinct pairs of ``viewer`` and ``item_id``. A
    viewer may have seen any number of items: queries with fewer than ``k`` hits after the first
    pass are searched again with the seen items masked out.
    """
    rule = SearchRule(k=k, condition=not_seen)
    queries = materialize_wide(queries)
    seen = materialize(seen)
    neighbours = knn_join(
        queries.drop("viewer"), items, k + SPARE_HITS, "query_id", "item_id"
    )
    candidates = neighbours.join(queries.select("query_id", "viewer"), "query_id")
    unseen = lookup(candidates, seen, ["viewer", "item_id"], "left_anti")
    initial_hits = materialize(merge_hits(unseen.select(neighbours.columns), rule))
    completed_ids = initial_hits.filter(col("hit_rank") == k).select("query_id")
    incomplete = materialize(queries.join(completed_ids, "query_id", "left_anti"))
    viewer_counts = (
        incomplete.groupBy("viewer").count().orderBy(desc("count"), "viewer")
    )
    viewers = [row.viewer for row in viewer_counts.take(BUSIEST_VIEWERS + 1)]
    if not viewers:
        return initial_hits
    is_hot_key = col("viewer").isin(viewers[:BUSIEST_VIEWERS])
    hits = _search_with_viewer_lists(
        incomplete.filter(is_hot_key), items, seen.filter(is_hot_key), rule
    )
    if len(viewers) > BUSIEST_VIEWERS:
        remaining = JoinSide(incomplete.filter(~is_hot_key))
        hits = hits.unionByName(
            _search_with_exclusions(remaining, JoinSide(items), seen, rule)
        )
    return initial_hits.join(completed_ids, "query_id", "left_semi").unionByName(hits)
