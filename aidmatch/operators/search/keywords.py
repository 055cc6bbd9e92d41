"""Exact BM25 search.

Spark computes the term statistics and weights. The search is then partitioned by item, not by
term: each block of items is a small inverted index that returns its local top-k hits. Joining on
terms instead would emit a row for every query and item that share a common word.

Within a block, similar items are clustered into groups. A query skips any group whose maximum term
weights cannot match the scores of its current top-k hits (based on Ding and Suel, "Faster Top-k
Document Retrieval Using Block-Max Indexes", SIGIR 2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    ln,
    size,
    struct,
)

from aidmatch.functions.text import or_empty, tokens
from aidmatch.models.kmeans import nearest_centre, refine_on_sample
from aidmatch.models.projections import normalize_rows
from aidmatch.operators.arrow import Batches, round_half_up
from aidmatch.operators.joins import lookup, hide_size_estimate
from aidmatch.operators.ranking import top_k
from aidmatch.operators.search.blocks import JoinSide, block_join
from aidmatch.operators.search.kernel import (
    TIE_MARGIN,
    get_offsets_in_runs,
    value_ranks,
)
from aidmatch.runtime import materialize, repartition_for_compute, get_task_count

# BM25 term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

_SCORE_BATCH_SIZE = 1 << 20
_ROW_BATCH_SIZE = 8192
_MAX_DENSE_TERMS = 96
_SKETCH_WIDTH = 256
_SAMPLE_ROWS_PER_GROUP = 48
# Probe the group with the highest score bound first, then the next three, to prune more groups.
_GROUP_LIMITS_PER_PASS = (1, 4, math.inf)

# Query indices within a batch and item indices within a block, with their scores.
_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_term_weights(items: DataFrame) -> DataFrame:
    """Return each item's ``terms`` with positive IDF and their BM25 ``weights``."""
    # Partition by item so that term frequencies are aggregated without another shuffle.
    documents = items.repartition(get_task_count(items.sparkSession), "item_id")
    term_counts_plan = (
        documents.select("item_id", tokens("text").alias("tokens"))
        .withColumn("length", size("tokens"))
        .select("item_id", "length", explode_outer("tokens").alias("term"))
        .filter("term IS NOT NULL")
        .groupBy("item_id", "length", "term")
        .count()
    )
    term_counts = hide_size_estimate(materialize(term_counts_plan))
    n_items, (n_tokens,) = items.count(), term_counts.agg(F.sum("count")).first()
    doc_freq = count("*")
    term_idf = (
        term_counts.groupBy("term")
        .agg(ln((n_items - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
        .filter("idf > 0")
    )
    term_freq = col("count")
    mean_length = n_tokens / n_items if n_tokens else 1
    length_norm = 1 - BM25_B + BM25_B * col("length") / mean_length
    weight = (
        col("idf") * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)
    )
    return (
        lookup(term_counts, term_idf, "term")
        .groupBy("item_id")
        .agg(collect_list(struct("term", weight.alias("weight"))).alias("postings"))
        .selectExpr("item_id", "postings.term AS terms", "postings.weight AS weights")
    )


class _InvertedIndex:
    """Posting lists for a batch of items. The most frequent terms use a dense matrix for speed."""

    def __init__(self, items: pa.RecordBatch):
        terms = items["terms"].flatten()
        counts = terms.value_counts().sort("descending", by="counts")
        self.vocabulary = counts.field("values")
        self.sizes = counts.field("counts").to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        term_ids = pc.index_in(terms, self.vocabulary).to_numpy()
        order = np.argsort(term_ids, kind="stable")
        self.items = items["terms"].value_parent_indices().to_numpy()[order]
        self.weights = items["weights"].flatten().to_numpy()[order]
        self.dense = np.zeros((min(_MAX_DENSE_TERMS, len(self.sizes)), len(items)))
        dense_span = slice(self.sizes[: len(self.dense)].sum())
        self.dense[term_ids[order][dense_span], self.items[dense_span]] = self.weights[
            dense_span
        ]

    def greatest_weights(self) -> pa.RecordBatch:
        """Return a synthetic item with each term's maximum weight, an upper bound for any query."""
        offsets = [0, len(self.sizes)]
        weights = np.maximum.reduceat(self.weights, self.starts)
        arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.vocabulary, weights)
        ]
        return pa.record_batch(arrays, names=["terms", "weights"])

    def scores(self, queries: pa.ListArray) -> np.ndarray:
        """Return the query-by-item score matrix. Each query is a list of distinct terms."""
        vocab_idx = pc.index_in(queries.flatten(), self.vocabulary)
        query_idx = (
            queries.value_parent_indices().filter(vocab_idx.is_valid()).to_numpy()
        )
        term_ids = vocab_idx.drop_null().to_numpy()
        is_dense = term_ids < len(self.dense)
        query_matrix = np.zeros((len(queries), len(self.dense)))
        query_matrix[query_idx[is_dense], term_ids[is_dense]] = 1
        scores = query_matrix @ self.dense
        # Concatenate the posting lists of the remaining terms and accumulate them in one call.
        query_idx = query_idx[~is_dense]
        term_ids = term_ids[~is_dense]
        sizes = self.sizes[term_ids]
        offsets = self.starts[term_ids] - (np.cumsum(sizes) - sizes)
        postings = np.repeat(offsets, sizes) + np.arange(sizes.sum())
        flat_idx = np.repeat(query_idx * scores.shape[1], sizes) + self.items[postings]
        np.add.at(scores.ravel(), flat_idx, self.weights[postings])
        return scores


def _like_items(items: pa.RecordBatch) -> list[np.ndarray]:
    """Cluster items by k-means on their hashed term weights and return each group's indices."""
    rng = np.random.default_rng(0)
    n_groups = math.ceil(math.sqrt(len(items)) / 2)
    sample = items.take(
        rng.permutation(len(items))[: n_groups * _SAMPLE_ROWS_PER_GROUP]
    )
    vocabulary, counts = sample["terms"].flatten().value_counts().flatten()
    # Similarity depends on shared terms, so down-weight rare terms and ignore unsampled ones.
    scales = np.append(np.log(counts) * rng.choice([-1, 1], len(counts)), 0)

    def hash_features(batch: pa.RecordBatch) -> np.ndarray:
        term_ids = (
            pc.index_in(batch["terms"].flatten(), vocabulary).fill_null(-1).to_numpy()
        )
        rows = batch["terms"].value_parent_indices().to_numpy()
        sums = np.zeros((len(batch), _SKETCH_WIDTH))
        np.add.at(
            sums,
            (rows, term_ids % _SKETCH_WIDTH),
            scales[term_ids] * batch["weights"].flatten(),
        )
        return normalize_rows(sums)

    sample_features = hash_features(sample)
    centres = refine_on_sample(sample_features, sample_features[:n_groups], passes=6)
    chunks = (
        items.slice(i, _ROW_BATCH_SIZE) for i in range(0, len(items), _ROW_BATCH_SIZE)
    )
    group_ids = np.concatenate(
        [nearest_centre(hash_features(chunk), centres) for chunk in chunks]
    )
    order = np.argsort(group_ids, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1)


def _best(hits: _Hits, k: int) -> _Hits:
    """Return each query's top ``k`` positive-score hits in order, breaking ties by item index."""
    query_idx, item_idx, scores = hits
    order = np.lexsort((item_idx, -scores, query_idx))
    selected = order[(get_offsets_in_runs(query_idx[order]) < k) & (scores[order] > 0)]
    return query_idx[selected], item_idx[selected], scores[selected]


class _GroupedIndex:
    """Block-max index: an inverted index per item group, plus one of per-group maximum weights."""

    def __init__(self, items: pa.RecordBatch):
        self._members = _like_items(items)
        self._groups = [
            _InvertedIndex(items.take(members)) for members in self._members
        ]
        max_weights = [group.greatest_weights() for group in self._groups]
        self._ceilings = _InvertedIndex(pa.concat_batches(max_weights))

    def _visits(
        self, terms: pa.ListArray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (group, query indices) to probe. ``thresholds`` may increase between yields."""
        upper_bounds = self._ceilings.scores(terms)
        group_ranks = np.argsort(np.argsort(-upper_bounds))
        for start_rank, end_rank in zip(
            (0, *_GROUP_LIMITS_PER_PASS), _GROUP_LIMITS_PER_PASS
        ):
            in_pass = (start_rank <= group_ranks) & (group_ranks < end_rank)
            for group, members in enumerate(self._members):
                query_idx = np.flatnonzero(
                    in_pass[:, group] & (upper_bounds[:, group] > thresholds)
                )
                step = max(16, _SCORE_BATCH_SIZE // len(members))
                for start in range(0, len(query_idx), step):
                    yield group, query_idx[start : start + step]

    def search(self, terms: pa.ListArray, k: int) -> Iterator[_Hits]:
        """Yield the hits from each probed group that are in a query's running top ``k``."""
        top_scores = np.zeros((len(terms), k))
        thresholds = np.zeros(len(terms))
        for group, query_idx in self._visits(terms, thresholds):
            scores = self._groups[group].scores(terms.take(query_idx))
            above_threshold = scores.max(axis=1) > thresholds[query_idx]
            query_idx = query_idx[above_threshold]
            scores = scores[above_threshold]
            top_scores[query_idx] = np.partition(
                np.hstack([top_scores[query_idx], scores]), -k
            )[:, -k:]
            thresholds[query_idx] = (top_scores[query_idx, 0] - TIE_MARGIN).clip(0)
            rows, cols = np.divmod(
                np.flatnonzero(scores > thresholds[query_idx, None]), scores.shape[1]
            )
            hits = (
                query_idx[rows],
                self._members[group][cols],
                round_half_up(scores[rows, cols]),
            )
            yield _best(hits, k)


@dataclass(frozen=True)
class _KeywordKernel:
    k: int

    def best_of(self, hits: pa.Table) -> pa.Table:
        """Merge hits from several blocks into the top ``k`` per query."""
        query_keys = value_ranks(hits["query_id"])
        order = np.lexsort(
            (value_ranks(hits["item_id"]), -hits["score"].to_numpy(), query_keys)
        )
        return hits.take(order[get_offsets_in_runs(query_keys[order]) < self.k])

    def __call__(self, batches: Batches, block: pa.Table) -> Batches:
        (items,) = block.sort_by("item_id").combine_chunks().to_batches()
        index = _GroupedIndex(items)
        k = min(self.k, len(items))
        for batch in batches:
            for queries in pa.table(batch).to_batches(_ROW_BATCH_SIZE):
                if hits := list(index.search(queries["terms"], k)):
                    query_idx, item_idx, scores = _best(
                        tuple(map(np.concatenate, zip(*hits))), k
                    )
                    yield pa.record_batch(
                        {
                            "query_id": queries["query_id"].take(query_idx),
                            "hit_rank": get_offsets_in_runs(query_idx).astype(np.int32)
                            + 1,
                            "item_id": items["item_id"].take(item_idx),
                            "score": scores,
                        }
                    )


def bm25_search(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` items with a positive ``score``, breaking ties by smaller id.

    ``queries`` has ``query_id`` and ``items`` has ``item_id``; both have a ``text`` column.
    """
    types = dict(queries.dtypes + items.dtypes)
    terms = array_distinct(tokens(or_empty("text"))).alias("terms")
    return block_join(
        repartition_for_compute(queries, "query_id").select("query_id", terms),
        JoinSide(materialize(compute_term_weights(items))),
        _KeywordKernel(k),
        f"query_id {types['query_id']}, hit_rank int, item_id {types['item_id']}, score double",
        lambda hits: top_k(hits, ["query_id"], [desc("score"), "item_id"], k),
    )
