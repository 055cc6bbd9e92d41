"""Brute-force reference implementations of the vector searches, plus vector test helpers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

Vectors = dict[int, np.ndarray]


def read_vectors(data_dir: str, table_name: str) -> Vectors:
    """Read a table's valid embeddings (384 finite values), keyed by id."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    pairs = zip(table[0].to_pylist(), table["embedding"].to_pylist())
    vectors = {key: np.array(value or [], dtype=float) for key, value in pairs}
    return {
        key: v for key, v in vectors.items() if len(v) == 384 and np.isfinite(v).all()
    }


def make_vector_df(spark, id_col: str, vectors: Vectors, **columns):
    """Build a vector DataFrame with up to three partitions. Each extra column is a function of the id."""
    table = pa.table(
        {
            id_col: pa.array(list(vectors), pa.int64()),
            "embedding": pa.array(
                [v.tolist() for v in vectors.values()], pa.list_(pa.float32())
            ),
            **{
                name: list(map(value_fn, vectors)) for name, value_fn in columns.items()
            },
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def squared_l2(left: np.ndarray, right: np.ndarray) -> float:
    return float(((left - right) ** 2).sum())


def rank_by_distance(query: np.ndarray, items: Vectors) -> list[tuple[float, int]]:
    """Return (squared L2 distance, id) for every item, nearest first."""
    distances = (
        (np.array(list(items.values())).reshape(-1, len(query)) - query) ** 2
    ).sum(axis=1)
    return sorted(zip((round(value, 9) for value in distances.tolist()), items))


def neighbours(
    queries: Vectors, items: Vectors, k: int, predicate=lambda query_id, item_id: True
) -> list:
    """Return each query's k nearest neighbours as (query id, rank, item id, distance) rows."""
    rows = []
    for query_id, query in queries.items():
        hits = [
            hit for hit in rank_by_distance(query, items) if predicate(query_id, hit[1])
        ][:k]
        rows += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(hits, 1)
        ]
    return rows


def diverse_picks(queries: Vectors, items: Vectors) -> list:
    rows = []
    for query_id, query in queries.items():
        nearest, *candidates = (
            item_id for _, item_id in rank_by_distance(query, items)[:20]
        )
        selected = [nearest]
        while candidates and len(selected) < 5:
            costs = {
                item_id: 7 * squared_l2(query, items[item_id])
                - 3
                * min(
                    squared_l2(items[item_id], items[selected_id])
                    for selected_id in selected
                )
                for item_id in candidates
            }
            selected.append(
                min((round(cost, 9), item_id) for item_id, cost in costs.items())[1]
            )
            candidates.remove(selected[-1])
        rows += [
            (query_id, rank, i, round(squared_l2(query, items[i]), 9))
            for rank, i in enumerate(selected, 1)
        ]
    return rows


def families(vectors: Vectors, radius: float) -> list:
    rows, unvisited = [], dict(vectors)
    while unvisited:
        component = [unvisited.popitem()[0]]
        for node in component:
            adjacent = [
                key
                for distance, key in rank_by_distance(vectors[node], unvisited)
                if distance <= radius
            ]
            component += adjacent
            for key in adjacent:
                del unvisited[key]
        rows += [(node, min(component), len(component)) for node in component]
    return rows


def assert_same_hits(df, expected: list) -> None:
    """Assert rows match in any order, with a tolerance on the last column (a distance or score)."""
    actual_rows = sorted(map(tuple, df.collect()))
    expected_rows = sorted(expected)
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    np.testing.assert_allclose(
        [r[-1] for r in actual_rows], [r[-1] for r in expected_rows], 1e-12, 1.5e-9
    )


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels, dtype=bool)
    n_positive = labels.sum()
    return (
        (ranks[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )
