"""Predicates on query and item columns that filter the pairs a search can return."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _dictionary_encode(
    values: pa.Array, dictionary: pa.Array, missing_index: int
) -> np.ndarray:
    return (
        pc.index_in(values, dictionary, skip_nulls=True)
        .fill_null(missing_index)
        .to_numpy()
    )


def equality_mask(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise equality mask of ``left`` and ``right``. Nulls never match."""
    return _dictionary_encode(left, right, -1)[:, None] == _dictionary_encode(
        right, right, -2
    )


def _membership_mask(values: pa.Array, lists: pa.Array) -> np.ndarray:
    """Return a mask indicating whether each value is in each list. Nulls never match."""
    distinct = values.unique()
    # Two sentinel rows: an all-false row for nulls, and one for list elements not in ``values``.
    mask = np.zeros((len(distinct) + 2, len(lists)), dtype=bool)
    mask[
        _dictionary_encode(lists.flatten(), distinct, -1), lists.value_parent_indices()
    ] = True
    return mask[_dictionary_encode(values, distinct, -2)]


def not_itself(queries: pa.RecordBatch, items: pa.RecordBatch) -> np.ndarray:
    """Exclude self-matches in a self-join."""
    return ~equality_mask(queries["query_id"], items["item_id"])


def within_scope(queries: pa.RecordBatch, items: pa.RecordBatch) -> np.ndarray:
    """Keep pairs where the item's ``scope`` is null or matches the query's."""
    return equality_mask(queries["scope"], items["scope"]) | np.asarray(
        items["scope"].is_null()
    )


def not_seen(queries: pa.RecordBatch, items: pa.RecordBatch) -> np.ndarray:
    """Exclude pairs where the query's ``viewer`` is in the item's ``seen_by`` list."""
    return ~_membership_mask(queries["viewer"], items["seen_by"])


def not_ruled_out(people: pa.RecordBatch, schemes: pa.RecordBatch) -> np.ndarray:
    """Exclude schemes whose age, income, state or gender criteria a person is known to fail."""

    def to_floats(batch: pa.RecordBatch, column: str) -> np.ndarray:
        """Convert a column to floats. Nulls become NaN, so threshold comparisons are false."""
        return np.asarray(batch[column], dtype=np.float64)

    age = to_floats(people, "age")[:, None]
    income = to_floats(people, "yearly_income")[:, None]
    state = people["state"]
    required_states = schemes["required_states"]
    is_male = pc.equal(people["gender"], "male").fill_null(False)
    return ~(
        (age < to_floats(schemes, "min_age"))
        | (age > to_floats(schemes, "max_age"))
        | (income > to_floats(schemes, "income_limit"))
        | (
            np.outer(state.is_valid(), required_states.is_valid())
            & ~_membership_mask(state, required_states)
        )
        | np.outer(is_male, schemes["women_only"])
    )
