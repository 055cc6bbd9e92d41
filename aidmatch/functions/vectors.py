"""Checks and arithmetic on ``array<float>`` embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    concat,
    forall,
    isnull,
    lit,
    raise_error,
    sqrt,
    when,
    zip_with,
)

from aidmatch.functions.columns import as_column

DEFAULT_WIDTH = 384

# Distances and scores are rounded before ranking, so that summation order cannot break a tie.
DECIMALS = 9


def _all_finite(vector: Column | str) -> Column:
    # In Spark, NaN is greater than infinity.
    return forall(vector, lambda element: F.abs(element) < math.inf).eqNullSafe(True)


def is_valid_vector(vector: Column | str, dim: int = DEFAULT_WIDTH) -> Column:
    """Return whether the vector has exactly ``dim`` elements, all finite. Never returns null."""
    return array_size(vector).eqNullSafe(dim) & _all_finite(vector)


def vector_validation_error(vector: Column | str, dim: int = DEFAULT_WIDTH) -> Column:
    """Return ``missing``, ``wrong_width`` or ``bad_element``, or null if the vector is valid."""
    return (
        when(isnull(vector), "missing")
        .when(array_size(vector) != dim, "wrong_width")
        .when(~_all_finite(vector), "bad_element")
    )


def validate_vector(vector: Column | str, dim: int) -> Column:
    """Cast a vector to 32-bit floats. Nulls pass through; other invalid vectors fail the job."""
    floats = as_column(vector).cast("array<float>")
    error_message = concat(
        lit(f"Expected {dim} finite elements: "), vector_validation_error(floats, dim)
    )
    return when(floats.isNull() | is_valid_vector(floats, dim), floats).otherwise(
        raise_error(error_message)
    )


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(_sum_of_squares(as_column(vector).cast("array<double>")))


def squared_l2(left: Column | str, right: Column | str) -> Column:
    """Compute the squared L2 distance in double precision, or null if the dimensions differ."""
    return _sum_of_squares(zip_with(left, right, lambda a, b: a.cast("double") - b))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the rounded ``squared_l2`` distance used to rank all search results."""
    return F.round(squared_l2(left, right), DECIMALS)
