"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def exact(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def array_literal(values: Iterable[float | str], element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one per element.

    The query fails if a value does not match ``element_type``.
    """
    json_literal = lit(json.dumps(list(values)))
    return from_json(json_literal, f"array<{element_type}>", {"mode": "FAILFAST"})


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once even if ``func`` reuses it."""
    return transform(array(expr), func)[0]
