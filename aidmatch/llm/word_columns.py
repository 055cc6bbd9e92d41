"""Column expressions for the operators' two word definitions: non-whitespace and alphanumeric."""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    contains,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

from aidmatch.functions.columns import as_column

# Word separators: either ASCII whitespace or any non-alphanumeric ASCII character.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str, separators: str = ASCII_WHITESPACE) -> Column:
    """Split text into words on ``separators``. Null text yields an empty array."""
    non_null_text = coalesce(as_column(text), lit(""))
    return regexp_extract_all(non_null_text, lit(f"[^{separators}]+"), 0)


def _split_on_whitespace(text: Column | str) -> Column:
    """Split text on each whitespace character. The result may contain empty strings."""
    text = as_column(text)
    # Splitting on a single character avoids the regex engine and takes a third of the time.
    # Searching binary is several times faster than searching strings.
    whitespace_checks = (
        contains(text.cast("binary"), lit(bytes([code]))) for code in b"\t\n\v\f\r"
    )
    only_spaces = ~reduce(or_, whitespace_checks)
    normalized = when(only_spaces, text).otherwise(
        regexp_replace(text, f"[{ASCII_WHITESPACE}]", " ")
    )
    return split(normalized, " ")


def distinct_words(text: Column | str) -> Column:
    """Return an array of the distinct whitespace-separated words, or null for null text."""
    return array_except(_split_on_whitespace(text), lit([""]))


def shared_words(text: Column | str, other: Column | str) -> Column:
    """Return the intersection of two texts' ``distinct_words``."""
    return array_remove(
        array_intersect(_split_on_whitespace(text), _split_on_whitespace(other)), ""
    )


def has_word(text: Column | str, separators: str = ASCII_WHITESPACE) -> Column:
    """Return whether the text contains any character other than ``separators``."""
    return as_column(text).rlike(f"[^{separators}]")
