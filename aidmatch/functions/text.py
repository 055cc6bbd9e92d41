"""Column expressions for text normalization, tokenization, number extraction and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    replace,
    sha2,
    transform,
    trim,
    unhex,
)

# The first alternative is an ASCII fast path: a subset of the second, but twice as fast.
TOKEN_PATTERN = r"(?:[a-z]++|[\p{L}\p{M}\p{N}])++"

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def folded(label: Column | str) -> Column:
    """Lowercase and trim a label, replacing null with an empty string."""
    return or_empty(lower(trim(label)))


def normalize_label(label: Column | str) -> Column:
    """Lowercase and trim a label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of Unicode letters, marks and numbers."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def extract_large_numbers(text: Column | str) -> Column:
    """Extract distinct numbers of four or more digits as strings, with grouping commas removed."""
    numbers = regexp_extract_all(or_empty(text), lit(r"[0-9](?:,?[0-9]){3,}+"), 0)
    return array_distinct(transform(numbers, lambda number: replace(number, lit(","))))


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash, to compare or join long texts without shuffling them."""
    return unhex(sha2(text, 256))
