"""Per-document statistics on text composition and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from aidmatch.llm.corpus import annotate
from aidmatch.llm.word_columns import ASCII_WHITESPACE
from aidmatch.llm.words import (
    Words,
    lengths_to_bounds,
    count_per_segment,
    in_character_class,
    to_utf8_buffer,
)

WINDOW_WORDS = 5
MAX_SHORT_WORD_LENGTH = 3

_CHARACTER_CLASSES = {
    "n_symbols": r"#*$%&|<>",
    "n_punctuation": r"\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E",
    "n_capitals": "A-Z",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_doubled_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _has_adjacent_duplicate(sorted_rows: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in a sorted matrix that equal an adjacent row."""
    equals_previous = np.concatenate(
        [[False], (sorted_rows[1:] == sorted_rows[:-1]).all(axis=1), [False]]
    )
    return (equals_previous[1:] | equals_previous[:-1])[: len(sorted_rows)]


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    Hashes only select candidates, which are then compared exactly.
    """
    covered = np.zeros(len(words.ids), dtype=bool)
    n_windows = len(words.ids) - WINDOW_WORDS + 1
    if n_windows < 2:
        return covered
    windows = sliding_window_view(words.ids, WINDOW_WORDS)
    text_indices = words.owners[:n_windows]
    hashes = text_indices.astype(np.uint64) * _HASH_MULTIPLIER
    for word_ids in windows.T:
        hashes += word_ids.view(np.uint32)
        hashes *= _HASH_MULTIPLIER
    index_bits = n_windows.bit_length()
    packed_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(n_windows, dtype=np.uint64)
    )
    packed_keys = packed_keys.compress(
        _has_adjacent_duplicate((packed_keys >> index_bits)[:, None])
    )
    candidates = (packed_keys & (1 << index_bits) - 1).astype(np.int64)
    candidates = candidates[
        text_indices[candidates] == words.owners[candidates + WINDOW_WORDS - 1]
    ]
    exact_keys = np.column_stack([text_indices[candidates], windows[candidates]])
    order = np.lexsort(exact_keys.T)
    repeated_starts = candidates[order][_has_adjacent_duplicate(exact_keys[order])]
    covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return covered


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(line_lists)
    text_indices = pc.list_parent_indices(line_lists)
    is_non_blank = pc.match_substring_regex(lines, f"[^{ASCII_WHITESPACE}]")
    text_indices = np.asarray(text_indices.filter(is_non_blank), dtype=np.int64)
    line_ids = np.asarray(lines.filter(is_non_blank).dictionary_encode().indices)
    distinct_line_text_indices = np.unique(text_indices << 32 | line_ids) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, text_bounds = to_utf8_buffer(texts)
    words = Words.of_bytes(data, text_bounds)
    lengths = np.asarray(pc.utf8_length(words.vocabulary))[words.ids]
    equals_next_word = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(lengths_to_bounds(lengths)[words.bounds]),
        "n_short_words": count_per_segment(
            lengths <= MAX_SHORT_WORD_LENGTH, words.bounds
        ),
        "n_doubled_words": count_per_segment(equals_next_word, words.bounds),
        **{
            name: count_per_segment(in_character_class(data, characters), text_bounds)
            for name, characters in _CHARACTER_CLASSES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_per_segment(_in_repeated_window(words), words.bounds),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text``. All are zero for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are
    split on line feeds, ignoring blank ones; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_doubled_words`` counts words equal to the next word, and ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once.
    """
    return annotate(
        docs,
        "text",
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )
