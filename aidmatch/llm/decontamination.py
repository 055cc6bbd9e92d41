"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard, and searches it for all
benchmark n-grams. Documents are never shuffled. Benchmark items are broadcast in size-limited
blocks, with one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat,
    expr,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    zip_with,
)

from aidmatch.functions.columns import alias_columns, evaluate_once
from aidmatch.llm.corpus import SLICE_BYTES, annotate, flatten_struct, temp_column_name
from aidmatch.llm.fm_index import NO_SYMBOL, FMIndex
from aidmatch.llm.words import Words, concat_ranges
from aidmatch.runtime import materialize

_SPAN_FIELDS = ["start_word", "end_word", "start_byte", "end_byte"]
_SPANS = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_END_OF_TEXT, _FIRST_WORD, _ABSENT = 1, 2, -2


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs in sorted order. Values must be below 2**31."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _group_into_lists(
    group_ids: np.ndarray, values: pa.Array, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class _NgramIndex:
    """Maps the distinct n-grams in a block of benchmark items to the items that contain them."""

    vocabulary: pa.Array
    windows: np.ndarray
    source_bounds: np.ndarray
    sources: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: list[Row], ngram_size: int) -> _NgramIndex:
        words = Words.folded(pa.array([item.text for item in items], pa.large_string()))
        counts = np.maximum(words.counts - ngram_size + 1, np.sign(words.counts))
        item_idx = np.repeat(np.arange(len(items)), counts)
        starts = concat_ranges(words.bounds[:-1], counts)
        ends = words.bounds[item_idx + 1]
        columns = [
            np.where(
                starts + shift < ends,
                words.ids.take(starts + shift, mode="clip"),
                NO_SYMBOL,
            )
            for shift in range(ngram_size)
        ]
        ngrams, ngram_idx = np.unique(
            np.stack(columns, axis=1), axis=0, return_inverse=True
        )
        ngram_idx, item_idx = _deduplicate_pairs(ngram_idx, item_idx)
        bounds = np.searchsorted(ngram_idx, np.arange(len(ngrams) + 1))
        item_ids = pa.array([item.item_id for item in items], pa.string())
        return cls(words.vocabulary, ngrams, bounds, item_idx, item_ids)

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram index, document index and start word of each match, by position."""
        symbols = pc.add(pc.index_in(self.vocabulary, words.vocabulary), _FIRST_WORD)
        patterns = np.append(symbols.fill_null(_ABSENT), NO_SYMBOL).astype(np.int32)[
            self.windows
        ]
        candidates = np.flatnonzero((patterns != _ABSENT).all(axis=1))
        index = FMIndex(
            np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
        )
        pattern_idx, pos = index.occurrences(patterns[candidates])
        order = np.argsort(pos)
        doc_idx = (
            np.searchsorted(words.bounds + np.arange(len(words.bounds)), pos, "right")
            - 1
        )
        return candidates[pattern_idx][order], doc_idx[order], (pos - doc_idx)[order]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return the word count, merged spans and matched item ids for each text in a shard."""
        words = Words.folded(texts)
        ngram_idx, doc_idx, starts = self._occurrences(words)
        lengths = np.count_nonzero(self.windows[ngram_idx] != NO_SYMBOL, axis=1)
        max_ends = np.maximum.accumulate(starts + lengths)
        is_start = np.ones(len(starts), dtype=bool)
        is_start[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        span_doc = doc_idx[is_start]
        start = starts[is_start]
        end = max_ends[np.roll(is_start, -1)]
        word_base = words.bounds[span_doc]
        byte_base = words.text_starts[span_doc]
        fields = [
            start - word_base,
            end - word_base,
            words.starts[start] - byte_base,
            words.ends[end - 1] - byte_base,
        ]
        spans = _group_into_lists(
            span_doc, pa.StructArray.from_arrays(fields, _SPAN_FIELDS), len(texts)
        )

        doc_idx, ngram_idx = _deduplicate_pairs(doc_idx, ngram_idx)
        counts = self.source_bounds[ngram_idx + 1] - self.source_bounds[ngram_idx]
        item_idx = self.sources[concat_ranges(self.source_bounds[ngram_idx], counts)]
        doc_idx, item_idx = _deduplicate_pairs(np.repeat(doc_idx, counts), item_idx)
        return (
            words.counts,
            spans,
            _group_into_lists(doc_idx, self.item_ids.take(item_idx), len(texts)),
        )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield benchmark items in blocks of at most ``block_bytes`` of text.

    An oversized item gets its own block. At least one block is yielded, even if it is empty.
    """
    items_df = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    block, size = [], 0
    for item in items_df.withColumn("size", octet_length("text") + 1).toLocalIterator():
        if block and size + item.size > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.size
    yield block


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last
        for field in ("end_word", "end_byte"):
            merged = merged.withField(field, greatest(last[field], span[field]))
        return when(
            span.start_word <= last.end_word,
            array_append(F.slice(acc, 1, F.size(acc) - 1), merged),
        ).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS), merge_or_append)


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    ngram_size: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add each document's contamination results as the struct column ``output_col``."""
    n_words_col, spans_col, items_col, new_spans_col, new_items_col = (
        temp_column_name() for _ in range(5)
    )

    def match_block(df: DataFrame, block: list[Row]) -> DataFrame:
        index_bc = docs.sparkSession.sparkContext.broadcast(
            _NgramIndex.of(block, ngram_size)
        )
        return annotate(
            df,
            "text",
            lambda texts: dict(
                zip(
                    (n_words_col, new_spans_col, new_items_col),
                    index_bc.value.find(texts),
                )
            ),
            f"{n_words_col} bigint, {new_spans_col} {_SPANS}, {new_items_col} array<string>",
            shard_bytes,
        )

    blocks = _blocks(benchmark, block_bytes)
    annotated_df = match_block(docs, next(blocks)).withColumnsRenamed(
        {new_spans_col: spans_col, new_items_col: items_col}
    )
    for block in blocks:
        merged_cols = {
            spans_col: _merge_spans(concat(spans_col, new_spans_col)),
            items_col: concat(items_col, new_items_col),
        }
        annotated_df = (
            match_block(materialize(annotated_df), block)
            .withColumns(merged_cols)
            .drop(new_spans_col, new_items_col)
        )
    fields = alias_columns(
        n_words=col(n_words_col),
        n_hit=expr(
            f"aggregate({spans_col}, 0L, (n, span) -> n + span.end_word - span.start_word)"
        ),
        spans=col(spans_col),
        item_ids=sort_array(array_distinct(array_compact(items_col))),
    )
    return annotated_df.withColumn(output_col, struct(*fields)).drop(
        n_words_col, spans_col, items_col
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` columns describing benchmark overlap.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized by ``Words.folded``.
    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter.
    ``n_hit`` counts the words covered by an n-gram match. ``spans`` holds the runs of matched words
    as half-open word and UTF-8 byte ranges. ``item_ids`` is a sorted array of distinct strings.

    Null texts and texts without words have a word count of zero and no n-grams. An item with a null
    id still matches but is omitted from ``item_ids``; duplicate items count once. Each result
    depends only on the row's full text, so duplicate rows get identical results. An empty benchmark
    produces no matches, and empty ``docs`` produces an empty DataFrame.
    """
    temp_col = temp_column_name()
    annotated_df = _with_contamination(
        docs, benchmark, temp_col, ngram_size, shard_bytes, block_bytes
    )
    return flatten_struct(annotated_df, temp_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove the ``find_contamination`` spans from ``text`` and drop fully contaminated rows.

    Rows without a match, including those with null text or no words, are returned unchanged.
    """
    temp_col = temp_column_name()
    matches = col(temp_col)
    starts = array_prepend(matches.spans.end_byte, lit(0).cast("bigint"))
    ends = array_append(matches.spans.start_byte, octet_length("text").cast("bigint"))

    def remove_spans(raw: Column) -> Column:
        parts = zip_with(
            starts, ends, lambda start, end: substr(raw, start + 1, end - start)
        )
        return array_join(parts.cast("array<string>"), "")

    cleaned_text = when(
        matches.n_hit > 0, evaluate_once(col("text").cast("binary"), remove_spans)
    )
    return (
        _with_contamination(
            docs, benchmark, temp_col, ngram_size, shard_bytes, block_bytes
        )
        .filter((matches.n_hit == 0) | (matches.n_hit < matches.n_words))
        .withColumn("text", cleaned_text.otherwise(col("text")))
        .drop(temp_col)
    )
