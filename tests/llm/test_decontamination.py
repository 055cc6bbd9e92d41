"""Tests for the FM-index and decontamination against a brute-force n-gram scan."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidmatch.llm.decontamination import find_contamination, remove_contamination
from aidmatch.llm.fm_index import NO_SYMBOL, FMIndex, build_suffix_array
from tests.llm.samples import (
    assert_columns_unchanged,
    corpus,
    make_df,
    split_normalized_words,
    prose,
    same_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=200), st.integers(1, 9))
def test_fm_index_locates_all_occurrences(text, sample_rate):
    terminated = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda pos: terminated[pos:]
    )
    assert build_suffix_array(np.array(terminated)).tolist() == expected_suffix_array
    patterns = [text[:1], text[-3:], text[::-2][:3]]
    padded = np.array(
        [pattern + [NO_SYMBOL] * (3 - len(pattern)) for pattern in patterns]
    )
    assert sorted(zip(*FMIndex(np.array(text), sample_rate).occurrences(padded))) == [
        (pattern_id, pos)
        for pattern_id, pattern in enumerate(patterns)
        for pos in range(len(text))
        if text[pos : pos + len(pattern)] == pattern
    ]


def brute_force(text, items):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[pos : pos + n]) for pos in range(len(item_words) - n + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + n]) in ngrams:
                hit_positions.update(range(pos, pos + n))
                matched_ids.add(item_id)
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    return (
        len(words),
        len(hit_positions),
        list(zip(starts, ends)),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "block_bytes": 400}])
def test_hits_spans_and_item_ids_match_brute_force(spark, sizes):
    rng = random.Random(4)
    a, b, c = (prose(rng, 25).split() for _ in range(3))
    items = [
        (2, a),
        (10, a[8:] + b),
        (10, a[8:] + b),
        (None, c),
        (5, ["One"]),
        (6, ["漢字 é"]),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in items] + [
        (7, None),
        (8, "?!"),
    ]
    leaks = [a, a[:9], a[3:13], a + b, a + ["é"] + a + a, c[:5], c[5:12], ["x"] + c + b]
    rows = corpus() + [
        (100 + i, ",\n".join(words).upper()) for i, words in enumerate(leaks)
    ]
    docs = make_df(spark, rows, "n_hit", "item_id")
    benchmark = make_df(spark, items, schema=ITEM_SCHEMA)
    actual = find_contamination(docs, benchmark, **sizes).collect()
    assert_columns_unchanged(actual, "item_id")
    assert same_rows([row[:2] for row in actual], rows)
    for row in actual:
        spans = [span[:2] for span in row.spans]
        assert (row.n_words, row.n_hit, spans, row.item_ids) == brute_force(
            row.text, items
        )
        for start, end, *byte_offsets in row.spans:
            passage = row.text.encode()[slice(*byte_offsets)].decode()
            assert (
                split_normalized_words(passage)
                == split_normalized_words(row.text)[start:end]
            )


def test_removes_only_contaminated_spans(spark):
    rows = [(1, "Ça va: Red fox, jumps! ñ red fox jumps"), (2, "red fox jumps.")]
    rows += [(3, None), (4, "é")]
    benchmark = make_df(spark, [(1, "red fox jumps")], schema=ITEM_SCHEMA)
    cleaned = remove_contamination(make_df(spark, rows, "spans"), benchmark).collect()
    assert sorted(cleaned) == [
        (1, "Ça va: ! ñ ", "spans"),
        (3, None, "spans"),
        (4, "é", "spans"),
    ]


def test_empty_corpus_or_benchmark(spark):
    empty_benchmark = make_df(spark, [], schema=ITEM_SCHEMA)
    benchmark = make_df(spark, [(1, "x")], schema=ITEM_SCHEMA)
    assert find_contamination(make_df(spark, []), benchmark).isEmpty()
    actual = find_contamination(make_df(spark, corpus()), empty_benchmark).collect()
    assert {row.n_hit for row in actual} == {0}
