"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from aidmatch.llm import set_join, storage
from aidmatch.llm.line_dedup import remove_similar_lines
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    apply_random_edits,
    make_df,
    prose,
    same_rows,
    split_on_whitespace,
)


def brute_force(rows, threshold):
    seen, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = set(split_on_whitespace(line))
            if not tokens or not any(
                len(tokens & s) >= threshold * len(tokens | s) for s in seen
            ):
                retained_lines.append(line)
            seen.append(tokens)
        cleaned = None if text is None else "\n".join(retained_lines)
        results[doc_id, text] = (
            doc_id,
            cleaned,
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def make_near_duplicate_lines(seed):
    """Build documents from lines of varied length, with variants above and below the threshold."""
    rng, lines = random.Random(seed), []
    for n_words in [1, 2, 4, 5, 9, 10, 20, 27, 30, 35, 60, 90, 150, 400, 3000]:
        for vocab_size in (30, 3000):
            line = prose(rng, n_words, vocab_size)
            lines += [
                apply_random_edits(rng, line, rng.randrange(2 + n_words // 5))
                for _ in range(14)
            ]
    lines += ["", "  ", "", "tab\tand space\r", "space and  tab"]
    rng.shuffle(lines)
    return [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_removes_near_duplicates_of_earlier_lines(spark, threshold):
    rows = make_near_duplicate_lines(seed=threshold) + EDGE_CASE_ROWS
    docs = make_df(spark, rows, "n_lines", "doc", "place", "a.b")
    cleaned = remove_similar_lines(docs, float(threshold)).collect()
    assert_columns_unchanged(cleaned, "doc", "place", "a.b")
    actual = [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in cleaned]
    assert same_rows(actual, brute_force(rows, Fraction(threshold)))


def test_deduplicates_large_cluster_without_enumerating_all_pairs(spark, monkeypatch):
    rng, pair_counts = random.Random(1), []
    original_verified = set_join.JaccardJoin._verified

    def verified_spy(self, pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(self, pairs, *args)

    monkeypatch.setattr(set_join.JaccardJoin, "_verified", verified_spy)
    line = prose(rng, 40)
    rows = [(i, apply_random_edits(rng, line, rng.randrange(7))) for i in range(1500)]
    cleaned = remove_similar_lines(make_df(spark, rows))
    assert same_rows(cleaned.collect(), brute_force(rows, Fraction(4, 5)))
    assert sum(pair_counts) < 30 * len(rows)


def test_splitting_common_word_posting_lists_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(set_join, "COMMON_COUNT", 8)
    monkeypatch.setattr(set_join, "MAX_SPLIT_SIZE", 70)
    rows = make_near_duplicate_lines(seed=3)
    cleaned = remove_similar_lines(make_df(spark, rows))
    assert same_rows(cleaned.collect(), brute_force(rows, Fraction(4, 5)))


def test_splitting_common_word_posting_lists_reduces_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    join = set_join.JaccardJoin(0.8)
    vocabulary = [f"common{i}" for i in range(600)]
    lines = [(i, " ".join(rng.sample(vocabulary, 8))) for i in range(6000)]
    sets = join.summarise(make_df(spark, lines, schema="set_id bigint, text string"))

    def count_comparisons():
        posting_counts = join._postings(sets).groupBy("token").count()
        return posting_counts.selectExpr("sum(count * (count - 1))").first()[0]

    baseline = count_comparisons()
    monkeypatch.setattr(set_join, "COMMON_COUNT", 16)
    assert count_comparisons() < baseline / 30


def test_empty_input_and_invalid_threshold(spark):
    assert remove_similar_lines(make_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(make_df(spark, []), 0)


def test_lines_of_incompatible_sizes_are_not_compared(spark):
    rng = random.Random(4)
    join = set_join.JaccardJoin(0.8)
    vocabulary = [f"common{i}" for i in range(600)]
    lines = [(i, " ".join(rng.sample(vocabulary, 10 << i % 4))) for i in range(400)]
    postings = join._postings(
        join.summarise(make_df(spark, lines, schema="set_id int, text string"))
    )
    sizes_per_token = (
        postings.select("token", "size").distinct().groupBy("token").count()
    )
    assert sizes_per_token.filter("count > 1").isEmpty()


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_matches_lines_at_maximum_size_difference(spark, threshold):
    rows = []
    for size in range(1, 140):
        words = [f"word{size}x{i}" for i in range(int(size / Fraction(threshold)))]
        pair = [" ".join(words[:size]), " ".join(words)]
        rows.append((size, "\n".join(pair if size % 2 else pair[::-1])))
    cleaned = remove_similar_lines(make_df(spark, rows), float(threshold)).collect()
    assert same_rows(
        cleaned, [(size, text.split("\n")[0], 2, 1) for size, text in rows]
    )


def test_preserves_line_order_in_long_documents(spark):
    lines = [" " if i % 9 == 5 else f"line{i % 190}" for i in range(300)]
    rows = [(1, "\n".join(lines)), (None, "\n".join([*lines, "last"]))]
    cleaned = remove_similar_lines(make_df(spark, rows))
    assert same_rows(cleaned.collect(), brute_force(rows, Fraction(4, 5)))


def test_skewed_cluster_sizes_do_not_materialize_all_pairs(spark, monkeypatch):
    row_counts, original_store = [], storage.store

    def store_spy(*args, **kwargs):
        stored_df = original_store(*args, **kwargs)
        row_counts.append(stored_df.count())
        return stored_df

    def make_variant(cluster_id, variant_id):
        return " ".join(
            [*(f"word{cluster_id}x{i}" for i in range(30)), f"version{variant_id}"]
        )

    monkeypatch.setattr(storage, "store", store_spy)
    cluster_sizes = [300, *[2] * 1500]
    rows = [
        (i, "\n".join(make_variant(i, k) for k in range(n)))
        for i, n in enumerate(cluster_sizes)
    ]
    cleaned = remove_similar_lines(make_df(spark, rows)).collect()
    assert same_rows(
        cleaned,
        [(i, make_variant(i, 0), n, n - 1) for i, n in enumerate(cluster_sizes)],
    )
    assert max(row_counts) <= sum(cluster_sizes)


@pytest.mark.parametrize("threshold", ["0.8", "0.9999"])
def test_handles_word_counts_exceeding_key_capacity(spark, threshold):
    spans = [(0, 65_532), (0, 65_537), (9000, 75_000), (0, 200_000), (19, 200_000)]
    lines = [" ".join(f"word{i}" for i in range(*span)) for span in spans]
    rows = list(enumerate(lines))
    cleaned = remove_similar_lines(make_df(spark, rows), float(threshold))
    assert same_rows(cleaned.collect(), brute_force(rows, Fraction(threshold)))
