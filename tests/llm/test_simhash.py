"""Tests for SimHash fingerprints and near-duplicate grouping against a pure-Python reference."""

import random

import numpy as np
import pytest
import xxhash

from aidmatch.llm.gray_index import IndexLevel, find_candidate_pairs
from aidmatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.samples import (
    assert_columns_unchanged,
    corpus,
    apply_random_edits,
    make_df,
    lower_ascii,
    prose,
    same_rows,
    split_on_whitespace,
)


def fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_component_ids(codes, max_distance):
    codes = np.array(codes, dtype=np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(codes))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(codes)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def make_random_walks(seed, n_walks, n_steps):
    """Generate random walks over 64-bit codes, flipping up to three bits per step."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, 2**63]
    for _ in range(n_walks):
        code = rng.getrandbits(64)
        for _ in range(n_steps):
            flipped_bits = rng.sample(range(64), rng.choice([0, 1, 2, 2, 3]))
            code ^= sum(1 << bit for bit in flipped_bits)
            codes.append(code)
    return codes


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    original = prose(rng, 900)
    near_duplicates = [
        (100 + i, apply_random_edits(rng, original, i % 6)) for i in range(60)
    ]
    all_rows = [*corpus(), *near_duplicates, (None, original), (200, original.upper())]
    return sorted(all_rows, key=lambda row: (row[0] is None, row[0] or 0))


def test_fingerprints_and_components_match_brute_force(spark, rows):
    actual = find_near_duplicates(
        make_df(spark, rows, "fingerprint", "doc", "leader")
    ).collect()
    assert_columns_unchanged(actual, "doc", "leader")
    codes = [fingerprint(text) for _, text in rows]
    expected = zip(rows, codes, brute_force_component_ids(codes, 2))
    assert same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        [
            (row[0], code, rows[representative][0])
            for row, code, representative in expected
        ],
    )


def test_keeps_one_row_per_component(spark, rows):
    deduplicated = drop_near_duplicates(make_df(spark, rows, "doc")).collect()
    representatives = set(
        brute_force_component_ids([fingerprint(text) for _, text in rows], 2)
    )
    assert len(representatives) < len(rows) - 30
    assert same_rows(deduplicated, [(*rows[i], "doc") for i in representatives])


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_groups_fingerprints_across_block_boundaries(spark, max_distance):
    codes = make_random_walks(max_distance, n_walks=12, n_steps=40)
    signed_fingerprints = [
        (i, code - (code >> 63 << 64)) for i, code in enumerate(codes)
    ]
    df = make_df(spark, signed_fingerprints, schema="doc bigint, fingerprint bigint")
    groups = sorted(group_fingerprints(df, max_distance, block_size=3).collect())
    assert [row.leader for row in groups] == brute_force_component_ids(
        codes, max_distance
    )


def test_index_finds_each_pair_within_hamming_distance_once():
    codes = np.unique(
        np.array(make_random_walks(5, n_walks=40, n_steps=50), dtype=np.uint64)
    )
    actual = [
        pair
        for batch in find_candidate_pairs(IndexLevel.of_codes(codes), 4)
        for pair in zip(*batch)
    ]
    within_distance = np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 4, k=1)
    assert sorted(actual) == list(zip(*np.nonzero(within_distance)))


def test_empty_input(spark):
    assert find_near_duplicates(make_df(spark, [])).isEmpty()
