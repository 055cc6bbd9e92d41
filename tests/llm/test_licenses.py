"""Tests for license scanning against a brute-force name search and on modified notices."""

import random

import pytest

from aidmatch.llm.jobs import license_labels
from aidmatch.llm.license_templates import NOTICES, LicenseTemplate
from aidmatch.llm.licenses import scan_licenses
from tests.llm.samples import (
    assert_columns_unchanged,
    corpus,
    make_df,
    split_normalized_words,
    prose,
    same_rows,
)

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def find_license_mentions(text):
    words = split_normalized_words(text)
    mentions = [
        (pos, label)
        for name, label in LICENSE_LABELS.items()
        for pos in range(len(words))
        if words[pos : pos + len(name.split())] == name.split()
    ]
    starts = [pos for pos, _ in mentions]
    labels = sorted({label for _, label in mentions})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(mentions), first, last, ",".join(labels)


def test_finds_all_mentions_of_common_licenses(spark, tmp_path):
    texts = [
        "MIT License",
        "mit license mit\nLICENSE; the Apache-License and a General, Public: license",
        "submit license, mit licenses, general license, general public, mit x license",
        "GNU Lesser General Public License. All rights reserved.",
    ]
    rows = [*corpus(), *enumerate(texts, 100), (101, texts[1]), (None, texts[0])]
    make_df(spark, rows, "labels", "n_words").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = license_labels(spark, str(tmp_path)).collect()
    assert same_rows(
        [row[:6] for row in actual],
        [(i, *find_license_mentions(text)) for i, text in rows],
    )
    summaries = {row.doc_id: (row.labels, row.score) for row in actual}
    assert (summaries[102], summaries[103]) == (("", 0), ("gpl,lgpl,reserved", 1))


def test_merges_nearby_alignment_diagonals_into_one_span(spark):
    rng = random.Random(5)
    notice = split_normalized_words(NOTICES[0].text)
    edited_notice = notice[:15] + ["and", "so", "on"] + notice[15:40] + notice[42:]
    texts = [
        f"{prose(rng, 30)} {' '.join(edited_notice)} {prose(rng, 30)}",
        " ".join(notice * 2),
        " ".join(notice[:40]),
        " ".join(notice[36:] + notice[:36]),
    ]
    docs = make_df(spark, list(enumerate(texts)), "licenses", "hash")
    actual = sorted(scan_licenses(docs).collect())
    assert_columns_unchanged(actual, "hash")
    n = len(notice)
    assert [
        [(s.start_word, s.end_word, s.score) for s in row.licenses] for row in actual
    ] == [
        [(30, 30 + len(edited_notice), pytest.approx((n - 2) / (n + 1)))],
        [(0, n, 1), (n, 2 * n, 1)],
        [],
        [],
    ]


def test_custom_templates_and_empty_input(spark):
    templates = [LicenseTemplate("word", "own", "Copyleft", 1.0)]
    [row] = scan_licenses(make_df(spark, [(1, "pure copyleft")]), templates).collect()
    assert row.licenses == [(1, 2, "word", "own", 1.0)]
    assert scan_licenses(make_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_df(spark, []), [LicenseTemplate("wordless", "none", "?")])
