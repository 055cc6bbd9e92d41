"""Tests for text statistics against a pure-Python reference, and for filtering known outliers."""

import random
from collections import Counter

import numpy as np
import pytest

from aidmatch.llm import quality
from aidmatch.llm.corpus import read_table
from aidmatch.llm.jobs import quality_verdicts
from aidmatch.llm.quality import QualityRules
from aidmatch.llm.robust_covariance import RobustCovariance
from aidmatch.llm.storage import store
from tests.llm.samples import (
    assert_columns_unchanged,
    corpus,
    make_df,
    prose,
    same_rows,
    split_on_whitespace,
)

GROUPED_SCHEMA = "doc_id bigint, text string, lang string, source string"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + k
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_and_fixed_thresholds_match_reference(spark):
    boundary_text = "a b c d e " * 2 + " ".join(f"<w{i}>" for i in range(40))
    texts = [
        "x " * 6,
        "x " * 5,
        "l\n\nl\n \nl\r\n \nl",
        boundary_text,
        boundary_text[:-6],
        "x x x",
    ]
    rows = [(*row, None, "web") for row in [*enumerate(texts, 500), *corpus()]]
    docs = make_df(spark, rows, "kept", "vector", "group", schema=GROUPED_SCHEMA)
    actual = QualityRules().judge(docs).collect()
    assert_columns_unchanged(actual, "vector", "group")
    assert same_rows(
        [(row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in actual],
        [(doc_id, *counts(text)) for doc_id, text, *_ in rows],
    )
    assert {row.kept for row in actual if row.base_failed} == {False}


def test_robust_covariance_ignores_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    clean = rng.multivariate_normal([1, 2], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([4, -1], 0.3, (900, 2))])
    rows = [("clean", x) for x in clean.tolist()] + [
        ("tainted", x) for x in contaminated.tolist()
    ]
    df = make_df(spark, rows, schema="population string, vector array<double>")
    fitted = (
        RobustCovariance(2, min_spread=0.01, chunk_rows=500).fit(df, store).collect()
    )
    estimated_cov = {
        row.population: np.linalg.inv(np.reshape(row.precision, (2, 2)))
        for row in fitted
    }
    assert np.allclose([row.centre for row in fitted], [1, 2], atol=0.1)
    assert np.allclose(estimated_cov["clean"], covariance, atol=0.1)
    assert np.allclose(
        estimated_cov["tainted"] / estimated_cov["tainted"][0, 0], covariance, atol=0.1
    )


def test_detects_outliers_within_each_group(spark):
    rng = random.Random(3)

    def make_tabular_text():
        return prose(rng, 80).upper().replace(" ", "| ")

    inliers = [(prose(rng, 80 + i), "en", "essays") for i in range(120)]
    inliers += [(make_tabular_text(), "en", "tables") for _ in range(60)]
    inliers += [(prose(rng, 80), "en", "rare source"), (prose(rng, 80), None, None)]
    outliers = [(make_tabular_text(), "en", "essays")] * 200 + [
        (prose(rng, 80), "en", "tables")
    ]
    rows = [(i, *row) for i, row in enumerate(inliers + outliers)]
    filtered = (
        QualityRules().filter(make_df(spark, rows, schema=GROUPED_SCHEMA)).collect()
    )
    assert same_rows(filtered, rows[: len(inliers)])


def test_predictions_match_held_out_labels(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    predictions = quality_verdicts(spark, large_dir).join(labels, "doc_id").toPandas()
    assert predictions.query("quality == 1 and not base_failed").kept.mean() > 0.999
    assert predictions.query("quality == 0").kept.mean() < 0.01


@pytest.mark.parametrize("rows", [[], [(1, prose(random.Random(0), 20), "", "")]])
def test_keeps_rows_when_corpus_is_too_small_to_fit(spark, rows):
    assert same_rows(
        QualityRules().filter(make_df(spark, rows, schema=GROUPED_SCHEMA)).collect(),
        rows,
    )


def test_most_valid_documents_bypass_join(spark, monkeypatch):
    rng = random.Random(5)
    joined_counts = []
    original_lookup = quality.lookup

    def lookup_spy(df, *args):
        if "text" in df.columns:
            joined_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(quality, "lookup", lookup_spy)
    valid_rows = [
        (doc_id, prose(rng, 30), "en", None) for doc_id in [None, *range(300)]
    ] * 2
    short_rows = [
        (doc_id, "too short", "en", None) for doc_id in [None, 7, 7, *range(300, 310)]
    ]
    filtered = QualityRules(min_peers=1000).filter(
        make_df(spark, valid_rows + short_rows, schema=GROUPED_SCHEMA)
    )
    assert same_rows(filtered.collect(), valid_rows)
    assert len(short_rows) <= sum(joined_counts) < len(valid_rows) / 5
