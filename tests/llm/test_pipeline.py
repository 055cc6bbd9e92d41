"""Tests for the corpus pipeline, using synthetic documents that each target one stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, make_df, prose

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = "which of these four rivers is the longest one in the whole province"


def documents(spark, rows, *extra_columns):
    rows_with_metadata = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in rows
    ]
    return make_df(spark, rows_with_metadata, *extra_columns, schema=DOCUMENT_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_df(spark, [(1, QUESTION)], schema="item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    rng = random.Random(6)
    clean = {i: f"{prose(rng, 70)}\n{prose(rng, 60 + i)}" for i in range(80)}
    unique_line = prose(rng, 50)
    dirty = {
        100: prose(rng, 80).replace(" ", "### "),
        101: f"{unique_line}\n{clean[1].splitlines()[0]} more",
        102: clean[2],
        103: clean[3].replace("\n", " "),
        104: f"{prose(rng, 50)} {QUESTION}",
    }
    documents(spark, list((clean | dirty).items())).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, folder, f"{folder}/out")
    decontaminated = spark.read.parquet(f"{folder}/out/decontamination").collect()
    expected = clean | {101: unique_line, 104: dirty[104].removesuffix(QUESTION)}
    assert {row.doc_id: row.text for row in decontaminated} == expected
    assert all(row.n_chars == len(row.text) for row in decontaminated)
    assert {row.doc_id for row in packed_df.collect()} == expected.keys()


def test_line_dedup_avoids_repeatedly_splitting_long_documents(spark, folder):
    docs = documents(spark, [(1, "a line\n" * 2 + "\n" * 300_000)])
    [row] = corpus_pipeline.dedup_lines(spark, docs, folder).collect()
    assert row.text == "a line\n" + "\n" * 300_000


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    expected_count = {"quality_rules": 3, "near_dedup": 8}.get(
        name, len(EDGE_CASE_ROWS)
    )
    result = stage(
        spark, documents(spark, EDGE_CASE_ROWS, "doc", "kept", "n_removed"), folder
    )
    assert len(result.collect()) == expected_count
    assert name == "packing" or result.dtypes == documents(spark, []).dtypes
    assert stage(spark, documents(spark, []), folder).isEmpty()
