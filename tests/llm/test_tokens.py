"""Tests for tokenization, flat token files and packing, compared with whole-text tokenization."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from aidmatch.llm.jobs import build_training_tokenizer
from aidmatch.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from aidmatch.llm.token_files import count_tokens, list_token_files, write_token_files
from aidmatch.llm.tokenizing import Tokenizer, resolve_vocabulary_path
from tests.llm.samples import SCHEMA, corpus, make_df, same_rows

TOKENIZER = build_training_tokenizer()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(TOKENIZER.path)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0.,'<|>aZs7Σİ̸́漢",
    "'re",
    "<|endoftext|>",
    "...",
]


def ids_of(text, tokenizer=REFERENCE_TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, offsets = TOKENIZER.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_vocabulary_encodes_whole_texts():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces,\nand a line."
    ids, _ = Tokenizer(path, end_id=0).encode(pa.array([text]))
    assert ids.tolist() == ids_of(text, tokenizers.Tokenizer.from_file(path))


@pytest.mark.parametrize("block_ids", [1, 4, 1000])
def test_count_tokens_handles_documents_spanning_blocks(spark, tmp_path, block_ids):
    contents = {
        "a b+c": [1, 2, 9, 9, *[3] * 11, 9, 4, 4],
        "whole": [9],
        "open": [5] * 9,
        "no": [],
    }
    for name, ids in contents.items():
        np.array(ids, "<u4").tofile(tmp_path / name)
    counts = count_tokens(
        list_token_files(spark, str(tmp_path)), 9, 4, block_ids
    ).collect()
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in counts) == [
        ("a b+c", 0, 0, 2, True),
        ("a b+c", 1, 3, 0, True),
        ("a b+c", 2, 4, 11, True),
        ("a b+c", 3, 16, 2, False),
        ("open", 0, 0, 9, False),
        ("whole", 0, 0, 0, True),
    ]


def test_count_tokens_rejects_file_with_truncated_id(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"abc")
    with pytest.raises(Exception, match="2-byte ids"):
        count_tokens(list_token_files(spark, str(tmp_path)), 0)


@pytest.mark.parametrize("rows", [[*corpus(), (1, "not the <|endoftext|> yet")], []])
def test_token_counts_round_trip_through_files(spark, tmp_path, rows):
    tokenizer = Tokenizer(TOKENIZER.path, end_id=49407, specials_as_text=True)
    files_df = write_token_files(
        make_df(spark, rows, "path"), tokenizer, str(tmp_path / "tokens")
    )
    doc_ids = {row.path: row.doc_ids for row in files_df.collect()}
    counts = count_tokens(
        files_df.union(files_df), tokenizer.end_id, block_ids=5000
    ).collect()
    reference = tokenizers.Tokenizer.from_file(TOKENIZER.path)
    reference.encode_special_tokens = True
    assert same_rows(
        [(doc_ids[row.path][row.ordinal], row.n_tokens) for row in counts],
        [(doc_id, len(ids_of(text, reference)) - 1) for doc_id, text in rows],
    )


def test_partial_file_from_crashed_worker_is_not_counted(spark, configure, tmp_path):
    crash_marker = tmp_path / "died"
    output_dir = tmp_path / "tokens"

    class CrashingTokenizer(Tokenizer):
        def encode(self, texts):
            if (
                output_dir.exists()
                and any(output_dir.glob("*.tokens"))
                and not crash_marker.exists()
            ):
                crash_marker.touch()
                os._exit(1)
            return super().encode(texts)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    docs_df = spark.range(6, numPartitions=1).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    files_df = write_token_files(
        docs_df, CrashingTokenizer(TOKENIZER.path, end_id=0), str(output_dir)
    )
    assert len(list(output_dir.glob("*.tokens"))) == 2
    assert [row.n_tokens for row in count_tokens(files_df, 0).collect()] == [2] * 6


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


def pack_without_padding(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert all(len(ids) <= capacity for ids in sequences.values())
    return sequences


def test_packing_includes_every_token_exactly_once(spark):
    rows, capacity = corpus(300), 512
    packed_df = pack_documents(
        make_df(spark, rows, "length", "bin"), TOKENIZER, capacity
    )
    chunks, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = ids_of(text)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            token_ids = ids[start : start + capacity]
            checksum = zlib.crc32(np.array(token_ids, "<u4"))
            expected.append(
                (doc_id, chunk_index, start, len(token_ids), checksum, token_ids)
            )
    assert same_rows([chunk[:6] for chunk in chunks], expected)
    sequences = pack_without_padding(chunks, capacity)
    assert len(sequences) * capacity < 1.02 * sum(chunk.length for chunk in chunks)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_underfilled_bins_merge_hierarchically(spark):
    rdd = spark.sparkContext.parallelize(
        [(doc_id, "a b c") for doc_id in range(16)], 16
    )
    chunks = pack_documents(
        spark.createDataFrame(rdd, SCHEMA), TOKENIZER, 32, fan_in=2
    ).collect()
    assert list(map(len, pack_without_padding(chunks, 32).values())) == [32, 32]


def test_packing_handles_empty_input(spark):
    assert pack_documents(make_df(spark, []), TOKENIZER).isEmpty()
