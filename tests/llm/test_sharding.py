"""Tests for shard assignment against a single-process cumulative-sum reference."""

from collections import Counter

import pytest

from aidmatch.llm.jobs import balanced_shards
from aidmatch.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.samples import assert_columns_unchanged, corpus, make_df, same_rows


def brute_force(rows, n_shards):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    sizes = [len((text or "").encode()) + 8 for _, text in sorted_rows]
    offset = 0
    row_counts = Counter()
    total_size = sum(sizes)
    for row, size in zip(sorted_rows, sizes):
        shard = (offset + size // 2) * n_shards // total_size
        yield *row, shard, row_counts[shard]
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1


@pytest.mark.parametrize("n_shards", [1, 24])
def test_shard_boundaries_are_independent_of_partitioning(spark, configure, n_shards):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
        }
    )
    rows = corpus(400) + [(7, "a third of all rows are this one " * 20)] * 200
    docs = make_df(spark, rows, "shard", "size", "a.b")
    actual = assign_shards(
        docs, n_shards, document_size(), ["doc_id", "text"]
    ).collect()
    assert_columns_unchanged(actual, "size", "a.b")
    assignments = [(row.doc_id, row.text, row.shard, row.slot) for row in actual]
    assert same_rows(assignments, brute_force(rows, n_shards))


def test_written_shards_are_balanced_and_ordered(spark, small_dir, tmp_path):
    write_shards(balanced_shards(spark, small_dir), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    shard_sizes = written.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 24
        and (shard_sizes - shard_sizes.mean()).abs().max() <= written["size"].max()
    )
    assert written.sort_values(["shard", "slot"]).doc_id.is_monotonic_increasing


def test_empty_input(spark):
    assert assign_shards(make_df(spark, []), 4, document_size(), ["doc_id"]).isEmpty()
