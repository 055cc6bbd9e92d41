"""Tests for shared storage and task fault tolerance."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from aidmatch import files
from aidmatch.operators.arrow import reduce_batches
from aidmatch.operators.curation import curate
from aidmatch.operators.joins import lookup
from aidmatch.runtime import materialize, new_shared_path, get_shared_folder


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_shared_path(spark, "job").startswith(shared_dir)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - before
    )
    assert df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "markers" / "1")
    files.publish_json(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.publish_json(spark, path, "second")
    assert files.read_json(spark, path) == "first"
    assert files.list_names(spark, str(tmp_path / "markers")) == ["1"]


@pytest.mark.parametrize("n_partitions", [3, 40])
def test_reduce_batches_merges_results_across_partitions(spark, n_partitions):
    df = spark.range(30, numPartitions=n_partitions)
    assert reduce_batches(df, lambda batch: (len(batch),)) == (30,)


def test_lookup_matches_join_keys_of_different_types(spark):
    int_key_df = spark.range(2).selectExpr("int(id) AS id")
    assert lookup(int_key_df, spark.range(5), "id").count() == 2
