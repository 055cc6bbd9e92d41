"""Tests for building, resuming and updating a persisted index."""

import pytest
from aidmatch.operators.curation import curate
from aidmatch.plans import indexing
from aidmatch.plans.indexing_sql import INDEX_ELEMENTS_SQL
from aidmatch.sources.dataset import Dataset
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def catalog(spark, odd_dir):
    return curate(Dataset(spark, odd_dir).table("schemes"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "index")


@pytest.mark.parametrize(
    ("tables", "runs"), [("odd_dir", {1, 2}), ("empty_dir", set())]
)
def test_resumed_build_matches_uninterrupted_build(request, spark, tables, runs):
    data_dir = request.getfixturevalue(tables)
    resumed = indexing.resume_index_build(spark, data_dir).toArrow()
    expected = run_sql(INDEX_ELEMENTS_SQL, data_dir).drop_columns("scheme_name")
    assert_same_table(resumed.drop_columns("run_no"), expected)
    assert set(resumed["run_no"].to_pylist()) == runs
