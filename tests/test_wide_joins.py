"""Jobs filter vectors and join metadata to them without shuffling the vector columns."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from aidmatch.operators import wide_joins
from aidmatch.operators.search import exact
from aidmatch.plans import evaluation, matching, rematching, retrieval, screening


def get_vector_shuffle_columns(df):
    """Return the input columns of each shuffle in the plan that includes a vector column."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [columns for columns in inputs if re.search("(embedding|_vector)#", columns)]


@pytest.fixture
def shuffles_of(spark, configure, monkeypatch, odd_dir):
    """Return a function that runs a job with auto-broadcast off and lists its vector shuffles."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df_class, shuffles = type(spark.range(0)), []
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def parquet_spy(self, *args, **kwargs):
        shuffles.extend(get_vector_shuffle_columns(self._df))
        return original_parquet(self, *args, **kwargs)

    def checkpoint_spy(self):
        shuffles.extend(get_vector_shuffle_columns(self))
        return original_checkpoint(self)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return lambda job: get_vector_shuffle_columns(job(spark, odd_dir)) + shuffles


@pytest.mark.parametrize("broadcast_bytes", [1, 100, 10_000])
def test_every_join_strategy_matches_standard_join(spark, configure, broadcast_bytes):
    configure({"spark.aidmatch.search.broadcast_bytes": broadcast_bytes})
    wide_df = spark.sql("VALUES (1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd')").toDF(
        "key", "wide"
    )
    narrow_df = spark.sql("VALUES (1, 5), (1, 5), (3, 6), (NULL, 7)").toDF(
        "key", "short"
    )
    for how in ("inner", "left_semi", "left_anti"):
        joined = wide_joins.join_with_minimal_shuffle(wide_df, narrow_df, "key", how)
        assert Counter(joined.collect()) == Counter(
            wide_df.join(narrow_df, "key", how).collect()
        )


def test_drift_shuffles_vectors_only_for_pairwise_join(shuffles_of):
    assert len(shuffles_of(evaluation.served_match_drift)) == 2


def test_hybrid_search_does_not_shuffle_profile_vectors(shuffles_of):
    assert not any(
        "profile_id" in columns for columns in shuffles_of(retrieval.hybrid_search)
    )


def test_nearest_qualifying_schemes_does_not_shuffle_vectors(shuffles_of):
    assert not shuffles_of(screening.nearest_qualifying_schemes)


def test_withdrawals_do_not_shuffle_vectors(shuffles_of):
    assert not shuffles_of(rematching.rematch_after_withdrawals)


def test_nearest_distinct_names_does_not_shuffle_vectors(shuffles_of):
    assert not shuffles_of(retrieval.nearest_distinct_names)


def test_deduplication_ranks_only_heavily_duplicated_vectors(spark, monkeypatch):
    original_top_k, counts = exact.top_k, []

    def top_k_spy(df, *args, **kwargs):
        counts.append(df.count())
        return original_top_k(df, *args, **kwargs)

    monkeypatch.setattr(exact, "top_k", top_k_spy)
    items = spark.range(100).selectExpr(
        "id AS item_id", "array(float(least(id, 90))) AS embedding"
    )
    retained_rows = exact.drop_excess_duplicates(items, 2).collect()
    assert sorted(row.item_id for row in retained_rows) == list(
        range(93)
    ) and counts == [10]


def test_saving_index_does_not_shuffle_vectors(shuffles_of):
    assert not shuffles_of(matching.match_from_stored_index)
