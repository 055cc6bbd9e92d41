"""Update jobs are idempotent on the same input and fail when rerun on changed input."""

import pytest

from aidmatch.plans import rematching, rematching_sql, revisions, revisions_sql
from aidmatch.sources.provenance import InputChanged
from tests import odd_tables
from tests.comparison import assert_same_table, run_sql

SQL_BY_FUNCTION = {
    rematching.rematch_after_additions: rematching_sql.MATCHES_AFTER_ADDITIONS_SQL,
    rematching.rematch_after_withdrawals: rematching_sql.MATCHES_AFTER_WITHDRAWALS_SQL,
    rematching.upsert_session_matches: rematching_sql.SESSION_MATCHES_SQL,
    revisions.merge_catalog_revisions: revisions_sql.MERGED_CATALOG_SQL,
    revisions.refresh_vector_index: revisions_sql.REFRESHED_INDEX_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_FUNCTION, ids=lambda job: job.__name__)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    rerun_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_table(rerun_result, run_sql(SQL_BY_FUNCTION[job], odd_dir))


@pytest.mark.parametrize(
    ("job", "grown"),
    [
        (revisions.merge_catalog_revisions, ["schemes"]),
    ],
)
def test_rerun_on_appended_input_raises_input_changed(
    spark, odd_dir, tmp_path, job, grown
):
    first_result = job(spark, odd_dir, str(tmp_path / "output")).toArrow()
    for table in grown:
        tables = odd_tables.rows()
        tables[table].append(tables[table][0] | {next(iter(tables[table][0])): 77})
        (tmp_path / table).mkdir()
        with pytest.raises(InputChanged):
            job(
                spark,
                odd_tables.write(tmp_path / table, tables),
                str(tmp_path / "output"),
            )
    assert_same_table(
        job(spark, odd_dir, str(tmp_path / "output")).toArrow(), first_result
    )
