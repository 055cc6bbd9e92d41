"""Tests for append and upsert tables."""

import pytest
from aidmatch.sources.batches import AppendTable, UpsertTable


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    spark.range(50, 60).write.parquet(str(tmp_path / "batch=1"))
    assert sorted(row.id for row in table.read().collect()) == [0, 1]
    table.append(spark.range(2, 3), 1)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_ignores_stale_versions(spark, tmp_path, compact_after):
    def make_batch(*rows):
        return spark.createDataFrame(
            rows, "id int, version int, deleted boolean"
        ).coalesce(1)

    table = UpsertTable(spark, str(tmp_path), ["id"], ["version"], compact_after)
    table.overwrite(make_batch((1, None, False), (2, None, False), (3, None, False)))
    table.upsert(make_batch((1, 5, False), (2, 5, True), (4, 5, True)))
    table.upsert(make_batch((1, 5, False), (4, 6, False)))
    table.upsert(make_batch((1, 4, True), (2, 4, False)))
    assert dict(table.read().collect()) == {1: 5, 3: None, 4: 6}
    assert table.read(spark.range(4)).count() == 2


def test_unversioned_upsert_keeps_latest_value_and_skips_replayed_batches(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_after=2)
    for batch_id, value in [
        (0, "a"),
        (1, "b"),
        (1, "replayed"),
        (2, "c"),
        (0, "replayed"),
    ]:
        table.upsert(
            spark.range(batch_id, 3, 1, 1).selectExpr("id", f"'{value}' AS value"),
            batch_id,
        )
    assert sorted(table.read().collect()) == [(0, "a"), (1, "b"), (2, "c")]
