"""Tests for catalog curation, table writes and CSV export."""

import csv
import itertools
import os

import pytest

from aidmatch.operators import curation
from aidmatch.sources.csv_export import export_csv, read_exported_csv
from aidmatch.sources.tables import overwrite_table, scan_table


def make_df_with_columns(spark, *names):
    return (
        spark.range(1).selectExpr(*["CAST(NULL AS DOUBLE)"] * len(names)).toDF(*names)
    )


def test_drops_unnamed_columns_and_normalizes_names(spark):
    raw_df = make_df_with_columns(
        spark, "", "Is UNNAMED x", "Unnamed: 0.1", "A  B", " schemeCategory"
    )
    normalized_df = curation.normalize_column_names(
        curation.drop_unnamed_columns(raw_df)
    )
    assert normalized_df.columns == ["a__b", "_schemecategory"]


def test_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="'A B', 'a_b'"):
        curation.normalize_column_names(make_df_with_columns(spark, "A B", "c", "a_b"))


def test_curate_keeps_separators_for_null_row_and_is_idempotent(spark):
    curated_df = curation.curate(
        make_df_with_columns(spark, *curation.TEXT_COLUMNS, "Other")
    )
    row = curated_df.first()
    assert (row.search_context, row.benefits, row.other) == (" | " * 5, "", None)
    assert curation.curate(curated_df).first().asDict() == row.asDict()


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_key_must_be_unique_and_non_null(spark, keys):
    curation.require_unique_key(spark.range(3), "id")
    with pytest.raises(ValueError, match="cannot be a key"):
        curation.require_unique_key(
            spark.createDataFrame([(k,) for k in keys], "id long"), "id"
        )


@pytest.mark.parametrize("external", [False, True])
def test_overwrite_table_replaces_rows_and_schema(spark, tmp_path, external):
    name = f"fresh_{external}.catalog"
    path = os.path.relpath(tmp_path) if external else None
    overwrite_table(spark.range(5), name, path)
    overwrite_table(spark.sql("SELECT 'new' AS text"), name, path)
    assert [row.asDict() for row in scan_table(spark, name).collect()] == [
        {"text": "new"}
    ]
    assert any(tmp_path.glob("*.parquet")) == external


def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "a",
        "#",
        "\N{BYTE ORDER MARK}",
        "🙏",
    ]
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    texts += ["NA", "null", "long " * 50_000]
    rows = [(text, row_id, text[::-1] or None) for row_id, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, id long, last string")
    export_csv(spark.range(3), str(tmp_path))
    export_csv(df, str(tmp_path))
    expected = sorted((first, row_id, last or "") for first, row_id, last in rows)
    assert (
        sorted(read_exported_csv(spark, str(tmp_path), df.schema).collect()) == expected
    )

    csv.field_size_limit(1 << 20)
    parsed = []
    for part_path in tmp_path.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            parsed += [
                (row["first"], int(row["id"]), row["last"])
                for row in csv.DictReader(file)
            ]
    assert sorted(parsed) == expected
