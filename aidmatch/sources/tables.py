"""Read and write session catalog tables and plain Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidmatch import files


def _create_namespace(spark: SparkSession, table: str) -> None:
    namespace = table.rpartition(".")[0]
    if namespace:
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )


def overwrite_table(
    df: DataFrame, name: str, path: str | None = None, table_format: str = "parquet"
) -> None:
    """Overwrite a table's data and schema, creating its namespace if needed.

    If ``path`` is given, the table is external and stored there instead of in the warehouse.
    """
    _create_namespace(df.sparkSession, name)
    writer = (
        df.write.format(table_format).mode("overwrite").option("overwriteSchema", True)
    )
    if path:
        writer = writer.option("path", files.qualify_path(df.sparkSession, path))
    writer.saveAsTable(name)


def scan_table(spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    """Read a table by name.

    A catalog without a metastore loses its table definitions when the session ends. If ``path``
    is given, a missing table is re-registered from the Parquet files there.
    """
    if path and not spark.catalog.tableExists(name):
        _create_namespace(spark, name)
        spark.catalog.createTable(name, files.qualify_path(spark, path), "parquet")
    return spark.table(name)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with ``df`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
