"""Output paths and tables for jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aidmatch.runtime import new_shared_path
from aidmatch.sources.dataset import Dataset
from aidmatch.sources.provenance import require_same_input
from aidmatch.sources.tables import overwrite_table, scan_table

NAMESPACE_SETTING = "spark.aidmatch.namespace"


@dataclass(frozen=True)
class JobOutput:
    """A job's output directory. Its tables are stored here and registered in the Spark catalog."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, folder: str | None, purpose: str) -> JobOutput:
        """Create a job output at ``folder``, defaulting to a new directory in shared storage."""
        return cls(spark, folder or new_shared_path(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of a file or subdirectory in the output directory."""
        return f"{self.folder}/{name}"

    def require_unchanged(self, dataset: Dataset, *table_names: str) -> None:
        """Raise if any of the input tables changed since a previous run wrote this output."""
        for name in table_names:
            require_same_input(dataset.table(name), self.path(f"inputs/{name}.json"))

    def table_name(self, name: str) -> str:
        """Qualify a table name with the configured namespace (``aidmatch`` by default)."""
        return f"{self.spark.conf.get(NAMESPACE_SETTING, 'aidmatch')}.{name}"

    def store_table(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a table with ``df`` and read it back by name."""
        overwrite_table(df, self.table_name(name), self.path(name))
        return scan_table(self.spark, self.table_name(name))
