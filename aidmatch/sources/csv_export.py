"""CSV exports that are compatible with other tools and round-trip text exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults escape quotes with a backslash, trim values and turn a quoted CRLF into LF.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size because a multiline CSV file is not splittable and is read by a single task.
RECORDS_PER_FILE = 100_000


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with CSV files. CSV has no null, so null strings are written empty."""
    writer = df.fillna("").write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.options(
        quoteAll=True, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(folder)


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, failing on malformed records. Values such as ``NA`` stay literal text."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(folder).fillna("")
