"""CSV export and import that preserve free text, nulls and timestamps exactly."""

from __future__ import annotations

from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfworks.schema import TABLES
from shelfworks.sources import files
from shelfworks.sources.snapshots import Output, write_snapshot

# Standard CSV quoting: embedded quotes are escaped by doubling. Whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so cap the rows per file to bound each read task.
ROWS_PER_FILE = 500_000


def export_csv(df: DataFrame, folder: str | PathLike) -> None:
    """Write CSV to a new folder, encoding nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        str(folder)
    )


def read_csv(
    spark: SparkSession, folder: str | PathLike, table_name: str, line_sep: str = "\n"
) -> DataFrame:
    """Read a table's CSV files with its declared schema, failing on an invalid header or row.

    ``line_sep`` is explicit because auto-detection rewrites line endings inside string values.
    """
    return (
        spark.read.schema(TABLES[table_name].ddl)
        .options(
            **_CSV_OPTIONS,
            lineSep=line_sep,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
        )
        # Empty fields are always read as null. The default nullValue would also make "" null.
        .option("nullValue", uuid4().hex)
        .csv(files.escape_glob(str(folder)))
    )


def load_csv(
    spark: SparkSession,
    folder: str | PathLike,
    table_name: str,
    output: Output = None,
    line_sep: str = "\n",
) -> DataFrame:
    """Load deduplicated CSV rows into a snapshot and return the written table."""
    df = read_csv(spark, folder, table_name, line_sep).distinct()
    return write_snapshot(df, output, table_name)
