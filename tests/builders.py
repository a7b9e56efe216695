"""Test table builders. Each row is a tuple of leading column values or a dict keyed by column."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfworks import Shop
from shelfworks.schema import TABLES, Table

Rows = Iterable[tuple | dict]

B1, B2, B3, B4 = (f"978000000000{number}" for number in range(1, 5))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# Defaults for required columns omitted from a row. Optional columns default to null.
_DEFAULTS_BY_TYPE = {"string": "x", "int": 1, "double": 1.0, "date": date(2000, 1, 1)}


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    defaults = {
        field.name: _DEFAULTS_BY_TYPE.get(field.type)
        for field in table.fields
        if field.required
    }
    records = (
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    )
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist([defaults | row for row in records], schema)


def make_df(spark: SparkSession, ddl: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(Table.of("rows", (), ddl), rows), ddl)


def build_shop(spark: SparkSession, **tables: Rows) -> Shop:
    dfs = {
        name: spark.createDataFrame(
            make_arrow_table(TABLES[name], rows), TABLES[name].ddl
        )
        for name, rows in tables.items()
    }
    return Shop.from_frames(spark, **dfs)


def write_folder(folder: Path, **tables: Rows) -> Path:
    """Write all twelve tables as Parquet files; omitted tables are written empty."""
    for name, table in TABLES.items():
        pq.write_table(
            make_arrow_table(table, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return folder


def write_inbox_file(inbox: Path, table_name: str, rows: Rows) -> None:
    """Atomically add one Parquet file to a feed's streaming input directory."""
    (inbox / table_name).mkdir(parents=True, exist_ok=True)
    temp_path = inbox / f"{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(TABLES[table_name], rows), temp_path)
    temp_path.rename(inbox / table_name / temp_path.name)
