"""Helpers for comparing Spark results with expected rows or DuckDB reference queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
    "bigint[]": "array<bigint>",
}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def find_plan_nodes(df: DataFrame, prefix: str) -> list[JavaObject]:
    """Run the query and return the physical plan nodes whose names start with ``prefix``."""
    df.collect()
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(prefix):
            matches.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return matches


def count_scanned_rows(df: DataFrame) -> int:
    scans = find_plan_nodes(df, "Scan parquet")
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


class Result:
    """A DataFrame's schema and rows, collected to the driver."""

    def __init__(self, df: DataFrame) -> None:
        self.dtypes = df.dtypes
        self.rows = rows(df)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(rows(df))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {actual_counts - expected_counts}, missing: {expected_counts - actual_counts}"


def assert_matches_sql(result: Result, folder: str | Path, sql: str) -> None:
    """Assert that the schema and rows match a DuckDB query, with a tolerance for doubles."""
    relation = connect_duckdb(folder).sql(sql)
    duckdb_types = [str(data_type).lower() for data_type in relation.types]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(data_type, data_type))
        for name, data_type in zip(relation.columns, duckdb_types, strict=True)
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    actual = sorted(result.rows, key=_row_sort_key)
    expected = sorted(relation.fetchall(), key=_row_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
