"""Parses the raw text lines of the insert feed into typed rows.

Each line has a target table, an optional column list, and one string or null per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from shelfworks.functions.parsing import parse_sql
from shelfworks.schema import FEED_TARGETS, INSERT_FEED, STORES_INVENTORY, Field, Table
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop
from shelfworks.sources.snapshots import Output, SnapshotFolder


def names_array_sql(names: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, names))})"


def case_by_target_sql(exprs_by_table: dict[str, str]) -> str:
    """Build a SQL CASE expression on the line's target table; null for unlisted tables."""
    branches = (
        f"WHEN '{table}' THEN {expression}"
        for table, expression in exprs_by_table.items()
    )
    return f"CASE target_table {' '.join(branches)} END"


def parse_lines(feed: DataFrame, targets: Sequence[Table] = FEED_TARGETS) -> DataFrame:
    """Parse the lines for all ``targets`` in one pass. Malformed lines never raise an error.

    Adds one typed column for each column of the targets, and:

    * ``given``: the names of the columns that the line supplies;
    * ``problem``: the parse error, or null;
    * ``column_name``: for a ``bad_value``, the first malformed column in schema order.
    """
    fields = list(
        {field.name: field for table in targets for field in table.fields}.values()
    )
    field_names = [field.name for field in fields]
    target_columns_sql = case_by_target_sql(
        {table.name: names_array_sql(table.columns) for table in targets}
    )
    value_lookup_sql = "name -> get(row_values, int(array_position(given, name)) - 1)"
    malformed_branches = " ".join(
        f"WHEN texts[{index}] IS NOT NULL AND {field.name} IS NULL THEN '{field.name}'"
        for index, field in enumerate(fields)
        if field.type != "string"
    )
    parse_error_sql = """
        CASE WHEN own_columns IS NULL THEN 'unknown_table'
             WHEN size(array_intersect(given, own_columns)) != size(given) THEN 'bad_columns'
             WHEN row_values IS NULL OR size(row_values) != size(given) THEN 'wrong_count'
             WHEN misspelt IS NOT NULL THEN 'bad_value'
        END"""
    return (
        feed.withColumn("own_columns", expr(target_columns_sql))
        .withColumn("given", coalesce("column_names", "own_columns"))
        .withColumn(
            "texts",
            expr(f"transform({names_array_sql(field_names)}, {value_lookup_sql})"),
        )
        .selectExpr(
            "*",
            *[
                _value_sql(field, f"texts[{index}]")
                for index, field in enumerate(fields)
            ],
        )
        .withColumn("misspelt", expr(f"CASE {malformed_branches} END"))
        .withColumn("problem", expr(parse_error_sql))
        .withColumn("column_name", expr("if(problem = 'bad_value', misspelt, NULL)"))
        .drop("own_columns", "texts", "misspelt")
    )


def _value_sql(field: Field, raw_expr: str) -> str:
    value_expr = parse_sql(raw_expr, field.type)
    if field.default is not None:
        value_expr = (
            f"if(array_contains(given, '{field.name}'), {value_expr}, {field.default})"
        )
    return f"{value_expr} AS {field.name}"


def parse_lines_for_table(feed: DataFrame, table: Table) -> DataFrame:
    """Deduplicate and parse the lines that target one table."""
    return parse_lines(
        feed.filter(col("target_table") == table.name).distinct(), [table]
    )


def quarantine_insert_feed(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stage parseable lines as typed rows, quarantine the rest, and return the parse errors.

    The snapshot contains one table per target, and ``quarantine`` with the raw malformed lines.
    """
    lines = materialize(parse_lines(open_shop(spark, source).table("insert_feed")))
    tables = {
        table.name: lines.filter(
            f"problem IS NULL AND target_table = '{table.name}'"
        ).select("line_id", "statement_id", *table.columns)
        for table in FEED_TARGETS
    }
    tables["quarantine"] = lines.filter("problem IS NOT NULL").select(
        *INSERT_FEED.columns, "problem", "column_name"
    )
    with SnapshotFolder(spark, output).create() as snapshot:
        quarantine = snapshot.write_all(tables)["quarantine"]
    return quarantine.select("line_id", "statement_id", "problem", "column_name")


def parse_stock_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the well-formed stock lines. An omitted quantity is 0; an explicit null stays null."""
    feed = (
        open_shop(spark, source)
        .delivered("insert_feed")
        .drop("statement_id", "received_at")
    )
    return (
        parse_lines_for_table(feed, STORES_INVENTORY)
        .filter("problem IS NULL")
        .selectExpr(
            "line_id",
            *STORES_INVENTORY.columns,
            "NOT array_contains(given, 'quantity') AS defaulted",
        )
    )
