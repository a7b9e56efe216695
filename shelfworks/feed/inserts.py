"""Atomic inserts: a statement is rejected entirely if any of its lines violates a constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr, when

from shelfworks.feed.contention import find_rejected_statements
from shelfworks.feed.lines import case_by_target_sql, parse_lines
from shelfworks.integrity.rules import any_violation_sql, get_row_rules
from shelfworks.operators.joins import (
    flag_matches,
    filter_by_keys,
    skew_join,
    union_all,
)
from shelfworks.schema import FEED_TARGETS, TABLES, Table
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, conform_to_schema, open_shop
from shelfworks.sources.snapshots import Output, SnapshotFolder


class InsertRejectedError(ValueError):
    """Raised when an insert violates a constraint; ``status`` holds the violation type."""

    def __init__(self, table_name: str, status: str) -> None:
        super().__init__(f"insert into {table_name} refused: {status}")
        self.status = status


def _key_sql(table_name: str, columns: Sequence[str]) -> str:
    """Build SQL for a string join key with one format for all tables; null if any part is null."""
    parts = ", ".join(f"'|', string({column})" for column in columns)
    return f"concat('{table_name}', {parts})"


def _get_key_references(
    shop: Shop, lines: DataFrame, targets: Sequence[Table]
) -> DataFrame:
    """Return the primary keys that each statement claims and the parent keys it depends on.

    ``times`` is the reference count, and ``stored`` flags keys that already exist.
    """
    key_exprs = {
        table.name: [_key_sql(table.name, table.key)]
        + [_key_sql(field.parent, [field.name]) for field in table.foreign_keys]
        for table in targets
    }
    key_array_sql = case_by_target_sql(
        {name: f"array({', '.join(sql)})" for name, sql in key_exprs.items()}
    )
    key_refs = lines.selectExpr(
        "statement_id", f"posexplode({key_array_sql}) AS (position, key)"
    )
    key_refs = key_refs.filter("key IS NOT NULL")
    table_names = {
        *key_exprs,
        *(field.parent for table in targets for field in table.foreign_keys),
    }
    stored_keys = union_all(
        shop.delivered(name).selectExpr(f"{_key_sql(name, TABLES[name].key)} AS key")
        for name in sorted(table_names)
    )
    stored_keys = filter_by_keys(stored_keys, key_refs.select("key")).distinct()
    grouped_refs = key_refs.groupBy(
        "statement_id", "key", expr("position = 0").alias("is_claim")
    )
    return flag_matches(
        grouped_refs.agg(count("*").alias("times")), stored_keys, "key", "stored"
    )


def validate_statements(
    shop: Shop, lines: DataFrame, targets: Sequence[Table] = FEED_TARGETS
) -> DataFrame:
    """Return each statement's ``line_count`` and ``status``, as if they were run in id order.

    ``lines`` must already be parsed. The status is the first match among ``unreadable``,
    ``invalid``, ``duplicate_key`` and ``orphan``, or ``inserted`` if none applies. A rejected
    statement has no effect on later ones.
    """
    key_refs = materialize(
        _get_key_references(shop, lines, targets).filter("is_claim OR NOT stored")
    )
    statements = materialize(_find_statement_errors(lines, key_refs, targets))
    failed_ids = statements.filter("own_fault IS NOT NULL").select("statement_id")
    candidate_refs = skew_join(
        key_refs.drop("times", "stored"), failed_ids, "statement_id", "left_anti"
    )
    return statements.join(
        find_rejected_statements(candidate_refs), "statement_id", "left"
    ).selectExpr(
        "statement_id",
        "line_count",
        "coalesce(own_fault, reason, 'inserted') AS status",
    )


def _find_statement_errors(
    lines: DataFrame, key_refs: DataFrame, targets: Sequence[Table]
) -> DataFrame:
    """Return each statement's line count and any error that is independent of other statements."""
    invalid_sql = case_by_target_sql(
        {table.name: any_violation_sql(get_row_rules(table)) for table in targets}
    )
    line_checks = lines.selectExpr(
        "statement_id", "1 AS line", "problem", f"{invalid_sql} AS invalid"
    )
    duplicate_keys = key_refs.filter("is_claim AND (stored OR times > 1)").select(
        "statement_id", "key"
    )
    error_reason = (
        when(count("problem") > 0, "unreadable")
        .when(bool_or("invalid"), "invalid")
        .when(count("key") > 0, "duplicate_key")
    )
    return (
        union_all([line_checks, duplicate_keys])
        .groupBy("statement_id")
        .agg(count("line").alias("line_count"), error_reason.alias("own_fault"))
    )


def insert_rows(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply the feed's insert statements in order and return the status of each.

    The snapshot contains the four target tables with the new rows appended, and ``statements``.
    """
    shop = open_shop(spark, source)
    lines = parse_lines(shop.table("insert_feed"))
    lines = materialize(
        lines.drop("column_names", "row_values", "given", "received_at")
    )
    with SnapshotFolder(spark, output).create() as snapshot:
        statements = snapshot.write("statements", validate_statements(shop, lines))
        inserted_ids = statements.filter("status = 'inserted'").select("statement_id")

        def append_inserted_rows(table: Table) -> DataFrame:
            table_lines = lines.filter(col("target_table") == table.name)
            new_rows = skew_join(
                table_lines, inserted_ids, "statement_id", "left_semi"
            ).select(*table.columns)
            return shop.table(table.name).unionByName(new_rows)

        snapshot.write_all(
            {table.name: append_inserted_rows(table) for table in FEED_TARGETS}
        )
    return statements


def insert_into(
    shop: Shop, table_name: str, df: DataFrame, by_position: bool = False
) -> Shop:
    """Insert typed rows into any stored table as one statement and return the updated shop.

    Columns are matched by name, with defaults for missing ones, unless ``by_position`` is set.
    Raises ``InsertRejectedError`` if any row violates a constraint.
    """
    table = TABLES[table_name]
    df = materialize(
        conform_to_schema(df.toDF(*table.columns) if by_position else df, table)
    )
    lines = df.selectExpr(
        "*",
        "0L AS statement_id",
        f"'{table.name}' AS target_table",
        "string(NULL) AS problem",
    )
    result = validate_statements(shop, lines, [table]).first()
    if result and result.status != "inserted":
        raise InsertRejectedError(table_name, result.status)
    return shop.replace(**{table_name: shop.table(table_name).unionByName(df)})
