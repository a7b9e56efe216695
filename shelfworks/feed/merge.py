"""Upserts new books and corrections from the feed into the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr, when

from shelfworks.feed.lines import parse_lines_for_table, names_array_sql
from shelfworks.integrity.rules import get_row_rules
from shelfworks.operators.joins import skew_join, union_all
from shelfworks.schema import BOOKS, INSERT_FEED
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output, SnapshotFolder

_NON_KEY_COLUMNS = [name for name in BOOKS.columns if name not in BOOKS.key]
_REQUIRED_COLUMNS = [field.name for field in BOOKS.fields if field.required]


def _line_error_reason() -> Column:
    """Return the reason to skip a line regardless of the catalogue's contents, or null."""
    violation_branches = " ".join(
        f"WHEN array_contains(given, '{rule.column}') AND {rule.broken} "
        f"THEN '{rule.name}:{rule.column}'"
        for rule in get_row_rules(BOOKS)
    )
    return expr(
        f"coalesce(problem, CASE WHEN isbn13 IS NULL THEN 'missing_isbn' {violation_branches} END)"
    )


def _with_skip_reasons(shop: Shop) -> DataFrame:
    """Return the parsed book lines with a ``skip_reason``, which is null for lines to apply.

    Line order matters only for new books: the first line with all required columns inserts the
    book, so earlier partial lines have no row to update.
    """
    lines = materialize(
        parse_lines_for_table(shop.delivered("insert_feed"), BOOKS).withColumn(
            "own_fault", _line_error_reason()
        )
    )
    complete_lines = lines.filter(
        f"own_fault IS NULL AND size(array_except({names_array_sql(_REQUIRED_COLUMNS)}, given)) = 0"
    )
    stored_books = shop.delivered("books").selectExpr("isbn13", "true AS stored")
    known_isbns = (
        union_all([complete_lines.select("isbn13", "line_id"), stored_books])
        .groupBy("isbn13")
        .agg(F.min("line_id").alias("added_by"), bool_or("stored").alias("stored"))
    )
    incomplete_reason = when(
        expr("(stored OR added_by <= line_id) IS NOT TRUE"), "incomplete_new_book"
    )
    return skew_join(lines, known_isbns, "isbn13", "left").withColumn(
        "skip_reason", coalesce("own_fault", incomplete_reason)
    )


def merge_books(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert the feed's book lines in order, updating only the columns that each line supplies.

    Each column takes its latest supplied value, computed in one aggregation without replaying
    the lines. The snapshot contains the merged ``books`` and the ``skipped_lines``.
    """
    shop = open_shop(spark, source)
    lines = _with_skip_reasons(shop)
    # Wrap each value in a struct to distinguish an explicit null from a column no line supplied.
    latest_value_exprs = (
        f"max_by(struct({name} AS value), if(array_contains(given, '{name}'), line_id, NULL)) "
        f"AS new_{name}"
        for name in _NON_KEY_COLUMNS
    )
    changes = (
        lines.filter("skip_reason IS NULL")
        .groupBy("isbn13")
        .agg(count("*").alias("lines_applied"), *map(expr, latest_value_exprs))
    )
    merged = (
        shop.table("books")
        .join(changes, "isbn13", "full")
        .selectExpr(
            "isbn13",
            *[
                f"if(new_{name} IS NULL, {name}, new_{name}.value) AS {name}"
                for name in _NON_KEY_COLUMNS
            ],
            "coalesce(lines_applied, 0) AS lines_applied",
        )
    )
    skipped = lines.filter("skip_reason IS NOT NULL").select(
        *INSERT_FEED.columns, "skip_reason"
    )
    with SnapshotFolder(spark, output).create() as snapshot:
        return snapshot.write_all({"books": merged, "skipped_lines": skipped})["books"]
