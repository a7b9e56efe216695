"""Data quality checks for each constraint type, and an audit of all constraints in one run."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from shelfworks.functions.books import (
    normalize_isbn,
    has_isbn_digits,
    has_valid_check_digit,
)
from shelfworks.functions.rows import explode_rows_sql
from shelfworks.integrity.rules import (
    Rule,
    any_violation_sql,
    row_key,
    get_row_rules,
    violations,
    lookup_foreign_keys,
)
from shelfworks.operators.joins import skew_join, union_all
from shelfworks.schema import AUTHORS, BOOK_AUTHORS, BOOK_REVIEWS, STORED_TABLES, Table
from shelfworks.session import run_concurrently, estimate_num_partitions
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output, write_snapshot


def _find_row_violations(shop: Shop, *rule_names: str) -> DataFrame:
    """Scan each table once and deduplicate after filtering, so only violations are shuffled."""
    violation_dfs = []
    for table in STORED_TABLES:
        if rules := [rule for rule in get_row_rules(table) if rule.name in rule_names]:
            violation_dfs.append(violations(shop.delivered(table.name), table, rules))
    return union_all(violation_dfs).distinct()


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Empty strings do not count as null."""
    violations_df = _find_row_violations(open_shop(spark, source), "not_null")
    return violations_df.select("table_name", "row_key", "column_name")


def check_string_width(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's declared width."""
    return _find_row_violations(open_shop(spark, source), "width").selectExpr(
        "table_name",
        "row_key",
        "column_name",
        "limit AS max_length",
        "found AS found_length",
    )


def _find_value_violations(shop: Shop, *rule_names: str) -> DataFrame:
    return _find_row_violations(shop, *rule_names).select(
        "table_name", "row_key", "rule", "found"
    )


def check_isbn_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find books whose ISBN is not 13 characters long."""
    return _find_value_violations(open_shop(spark, source), "isbn_length")


def check_rating_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find reviews whose rating is outside the range 0 to 5."""
    return _find_value_violations(open_shop(spark, source), "rating_range")


def check_value_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find ISBNs of the wrong length and ratings outside the range 0 to 5."""
    return _find_value_violations(
        open_shop(spark, source), "isbn_length", "rating_range"
    )


def _find_duplicate_keys(shop: Shop, tables: Iterable[Table]) -> DataFrame:
    """Find duplicate keys, repartitioning into partitions of bounded size before counting.

    Nearly all keys are unique, so map-side aggregation would barely reduce the shuffle and would
    hold all the keys of an input split in memory.
    """

    def find_duplicates(table: Table) -> DataFrame:
        keys = shop.delivered(table.name).select(*table.key)
        return (
            keys.repartition(
                estimate_num_partitions(shop.spark, keys.count()), *table.key
            )
            .groupBy(*table.key)
            .agg(count("*").alias("copies"))
            .filter("copies > 1")
            .select(lit(table.name).alias("table_name"), row_key(table), "copies")
        )

    return union_all(
        run_concurrently(
            shop.spark, (partial(find_duplicates, table) for table in tables)
        )
    )


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate single-column primary keys (ids or ISBNs) within each table."""
    entity_tables = (table for table in STORED_TABLES if len(table.key) == 1)
    return _find_duplicate_keys(open_shop(spark, source), entity_tables)


def check_composite_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate composite keys in the inventory and junction tables."""
    junction_tables = (table for table in STORED_TABLES if len(table.key) > 1)
    return _find_duplicate_keys(open_shop(spark, source), junction_tables)


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys, both single-column and composite."""
    return _find_duplicate_keys(open_shop(spark, source), STORED_TABLES)


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphan rows that reference a missing book, store, author, term, review or customer."""
    shop = open_shop(spark, source)

    def find_orphans(table: Table) -> DataFrame:
        df, rules = lookup_foreign_keys(shop.delivered(table.name), table, shop.keys)
        fk_checks = (
            {
                "is_orphan": rule.broken,
                "column_name": f"'{field.name}'",
                "parent_table": f"'{field.parent}'",
                "missing_value": f"string({field.name})",
            }
            for field, rule in zip(table.foreign_keys, rules, strict=True)
        )
        return df.filter(any_violation_sql(rules)).select(
            lit(table.name).alias("table_name"),
            row_key(table),
            expr(explode_rows_sql(*fk_checks)),
        )

    checks_df = union_all(
        find_orphans(table) for table in STORED_TABLES if table.foreign_keys
    )
    return checks_df.filter("is_orphan").drop("is_orphan").distinct()


def check_isbn_digits(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed ISBNs, with the corrected value for those that only need normalizing."""
    problem = (
        when(~has_isbn_digits("cleaned"), "not_13_digits")
        .when(~has_valid_check_digit("cleaned"), "bad_check_digit")
        .when(col("cleaned") != col("isbn13"), "needs_cleaning")
    )
    return (
        open_shop(spark, source)
        .delivered("books")
        .select("isbn13", normalize_isbn("isbn13").alias("cleaned"))
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .distinct()
    )


def check_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find chronologically inconsistent dates, which no schema constraint covers.

    Reports a death before birth, a book released before its author was born, and a review
    submitted before its book was released.
    """
    shop = open_shop(spark, source)
    authors = shop.authors("date_of_birth")
    books = shop.books("release_date")
    book_authors = skew_join(
        skew_join(shop.table("book_authors"), books, "isbn"), authors, "author_id"
    )
    reviews = skew_join(
        shop.table("book_reviews"), shop.reviews("date_submitted"), "review_id"
    )
    reviews = skew_join(reviews, books, "isbn")

    def find_dates_before(
        df: DataFrame, table: Table, date_col: str, min_date_col: str
    ) -> DataFrame:
        return df.filter(f"date({date_col}) < {min_date_col}").select(
            lit(table.name).alias("table_name"),
            row_key(table),
            lit(f"{date_col} before {min_date_col}").alias("problem"),
            col(date_col).cast("date").alias("found"),
            col(min_date_col).alias("earliest"),
        )

    return union_all(
        [
            find_dates_before(
                shop.table("authors"), AUTHORS, "date_of_death", "date_of_birth"
            ),
            find_dates_before(
                book_authors, BOOK_AUTHORS, "release_date", "date_of_birth"
            ),
            find_dates_before(reviews, BOOK_REVIEWS, "date_submitted", "release_date"),
        ]
    )


def find_all_violations(shop: Shop) -> DataFrame:
    """Find all constraint violations in one pass over each stored table.

    Only constrained columns are read, so review text is never scanned.
    """

    def find_table_violations(table: Table) -> DataFrame:
        rules = get_row_rules(table)
        checked_columns = {rule.column for rule in rules} | {
            field.name for field in table.foreign_keys
        }
        df = (
            shop.delivered(table.name)
            .groupBy(*sorted(checked_columns))
            .agg(count("*").alias("copies"))
        )
        df, fk_rules = lookup_foreign_keys(df, table, shop.keys)
        pk_rule = Rule("primary_key", "|".join(table.key), "copies > 1")
        return violations(df, table, [*rules, *fk_rules, pk_rule])

    return union_all(map(find_table_violations, STORED_TABLES))


def validate_database(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate all tables against all rules and count the failing rows per table and rule.

    Violations are written to the snapshot's ``violations`` table. An empty result means that all
    checks passed.
    """
    violations_df = write_snapshot(
        find_all_violations(open_shop(spark, source)), output, "violations"
    )
    return violations_df.groupBy("table_name", "rule").agg(
        count_distinct("row_key").alias("violations")
    )
