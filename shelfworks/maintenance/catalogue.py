"""Updates and deletes for books and reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from shelfworks.defaults import AS_OF
from shelfworks.functions.times import local_time
from shelfworks.operators.joins import union_all
from shelfworks.schema import STORED_TABLES, TABLES
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output, SnapshotFolder, write_snapshot


def validate_deletes(shop: Shop, table_name: str, keys: DataFrame) -> DataFrame:
    """Check whether each of the distinct ``keys`` can be deleted from a parent table.

    Deletes never cascade. The result counts the rows that reference each key, in one column per
    child table, and ``deleted`` is true for unreferenced keys.
    """
    (key,) = TABLES[table_name].key
    child_fks = {
        child.name: field.name
        for child in STORED_TABLES
        for field in child.foreign_keys
        if field.parent == table_name
    }
    references = union_all(
        shop.delivered(child)
        .select(*dict.fromkeys([*TABLES[child].key, column]))
        .distinct()
        .select(col(column).alias(key), lit(1).alias(child))
        for child, column in child_fks.items()
    )
    return (
        keys.join(
            references.groupBy(key).agg(*[count(c).alias(c) for c in child_fks]),
            key,
            "left",
        )
        .fillna(0, subset=list(child_fks))
        .withColumn("deleted", expr(" + ".join(child_fks)) == 0)
    )


def delete_books_restricted(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    released_before: date = date(2015, 1, 1),
) -> DataFrame:
    """Delete old books from the catalogue unless they are still referenced.

    Writes the remaining ``books`` and the per-book results (``verdicts``), and returns the latter.
    """
    shop = open_shop(spark, source)
    old_books = shop.delivered("books").filter(col("release_date") < released_before)
    results = validate_deletes(
        shop, "books", old_books.select("isbn13").distinct()
    ).withColumnsRenamed(
        {
            "stores_inventory": "stock_rows",
            "book_authors": "author_links",
            "book_terms": "term_links",
            "book_reviews": "review_links",
        }
    )
    with SnapshotFolder(spark, output).create() as snapshot:
        results = snapshot.write("verdicts", results)
        remaining = shop.table("books").join(
            results.filter("deleted"), "isbn13", "left_anti"
        )
        snapshot.write("books", remaining)
    return results


def fill_missing_timestamps(
    reviews: DataFrame, load_time: date | None = None
) -> DataFrame:
    """Fill every null ``date_submitted`` with the same load time, and flag it as ``stamped``."""
    return reviews.withColumns(
        {
            "stamped": col("date_submitted").isNull(),
            "date_submitted": coalesce("date_submitted", local_time(load_time)),
        }
    )


def stamp_reviews(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Write the reviews with missing timestamps set to the load time."""
    reviews = fill_missing_timestamps(open_shop(spark, source).table("reviews"), as_of)
    return write_snapshot(reviews, output, "reviews").select(
        "id", "date_submitted", "stamped"
    )
