"""Stock value and rating metrics per author. Authors with the same name are kept separate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shelfworks.analytics.facts import (
    get_known_author_links,
    get_linked_ratings,
    filter_known_books,
)
from shelfworks.defaults import AS_OF
from shelfworks.functions.aggregates import coalesce_to_zero
from shelfworks.functions.money import line_value
from shelfworks.functions.rows import explode_rows_sql
from shelfworks.functions.text import full_name
from shelfworks.functions.times import completed_years, local_time
from shelfworks.operators.joins import skew_join
from shelfworks.operators.unions import sum_over_distinct_members
from shelfworks.reports.figures import (
    AUTHOR_GROUP_KEY,
    stock_per_book,
    sum_units_by_isbn,
)
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop


def author_catalog_figures(
    spark: SparkSession, source: Source, as_of: date | None = AS_OF
) -> DataFrame:
    """Compute each author's age in completed years, title counts and stock value.

    ``shared_value`` splits each book's stock value evenly among its co-authors.
    """
    shop = open_shop(spark, source)
    links = get_known_author_links(shop)
    units = sum_units_by_isbn(shop.stock())
    books = (
        shop.books("price")
        .join(links.groupBy("isbn").agg(count("*").alias("writers")), "isbn")
        .join(units.withColumn("stocked", lit(True)), "isbn", "left")
        .select("isbn", "writers", "stocked", line_value("units").alias("value"))
    )
    totals = (
        skew_join(links, books, "isbn")
        .groupBy("author_id")
        .agg(
            count("*").alias("titles"),
            count("stocked").alias("stocked_titles"),
            F.sum("value").alias("stock_value"),
            F.sum(expr("double(value) / writers")).alias("shared_value"),
        )
    )
    age_end_date = coalesce("date_of_death", local_time(as_of).cast("date"))
    return (
        shop.authors("date_of_birth", "date_of_death")
        .join(totals, "author_id", "left")
        .select(
            "author_id",
            completed_years("date_of_birth", age_end_date).alias("age"),
            *coalesce_to_zero(
                "titles", "stocked_titles", "stock_value", "shared_value"
            ),
        )
    )


def top_authors_by_stock_value(
    spark: SparkSession, source: Source, places: int = 100
) -> DataFrame:
    """Return the top authors by stock value, crediting each co-author with a book's full value."""
    shop = open_shop(spark, source)
    book_values = stock_per_book(spark, shop).filter("stock_value IS NOT NULL")
    top_authors = (
        skew_join(shop.table("book_authors"), book_values, "isbn")
        .groupBy("author_id")
        .agg(F.sum("stock_value").alias("stock_value"))
        .join(shop.authors("first_name", "last_name"), "author_id")
        .orderBy(desc("stock_value"), "author_id")
        .limit(places)
    )
    # The limit is applied first, so only the top rows are collected into an array and ranked.
    entry = struct(
        -col("stock_value"), "author_id", full_name().alias("name"), "stock_value"
    )
    return top_authors.select(posexplode(sort_array(collect_list(entry)))).selectExpr(
        "pos + 1 AS place", "col.author_id", "col.name", "col.stock_value"
    )


def merged_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate author records and count the books that the author report double-counts."""
    shop = open_shop(spark, source)
    # A struct join key is null-safe, which matches the grouping in the author report.
    author_keys = shop.authors(*AUTHOR_GROUP_KEY).select(
        "author_id", struct(*AUTHOR_GROUP_KEY).alias("person")
    )
    groups = author_keys.groupBy("person").agg(
        F.min("author_id").alias("kept_id"), count("*").alias("group_size")
    )
    duplicates = skew_join(author_keys, groups.filter("group_size > 1"), "person").drop(
        "person"
    )

    links = skew_join(shop.table("book_authors"), duplicates, "author_id")
    ids_per_book = links.groupBy("kept_id", "isbn").agg(count("*").alias("ids"))
    book_counts = (
        skew_join(links, ids_per_book, ["kept_id", "isbn"])
        .groupBy("author_id")
        .agg(
            count("*").alias("linked_books"),
            count_if(col("ids") > 1).alias("double_counted"),
        )
    )
    return duplicates.join(book_counts, "author_id", "left").select(
        "author_id",
        "kept_id",
        "group_size",
        *coalesce_to_zero("linked_books", "double_counted"),
    )


def author_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ratings per author. A review linked to several of their books counts once."""
    shop = open_shop(spark, source)
    book_authors = filter_known_books(shop, shop.table("book_authors"))
    # Each book's member set has one row per review and one per distinct reviewer.
    members_sql = explode_rows_sql(
        {"id": "review_id", "ratings": "1", "rating_sum": "rating", "reviewers": "0"},
        {"id": "customer_id", "ratings": "0", "rating_sum": "0", "reviewers": "1"},
    )
    members = (
        get_linked_ratings(shop, "customer_id")
        .selectExpr("isbn", members_sql)
        .dropna()
        .distinct()
    )
    members = materialize(members).withColumn("is_review", col("ratings") == 1)
    metric_cols = ["ratings", "rating_sum", "reviewers"]
    totals = sum_over_distinct_members(
        book_authors, members, "author_id", "isbn", ["is_review", "id"], metric_cols
    )
    return (
        shop.authors()
        .join(totals.withColumnRenamed("sets", "rated_books"), "author_id", "left")
        .select(
            "author_id",
            *coalesce_to_zero("rated_books", "ratings", "reviewers"),
            expr("rating_sum / ratings AS mean_rating"),
        )
    )
