"""Simple listings of the tables and their relationships, for browsing and export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from shelfworks.defaults import AS_OF
from shelfworks.functions.aggregates import coalesce_to_zero
from shelfworks.functions.money import line_value
from shelfworks.functions.text import full_name, trimmed_length_sql
from shelfworks.functions.times import local_time, completed_periods
from shelfworks.operators.joins import skew_join
from shelfworks.reports import figures
from shelfworks.sources.shop import Source, open_shop


def list_table(spark: SparkSession, source: Source, table: str = "books") -> DataFrame:
    """Return the deduplicated rows of a table."""
    return open_shop(spark, source).table(table)


def list_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's full name."""
    customers = open_shop(spark, source).customers("first_name", "last_name")
    return customers.select("customer_id", full_name().alias("name"))


def signed_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviews that have a matching customer, with the customer's name."""
    shop = open_shop(spark, source)
    reviews = figures.with_reviewer_name(shop, shop.reviews("customer_id", "rating"))
    return reviews.select("review_id", "customer_id", "reviewer", "rating")


def list_review_ages(
    spark: SparkSession, source: Source, as_of: date | None = AS_OF
) -> DataFrame:
    """Return the age of each review in whole days."""
    days = completed_periods(
        col("date_submitted"), local_time(as_of), timedelta(days=1)
    )
    return (
        open_shop(spark, source).reviews("date_submitted").withColumn("days_old", days)
    )


def list_author_ages(
    spark: SparkSession, source: Source, as_of: date | None = AS_OF
) -> DataFrame:
    """Return each author's age in year boundaries crossed, matching the author report."""
    authors = open_shop(spark, source).authors("date_of_birth", "date_of_death")
    return authors.withColumn("age", figures.author_age_expr(as_of))


def author_life_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each author's life status. A null date of death means the author is living."""
    status = when(col("date_of_death").isNull(), "living").otherwise("dead")
    authors = open_shop(spark, source).authors("date_of_death")
    return authors.select("author_id", status.alias("status"))


def bibliography(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per author and book, excluding links to unknown authors or books."""
    shop = open_shop(spark, source)
    book_authors = skew_join(shop.table("book_authors"), shop.books("title"), "isbn")
    return skew_join(
        book_authors, shop.authors("first_name", "last_name"), "author_id"
    ).select("author_id", full_name().alias("name"), "isbn", "title")


def works_per_author(spark: SparkSession, source: Source) -> DataFrame:
    """Count editions and distinct titles for each published author."""
    return (
        bibliography(spark, source)
        .groupBy("author_id")
        .agg(count("*").alias("editions"), count_distinct("title").alias("titles"))
    )


def books_with_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each book with its genre and publisher lists, which are null if it has none."""
    shop = open_shop(spark, source)
    return shop.books("title").join(
        figures.collect_term_lists(spark, shop), "isbn", "left"
    )


def mean_rating_per_book(spark: SparkSession, source: Source) -> DataFrame:
    """Return each book's rating count and mean to six decimal places, using ratings as stored."""
    shop = open_shop(spark, source)
    mean = figures.decimal_mean(col("rating_sum"), col("ratings")).cast("decimal(16,6)")
    return (
        shop.books()
        .join(figures.aggregate_ratings(shop), "isbn", "left")
        .select("isbn", *coalesce_to_zero("ratings"), mean.alias("mean_rating"))
    )


def list_isbn_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the length of each ISBN as measured by the length constraint."""
    books = open_shop(spark, source).books()
    return books.selectExpr("isbn", f"{trimmed_length_sql('isbn')} AS length")


def store_shelves(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store with its stock rows and book titles, with nulls where unmatched."""
    shop = open_shop(spark, source)
    stock = skew_join(shop.stock(), shop.books("title"), "isbn", "left")
    return figures.outer_join_stores(shop, stock).select(
        "store_id", "name", "isbn", "title", "quantity"
    )


def list_stock_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stock row with its unit price and line value."""
    shop = open_shop(spark, source)
    return skew_join(shop.stock(), shop.books("price"), "isbn", "left").select(
        "store_id", "isbn", "quantity", "price", line_value().alias("line_value")
    )


def units_per_store_and_format(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units in stock by store and format. Unmatched books are grouped under a null format."""
    shop = open_shop(spark, source)
    return (
        skew_join(shop.stock(), shop.books("format"), "isbn", "left")
        .groupBy("store_id", "format")
        .agg(F.sum("quantity").alias("units"))
    )


def counted_titles_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """Count each store's listed titles and those with a non-null quantity."""
    shop = open_shop(spark, source)
    counts = (
        shop.stock()
        .groupBy("store_id")
        .agg(count("isbn").alias("titles"), count("quantity").alias("counted_titles"))
    )
    return (
        shop.stores()
        .join(counts, "store_id", "left")
        .select("store_id", *coalesce_to_zero("titles", "counted_titles"))
    )
