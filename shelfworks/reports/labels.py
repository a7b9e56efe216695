"""Display strings for shelf labels and the web shop, in the same formats as the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfworks.defaults import AS_OF
from shelfworks.functions import display
from shelfworks.reports import figures
from shelfworks.reports.listings import list_author_ages
from shelfworks.sources.shop import Source, open_shop

# Maps book columns to their Swedish headings.
BOOK_HEADINGS = {
    "isbn13": "ISBN",
    "title": "Titel",
    "format": "Format",
    "dimensions": "Dimensioner",
    "weight": "Vikt",
    "price": "Pris (SEK)",
    "release_date": "Utgivningsdatum",
}


def list_books_with_swedish_headings(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct books with raw values and columns renamed to the report headings."""
    books = open_shop(spark, source).delivered("books")
    return books.select(*BOOK_HEADINGS).distinct().withColumnsRenamed(BOOK_HEADINGS)


def format_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Format each book's price, e.g. ``1,234.50:-``."""
    books = open_shop(spark, source).books("price")
    return books.select("isbn", expr(display.money("price")).alias("label"))


def format_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Format each book's weight, e.g. ``410g``."""
    books = open_shop(spark, source).books("weight")
    return books.select("isbn", expr(display.weight("weight")).alias("label"))


def format_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Format each book's mean rating, e.g. ``4.3``, or a dash if it has no ratings."""
    shop = open_shop(spark, source)
    return (
        shop.books()
        .join(figures.aggregate_ratings(shop), "isbn", "left")
        .withColumn("mean", figures.decimal_mean(col("rating_sum"), col("ratings")))
        .select("isbn", expr(display.rating("mean")).alias("label"))
    )


def format_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Format each stock row's quantity, e.g. ``05 st``."""
    stock = open_shop(spark, source).stock()
    return stock.select(
        "store_id", "isbn", expr(display.units("quantity")).alias("label")
    )


def format_author_ages(
    spark: SparkSession, source: Source, as_of: date | None = AS_OF
) -> DataFrame:
    """Format each author's age, e.g. ``44 år`` or ``60 år (Död)``."""
    ages = list_author_ages(spark, source, as_of)
    return ages.select(
        "author_id", expr(display.age("age", "date_of_death")).alias("label")
    )


def format_review_times(spark: SparkSession, source: Source) -> DataFrame:
    """Format each review's submission time, e.g. ``09:07 - 3 maj 2024``."""
    reviews = open_shop(spark, source).reviews("date_submitted")
    return reviews.select(
        "review_id", expr(display.time("date_submitted")).alias("label")
    )
