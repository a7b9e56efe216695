"""The five staff-facing reports, with Swedish column labels and formatted values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, expr

from shelfworks.defaults import AS_OF
from shelfworks.functions import display
from shelfworks.functions.money import line_value
from shelfworks.functions.text import full_name
from shelfworks.operators.joins import skew_join
from shelfworks.reports import figures
from shelfworks.session import CATALOG_LOCK
from shelfworks.sources.shop import Shop, Source, open_shop


def titles_per_author(
    spark: SparkSession, source: Source, as_of: date | None = AS_OF
) -> DataFrame:
    """Return each author's age, number of stocked titles and stock value."""
    return _format_author_report(
        figures.aggregate_stock_by_author(spark, source, as_of)
    )


def leading_author_lines(
    spark: SparkSession, source: Source, as_of: date | None = AS_OF, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` rows of the author report with the highest stock value."""
    ranked = figures.aggregate_stock_by_author(spark, source, as_of).orderBy(
        desc_nulls_last("stock_value"), *figures.AUTHOR_GROUP_KEY
    )
    return _format_author_report(ranked.limit(top_n))


def _format_author_report(authors: DataFrame) -> DataFrame:
    return authors.select(
        full_name().alias("Namn"),
        expr(display.age("age", "date_of_death")).alias("Ålder"),
        col("titles").alias("Titlar"),
        expr(display.money("stock_value")).alias("Lagervärde (SEK)"),
    )


def store_inventory_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's title count, total units and stock value."""
    return _format_store_report(figures.aggregate_stock_by_store(spark, source))


def _format_store_report(stores: DataFrame) -> DataFrame:
    return stores.select(
        col("name").alias("Namn"),
        col("titles").alias("Titlar"),
        expr(display.units("units")).alias("Totalt i lager"),
        expr(display.money("stock_value")).alias("Lagervärde (SEK)"),
    )


def store_inventory_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity, price and stock value of each title in each store."""
    details = figures.store_detail_rows(spark, source).withColumn(
        "stock_value", line_value()
    )
    return details.select(
        col("store_id").alias("Butik ID"),
        col("name").alias("Butik"),
        col("title").alias("Titel"),
        expr(display.units("quantity")).alias("Antal i lager"),
        expr(display.money("price")).alias("Pris (SEK)"),
        expr(display.money("stock_value")).alias("Lagervärde (SEK)"),
    )


def book_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the book catalogue with genres, mean ratings, physical details and publishers."""
    mean = figures.decimal_mean(col("rating_sum"), col("ratings"))
    entries = figures.build_catalogue_entries(spark, source).withColumn(
        "mean_rating", mean
    )
    return entries.select(
        col("title").alias("Titel"),
        col("genres").alias("Genre"),
        expr(display.rating("mean_rating")).alias("Betyg"),
        col("format").alias("Format"),
        col("dimensions").alias("Dimensioner"),
        expr(display.weight("weight")).alias("Vikt"),
        expr(display.money("price")).alias("Pris (SEK)"),
        col("publishers").alias("Förlag"),
        col("release_date").alias("Utgivningsdatum"),
    )


def book_review_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per book and review, excluding reviews without a matching customer."""
    shop = open_shop(spark, source)
    # Join on the skewed keys (ISBN and customer ID) using narrow projections. Join the review
    # text last, on review ID, so it is shuffled only once.
    titles = shop.delivered("books").selectExpr("isbn13 AS isbn", "title")
    names = (
        shop.delivered("customers")
        .select("id", full_name())
        .toDF("customer_id", "reviewer")
    )
    reviewer_ids = shop.delivered("reviews").selectExpr(
        "id AS review_id", "customer_id"
    )
    reviews = shop.partitioned(reviews="id").reviews("rating", "text", "date_submitted")
    for lookup_df in (
        skew_join(reviewer_ids, names, "customer_id"),
        skew_join(shop.delivered("book_reviews"), titles, "isbn"),
    ):
        reviews = reviews.join(
            lookup_df.repartition("review_id").distinct(), "review_id"
        )
    return reviews.select(
        col("title").alias("Bok"),
        col("rating").alias("Betyg"),
        col("text").alias("Recension"),
        col("reviewer").alias("Användare"),
        expr(display.time("date_submitted")).alias("Datum"),
    )


def register_view(name: str, report: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    with CATALOG_LOCK:
        report.createOrReplaceTempView(name)
        return report.sparkSession.table(name)


def register_report_views(
    shop: Shop, as_of: date | None = None, store_totals: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Create or replace temporary views for the five reports and return them keyed by name.

    A view is bound to the tables it was created from, so register it again after stock moves.
    Pass ``store_totals`` to reuse the shop's precomputed ``aggregate_stock_by_store`` result.
    """
    spark = shop.spark
    if store_totals is None:
        store_totals = figures.aggregate_stock_by_store(spark, shop)
    reports = {
        "titles_per_author": titles_per_author(spark, shop, as_of),
        "store_inventory_summary": _format_store_report(store_totals),
        "store_inventory_details": store_inventory_details(spark, shop),
        "book_summary": book_summary(spark, shop),
        "book_review_list": book_review_list(spark, shop),
    }
    return {name: register_view(name, report) for name, report in reports.items()}


def query_views(
    spark: SparkSession,
    source: Source,
    statement: str = "SELECT * FROM store_inventory_summary",
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Run a Spark SQL statement with the five reports registered as temporary views."""
    with CATALOG_LOCK:
        register_report_views(open_shop(spark, source), as_of)
        return spark.sql(statement)
