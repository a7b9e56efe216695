"""Metrics per book, store and author, kept numeric so they can be sorted and summed.

Large tables are aggregated to one row per book before joining a junction table, which avoids join
fan-out for books with many authors, stores and reviews.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, expr, size, try_divide

from shelfworks.defaults import AS_OF
from shelfworks.functions.aggregates import coalesce_to_zero, total
from shelfworks.functions.money import line_value
from shelfworks.functions.text import full_name
from shelfworks.functions.times import local_time, calendar_year_diff
from shelfworks.operators.joins import skew_join, union_all
from shelfworks.sources.shop import Shop, Source, open_shop

# The author report treats authors that match on these columns as one person, regardless of id.
AUTHOR_GROUP_KEY = ("first_name", "last_name", "date_of_birth", "date_of_death")

# Books that match on these columns and on their term lists form one catalogue entry.
CATALOGUE_GROUP_KEY = (
    "title",
    "format",
    "dimensions",
    "weight",
    "price",
    "release_date",
)

# The detail report deduplicates stock rows on these columns.
DETAIL_GROUP_KEY = ("title", "price", "store_id", "quantity")


def author_age_expr(as_of: date | None) -> Column:
    """Return calendar years from birth to death or ``as_of``; may exceed the true age by one."""
    end_date = coalesce("date_of_death", local_time(as_of).cast("date"))
    return calendar_year_diff("date_of_birth", end_date)


def repartition_by_isbn(shop: Shop) -> Shop:
    """Repartition books and stock by ISBN. A book has at most one stock row per store."""
    return shop.partitioned(books="isbn13", stores_inventory="isbn")


def sum_units_by_isbn(stock: DataFrame) -> DataFrame:
    return stock.groupBy("isbn").agg(F.sum("quantity").alias("units"))


def stock_per_book(spark: SparkSession, source: Source) -> DataFrame:
    """Return units and stock value across all stores for each known book with a stock row."""
    shop = repartition_by_isbn(open_shop(spark, source))
    books = sum_units_by_isbn(shop.stock()).join(shop.books("price"), "isbn")
    return books.select("isbn", "units", line_value("units").alias("stock_value"))


def aggregate_stock_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's stock row count, units and stock value; empty sums are null."""
    shop = repartition_by_isbn(open_shop(spark, source))
    totals = (
        shop.stock()
        .join(shop.books("price"), "isbn", "left")
        .groupBy("store_id")
        .agg(
            count("*").alias("titles"),
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("stock_value"),
        )
    )
    return (
        shop.stores("name")
        .join(totals, "store_id", "left")
        .select("store_id", "name", *coalesce_to_zero("titles"), "units", "stock_value")
    )


def aggregate_stock_by_author(
    spark: SparkSession, source: Source, as_of: date | None = AS_OF
) -> DataFrame:
    """Return age, stocked titles and stock value for each author who has a book with a stock row.

    Each co-author is credited with a book's full value. A book linked to two ids of the same person
    counts as one title, but its value counts twice.
    """
    shop = open_shop(spark, source)
    links = shop.delivered("book_authors")
    authors = shop.delivered("authors").selectExpr("id AS author_id", *AUTHOR_GROUP_KEY)
    # The first aggregation deduplicates links and authors by counting distinct author ids per book.
    book_value = F.max("stock_value") * size(collect_set("author_id"))
    return (
        skew_join(links.join(stock_per_book(spark, shop), "isbn"), authors, "author_id")
        .groupBy(*AUTHOR_GROUP_KEY, "isbn")
        .agg(book_value.alias("stock_value"))
        .groupBy(*AUTHOR_GROUP_KEY)
        .agg(count("*").alias("titles"), F.sum("stock_value").alias("stock_value"))
        .withColumn("age", author_age_expr(as_of))
    )


def store_detail_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's distinct combinations of title, price and quantity.

    Editions that match on all three are deduplicated. A store without stock gets one row of nulls.
    """
    shop = open_shop(spark, source)
    books = shop.delivered("books").selectExpr("isbn13 AS isbn", "title", "price")
    # Range partitioning co-locates a title's rows for compression but still splits skewed titles.
    stock_lines = (
        skew_join(shop.delivered("stores_inventory"), books, "isbn", "left")
        .select("store_id", "title", "price", "quantity")
        .repartitionByRange(*DETAIL_GROUP_KEY)
        .distinct()
    )
    return outer_join_stores(shop, stock_lines).select(
        "store_id", "name", "title", "price", "quantity"
    )


def outer_join_stores(shop: Shop, stock_lines: DataFrame) -> DataFrame:
    """Left-join stores and their names to ``stock_lines``, which must cover the full inventory.

    Spark cannot split skewed partitions on the nullable side of an outer join, so all warehouse
    rows would go to one task. Instead, use an inner join and union in the stores without stock.
    """
    stores = shop.stores("name")
    stocked_store_ids = shop.delivered("stores_inventory").select("store_id").distinct()
    empty_stores = stores.join(stocked_store_ids, "store_id", "left_anti")
    return union_all([skew_join(stock_lines, stores, "store_id"), empty_stores])


def collect_term_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate genre and publisher names in id order for each ISBN with a known term."""
    shop = open_shop(spark, source)

    def concat_term_names(kind: str) -> Column:
        return expr(
            f"listagg(CASE WHEN kind = '{kind}' THEN name END, ', ') "
            "WITHIN GROUP (ORDER BY term_id)"
        )

    return (
        skew_join(shop.delivered("book_terms"), shop.terms("kind", "name"), "term_id")
        .repartition("isbn")
        .distinct()
        .groupBy("isbn")
        .agg(
            concat_term_names("genre").alias("genres"),
            concat_term_names("publisher").alias("publishers"),
        )
    )


def aggregate_ratings(shop: Shop) -> DataFrame:
    """Return the sum and count of raw ratings from known reviews for each ISBN."""
    ratings = shop.delivered("reviews").selectExpr("id AS review_id", "rating")
    return (
        skew_join(shop.delivered("book_reviews"), ratings, "review_id")
        .distinct()
        .groupBy("isbn")
        .agg(F.sum("rating").alias("rating_sum"), count("rating").alias("ratings"))
    )


def decimal_mean(rating_sum: Column, rating_count: Column) -> Column:
    """Compute the mean as a decimal, so halfway values such as 4.25 round correctly."""
    return try_divide(rating_sum.cast("decimal(20,0)"), rating_count)


def build_catalogue_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Build the catalogue with term lists and rating totals, pooling reviews of matching books."""
    shop = repartition_by_isbn(open_shop(spark, source))
    return (
        shop.books(*CATALOGUE_GROUP_KEY)
        .join(collect_term_lists(spark, shop), "isbn", "left")
        .join(aggregate_ratings(shop), "isbn", "left")
        .groupBy(*CATALOGUE_GROUP_KEY, "genres", "publishers")
        .agg(F.sum("rating_sum").alias("rating_sum"), total("ratings").alias("ratings"))
    )


def with_reviewer_name(shop: Shop, reviews: DataFrame) -> DataFrame:
    """Add the customer's name as ``reviewer``, dropping reviews without a known customer."""
    customers = shop.customers("first_name", "last_name")
    names = customers.select("customer_id", full_name().alias("reviewer"))
    return skew_join(reviews, names, "customer_id")
