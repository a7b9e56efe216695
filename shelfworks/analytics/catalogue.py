"""Catalogue analytics at book, work, genre or publisher grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    lit,
    named_struct,
    sort_array,
    struct,
    when,
)

from shelfworks.analytics.facts import get_linked_ratings, filter_known_books
from shelfworks.functions.aggregates import coalesce_to_zero, set_fingerprint
from shelfworks.functions.books import is_valid_rating
from shelfworks.functions.money import line_value
from shelfworks.functions.text import full_name, normalize_title
from shelfworks.operators.joins import skew_join
from shelfworks.operators.ranking import top_k
from shelfworks.reports.figures import sum_units_by_isbn
from shelfworks.sources import files
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output, SnapshotFolder

REVIEWS_PER_PAGE = 3


def _aggregate_ratings_by(
    shop: Shop, book_groups: DataFrame, group_col: str
) -> DataFrame:
    """Compute the rating count and mean per ``group_col``, deduplicating reviews in each group."""
    return (
        skew_join(
            get_linked_ratings(shop), book_groups.select("isbn", group_col), "isbn"
        )
        .select(group_col, "review_id", "rating")
        .distinct()
        .groupBy(group_col)
        .agg(count("*").alias("ratings"), avg("rating").alias("mean_rating"))
    )


def editions_per_work(spark: SparkSession, source: Source) -> DataFrame:
    """Return works with multiple editions, with ratings aggregated across editions.

    Editions are grouped into works by title (ignoring case and whitespace) and author set.
    """
    shop = open_shop(spark, source)
    book_authors = shop.table("book_authors")
    author_fingerprints = book_authors.groupBy("isbn").agg(
        set_fingerprint("author_id").alias("writers")
    )
    editions = (
        shop.books("title", "release_date")
        .withColumn("title", normalize_title("title"))
        .filter("title != ''")
        .join(author_fingerprints, "isbn")
    )
    works = (
        editions.groupBy("title", "writers")
        .agg(
            F.min("isbn").alias("work_isbn"),
            count("*").alias("editions"),
            F.min("release_date").alias("first_release"),
        )
        .filter("editions > 1")
    )
    ratings = _aggregate_ratings_by(
        shop, skew_join(editions, works, ["title", "writers"]), "work_isbn"
    )
    return works.join(ratings, "work_isbn", "left").select(
        "work_isbn",
        "editions",
        "first_release",
        *coalesce_to_zero("ratings"),
        "mean_rating",
    )


def genre_publisher_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate titles, stock and ratings per genre and publisher.

    A book is counted under each of its terms.
    """
    shop = open_shop(spark, source)
    links = shop.table("book_terms")
    units = sum_units_by_isbn(shop.stock())
    stock = (
        skew_join(links, shop.books("price").join(units, "isbn", "left"), "isbn")
        .groupBy("term_id")
        .agg(
            count("*").alias("titles"),
            F.sum("units").alias("units"),
            F.sum(line_value("units")).alias("stock_value"),
        )
    )
    metric_cols = coalesce_to_zero("titles", "units", "stock_value", "ratings")
    return (
        shop.terms("kind", "name")
        .join(stock, "term_id", "left")
        .join(
            _aggregate_ratings_by(shop, filter_known_books(shop, links), "term_id"),
            "term_id",
            "left",
        )
        .select("term_id", "kind", "name", *metric_cols, "mean_rating")
    )


def book_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Return each book's units in stock, store and city counts, and top store by quantity."""
    shop = open_shop(spark, source)
    in_stock = skew_join(
        shop.stock().filter("quantity > 0"), shop.stores("city"), "store_id"
    )
    top_store = F.min(struct((-col("quantity")).alias("rank"), "store_id", "quantity"))
    availability = in_stock.groupBy("isbn").agg(
        count("*").alias("store_count"),
        count_distinct("city").alias("city_count"),
        F.sum("quantity").alias("units"),
        top_store.alias("fullest"),
    )
    return (
        shop.books()
        .join(availability, "isbn", "left")
        .select(
            col("isbn").alias("isbn13"),
            *coalesce_to_zero("store_count", "city_count", "units"),
            col("fullest.store_id").alias("top_store_id"),
            col("fullest.quantity").alias("top_quantity"),
        )
    )


def unstocked_books(spark: SparkSession, source: Source) -> DataFrame:
    """List books that no store has in stock, with request and review counts to guide purchasing."""
    shop = open_shop(spark, source)
    state_expr = (
        when(F.max("quantity") > 0, "in_stock")
        .when(count("quantity") < count("*"), "uncounted")
        .otherwise("sold_out")
    )
    stock_states = (
        shop.delivered("stores_inventory")
        .groupBy("isbn")
        .agg(state_expr.alias("stock_state"))
    )
    request_counts = (
        shop.requests("isbn").groupBy("isbn").agg(count("*").alias("requests"))
    )
    review_counts = (
        shop.table("book_reviews").groupBy("isbn").agg(count("*").alias("review_links"))
    )
    return (
        shop.books("title")
        .join(stock_states, "isbn", "left")
        .fillna({"stock_state": "never_listed"})
        .filter("stock_state != 'in_stock'")
        .join(request_counts, "isbn", "left")
        .join(review_counts, "isbn", "left")
        .withColumnRenamed("isbn", "isbn13")
        .select(
            "isbn13",
            "title",
            "stock_state",
            *coalesce_to_zero("requests", "review_links"),
        )
    )


def _collect_sorted_list(
    order_col: str, value_col: Column | str, condition: str = "true"
) -> Column:
    """Collect ``value_col`` from rows matching ``condition``, sorted by ``order_col``."""
    entry = when(
        expr(condition), named_struct(lit("at"), order_col, lit("value"), value_col)
    )
    return sort_array(collect_list(entry))["value"]


def book_pages(shop: Shop) -> DataFrame:
    """Build one nested, denormalized row per book for its product page in the web shop."""
    author_names = shop.authors("first_name", "last_name")
    book_authors = skew_join(shop.table("book_authors"), author_names, "author_id")
    terms = skew_join(
        shop.table("book_terms"), shop.terms("kind", "name").dropna(), "term_id"
    )
    reviews = skew_join(
        shop.table("book_reviews"),
        shop.reviews("rating", "date_submitted"),
        "review_id",
    )
    newest_first = [desc_nulls_last("date_submitted"), desc("review_id")]
    aggregate_dfs = [
        book_authors.groupBy("isbn").agg(
            _collect_sorted_list("author_id", full_name()).alias("authors")
        ),
        terms.groupBy("isbn").agg(
            _collect_sorted_list("term_id", "name", "kind = 'genre'").alias("genres"),
            _collect_sorted_list("term_id", "name", "kind = 'publisher'").alias(
                "publishers"
            ),
        ),
        reviews.filter(is_valid_rating())
        .groupBy("isbn")
        .agg(avg("rating").alias("mean_rating")),
        top_k(reviews, "isbn", newest_first, REVIEWS_PER_PAGE)
        .groupBy("isbn")
        .agg(_collect_sorted_list("place", "review_id").alias("latest_review_ids")),
        shop.stock()
        .filter("quantity > 0")
        .groupBy("isbn")
        .agg(count("*").alias("stores")),
    ]
    pages = shop.books("title")
    for aggregate_df in aggregate_dfs:
        pages = pages.join(aggregate_df, "isbn", "left")
    return pages.selectExpr(
        "isbn AS isbn13",
        "title",
        "coalesce(authors, array()) AS authors",
        "coalesce(genres, array()) AS genres",
        "coalesce(publishers, array()) AS publishers",
        "mean_rating",
        "coalesce(latest_review_ids, array()) AS latest_review_ids",
        "coalesce(stores, 0) AS stores_with_stock",
    )


def export_book_pages(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export one document per book as JSON Lines, then read back and return the output."""
    pages = book_pages(open_shop(spark, source))
    with SnapshotFolder(spark, output).create() as snapshot:
        output_path = snapshot.location("book_pages")
        pages.write.json(output_path, ignoreNullFields=False)
    return spark.read.json(
        files.escape_glob(output_path), pages.schema, mode="FAILFAST"
    )
