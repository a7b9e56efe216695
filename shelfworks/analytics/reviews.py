"""Review analytics by book, genre and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, desc, expr, when

from shelfworks.analytics.facts import (
    genre_links,
    get_linked_ratings,
    filter_known_books,
)
from shelfworks.functions.aggregates import coalesce_to_zero
from shelfworks.functions.books import is_valid_rating
from shelfworks.functions.times import month_start
from shelfworks.operators.joins import skew_join
from shelfworks.operators.partners import CooccurrenceIndex
from shelfworks.operators.ranking import top_k
from shelfworks.schema import MAX_RATING, MIN_RATING
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop

# A book's score is a Bayesian average, with a prior of PRIOR_RATINGS ratings of PRIOR_MEAN.
PRIOR_RATINGS = 10
PRIOR_MEAN = 3

MIN_LIKED_RATING = 4
MOVING_WINDOW_MONTHS = 3

_RATING_SCALE = range(MIN_RATING, MAX_RATING + 1)


def book_rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each book's rating histogram, mean and median.

    The median is derived from the six bin counts to avoid collecting or sorting the ratings of
    heavily reviewed books.
    """
    shop = open_shop(spark, source)
    count_cols = [f"rated_{rating}" for rating in _RATING_SCALE]
    distribution = (
        get_linked_ratings(shop, "customer_id")
        .groupBy("isbn")
        .agg(
            count("*").alias("ratings"),
            avg("rating").alias("mean_rating"),
            count_if(col("customer_id").isNull()).alias("anonymous"),
            *[
                expr(f"count_if(rating = {rating}) AS rated_{rating}")
                for rating in _RATING_SCALE
            ],
        )
    )

    def get_rating_at(position: str) -> Column:
        when_clauses = (
            f"WHEN {' + '.join(count_cols[:num_bins])} >= {position} THEN {rating}"
            for num_bins, rating in enumerate(_RATING_SCALE, 1)
        )
        return expr(f"CASE {' '.join(when_clauses)} END")

    median = (
        get_rating_at("(ratings + 1) div 2") + get_rating_at("ratings div 2 + 1")
    ) / 2
    return (
        shop.books()
        .join(distribution.withColumn("median_rating", median), "isbn", "left")
        .fillna(0, subset=["ratings", "anonymous", *count_cols])
        .select(
            col("isbn").alias("isbn13"),
            "ratings",
            array(*count_cols).alias("rating_counts"),
            "mean_rating",
            "median_rating",
            "anonymous",
        )
    )


def top_rated_per_genre(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return each genre's top books by Bayesian average, so one high rating cannot dominate."""
    shop = open_shop(spark, source)
    score = (F.sum("rating") + PRIOR_RATINGS * PRIOR_MEAN) / (
        count("*") + PRIOR_RATINGS
    )
    book_scores = (
        get_linked_ratings(shop)
        .groupBy("isbn")
        .agg(count("*").alias("ratings"), score.alias("score"))
        .join(shop.books("title"), "isbn")
    )
    order_by = [desc("score"), desc("ratings"), "isbn"]
    return top_k(
        skew_join(genre_links(shop), book_scores, "isbn"), "genre_id", order_by, places
    ).select("genre_id", "place", "isbn", "title", "ratings", "score")


def monthly_genre_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly review count, mean rating and three-month moving average per genre."""
    shop = open_shop(spark, source)
    dated_ratings = get_linked_ratings(shop, "date_submitted").filter(
        "date_submitted IS NOT NULL"
    )
    monthly_totals = (
        skew_join(dated_ratings, genre_links(shop), "isbn")
        .withColumn("month_start", month_start("date_submitted"))
        .select("genre_id", "month_start", "review_id", "rating")
        .distinct()
        .groupBy("genre_id", "month_start")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("rating_sum"))
    )
    window = (
        Window.partitionBy("genre_id")
        .orderBy(expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(1 - MOVING_WINDOW_MONTHS, 0)
    )
    return monthly_totals.select(
        "genre_id",
        "month_start",
        "ratings",
        expr("rating_sum / ratings AS mean_rating"),
        (F.sum("rating_sum").over(window) / F.sum("ratings").over(window)).alias(
            "moving_mean"
        ),
    )


def customer_review_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each customer's review activity and top genre by number of books reviewed."""
    shop = open_shop(spark, source)
    reviews = shop.reviews("customer_id", "rating", "date_submitted").dropna(
        subset="customer_id"
    )
    activity = reviews.groupBy("customer_id").agg(
        count("*").alias("review_count"),
        avg(when(is_valid_rating(), col("rating"))).alias("mean_rating"),
        F.min("date_submitted").alias("first_review_at"),
        F.max("date_submitted").alias("last_review_at"),
    )
    reviewed_books = (
        skew_join(shop.delivered("book_reviews"), reviews, "review_id")
        .select("customer_id", "isbn")
        .distinct()
    )
    genre_counts = (
        skew_join(reviewed_books, genre_links(shop), "isbn")
        .groupBy("customer_id", "genre_id")
        .count()
    )
    top_genres = top_k(genre_counts, "customer_id", [desc("count"), "genre_id"], 1)
    profiles = shop.customers()
    for aggregate_df in (
        activity,
        reviewed_books.groupBy("customer_id").agg(count("*").alias("book_count")),
        top_genres.selectExpr("customer_id", "genre_id AS favourite_genre_id"),
    ):
        profiles = profiles.join(aggregate_df, "customer_id", "left")
    return profiles.select(
        "customer_id",
        *coalesce_to_zero("review_count", "book_count"),
        "mean_rating",
        "first_review_at",
        "last_review_at",
        "favourite_genre_id",
    )


def books_also_liked(spark: SparkSession, source: Source, places: int = 5) -> DataFrame:
    """Return each book's top related books by number of customers who liked both (minimum two)."""
    shop = open_shop(spark, source)
    positive_ratings = get_linked_ratings(shop, "customer_id").filter(
        col("rating") >= MIN_LIKED_RATING
    )
    likes = (
        filter_known_books(shop, positive_ratings)
        .select("isbn", "customer_id")
        .dropna()
        .distinct()
    )
    return (
        CooccurrenceIndex(materialize(likes), item="isbn", group="customer_id")
        .closest(places)
        .selectExpr(
            "item AS isbn", "place", "other AS other_isbn", "shared AS shared_fans"
        )
    )
