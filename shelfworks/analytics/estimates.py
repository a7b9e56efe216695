"""Approximate analytics with known error bounds, using per-group sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from shelfworks.analytics.facts import genre_links, holdings, filter_known_stores
from shelfworks.defaults import SEED
from shelfworks.functions.money import line_value
from shelfworks.functions.times import month_start
from shelfworks.operators.joins import skew_join
from shelfworks.operators.ranking import stratified_sample
from shelfworks.sources.shop import Source, open_shop

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# This many counters keep the frequent-items count error below 0.1% of the total row count.
MAX_TRACKED_ITEMS = 4000


def approx_reviewers_per_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate yearly and cumulative distinct reviewer counts per genre."""
    shop = open_shop(spark, source)
    reviews = shop.reviews("customer_id", "date_submitted").dropna()
    book_reviews = skew_join(shop.delivered("book_reviews"), reviews, "review_id")
    yearly_sketches = (
        skew_join(book_reviews, genre_links(shop), "isbn")
        .groupBy("genre_id", year("date_submitted").alias("review_year"))
        .agg(hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("genre_id").orderBy("review_year")
    )
    return yearly_sketches.select(
        "genre_id",
        "review_year",
        hll_sketch_estimate("sketch").alias("reviewers"),
        hll_sketch_estimate(cumulative_sketch).alias("reviewers_to_date"),
    )


def approx_stock_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of stock line value per store."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        line_value(), list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        holdings(open_shop(spark, source), "price")
        .filter("price IS NOT NULL")
        .groupBy("store_id")
        .agg(count("*").alias("holdings"), estimates.alias("estimates"))
        .selectExpr(
            "store_id",
            "holdings",
            *[
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(percentiles)
            ],
        )
    )


def approx_most_requested_books(spark: SparkSession, source: Source) -> DataFrame:
    """Find books that account for roughly 1% or more of a month's transfer requests.

    Uses a frequent-items sketch with a 0.75% threshold. This leaves enough margin for sketch
    error to rule out false negatives above 1% and false positives below 0.5%.
    """
    min_share = 0.0075
    frequent_items = expr(
        f"approx_top_k(isbn, {int(1 / min_share) * 2}, {MAX_TRACKED_ITEMS})"
    )
    return (
        open_shop(spark, source)
        .requests("isbn", "requested_at")
        .dropna()
        .groupBy(month_start("requested_at").alias("month_start"))
        .agg(count("*").alias("all_requests"), frequent_items.alias("most"))
        .selectExpr("month_start", "all_requests", "inline(most) AS (isbn, requests)")
        .filter(col("requests") >= col("all_requests") * min_share)
        .drop("all_requests")
    )


def stocktake_sample(
    spark: SparkSession, source: Source, one_in: int = 20, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of each store's stock rows (5% by default) for a stocktake."""
    shop = open_shop(spark, source)
    sample_hash = xxhash64(lit(seed), "store_id", "isbn")
    sample = stratified_sample(
        filter_known_stores(shop, shop.stock()),
        "store_id",
        sample_hash,
        ["isbn"],
        one_in,
    )
    return sample.withColumnRenamed("group_rows", "store_rows")
