"""Assortment comparisons across stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from shelfworks.analytics.facts import holdings, filter_known_stores
from shelfworks.operators.joins import skew_join
from shelfworks.operators.overlap import count_overlaps
from shelfworks.operators.ranking import find_lowest_unused_ranks, with_row_number
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop


def store_assortment_gaps(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the most widely stocked books missing from each store."""
    shop = open_shop(spark, source)
    in_stock = holdings(shop)
    store_counts = in_stock.groupBy("isbn").agg(count("*").alias("breadth"))
    ranked = materialize(
        with_row_number(store_counts, [desc("breadth"), "isbn"], "rank")
    )
    ranked_stock = skew_join(
        filter_known_stores(shop, shop.delivered("stores_inventory")), ranked, "isbn"
    )
    gaps = find_lowest_unused_ranks(
        shop.stores(), ranked_stock.filter("quantity > 0"), "store_id", places
    )
    return gaps.join(ranked, "rank").select("store_id", "place", "isbn", "breadth")


def store_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise Jaccard similarity of store assortments to identify transfer partners."""
    shop = open_shop(spark, source)
    in_stock = filter_known_stores(
        shop, shop.delivered("stores_inventory").filter("quantity > 0")
    )
    overlaps = materialize(
        count_overlaps(in_stock, "store_id", "isbn", shop.stores().count())
    )
    title_counts = overlaps.filter("a = b").select("a", "shared")
    return (
        overlaps.filter("a < b")
        .join(title_counts.toDF("a", "titles_a"), "a")
        .join(title_counts.toDF("b", "titles_b"), "b")
        .selectExpr(
            "a AS store_a",
            "b AS store_b",
            "shared AS shared_titles",
            "shared / (titles_a + titles_b - shared) AS jaccard",
        )
    )
