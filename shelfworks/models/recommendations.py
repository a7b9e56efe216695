"""Recommends popular books, weighted by each customer's genre preferences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
)

from shelfworks.analytics.facts import genre_links
from shelfworks.models.cut_offs import REVIEW_CUTOFF_DATE, submitted_before
from shelfworks.operators.joins import filter_by_keys, skew_join
from shelfworks.operators.ranking import (
    find_lowest_unused_ranks,
    with_row_number,
    top_k,
)
from shelfworks.session import estimate_num_partitions
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop

# Smooths a customer's preferences with this many pseudo-reviews from the global distribution.
PREFERENCE_DAMPING = 2


def get_review_history(shop: Shop, before: date) -> DataFrame:
    """Return distinct (customer, ISBN) pairs for reviews by known customers before a date."""
    reviews = shop.delivered("reviews").filter(submitted_before(before))
    reviews = reviews.selectExpr("id AS review_id", "customer_id").distinct()
    pairs = skew_join(shop.delivered("book_reviews"), reviews, "review_id").select(
        "customer_id", "isbn"
    )
    return skew_join(pairs, shop.customers(), "customer_id", "left_semi").distinct()


def _get_book_sections(shop: Shop) -> DataFrame:
    """Return the rarest (most informative) genre as ``section`` for each book that has a genre."""
    links = genre_links(shop)
    rarest_genre = (
        min_by("genre_id", struct("count", "genre_id")).cast("string").alias("section")
    )
    return (
        skew_join(links, links.groupBy("genre_id").count(), "genre_id")
        .groupBy("isbn")
        .agg(rarest_genre)
    )


def recommend_books(
    spark: SparkSession,
    source: Source,
    train_before: date = REVIEW_CUTOFF_DATE,
    places: int = 10,
) -> DataFrame:
    """For each customer with review history, recommend in-stock books they have not reviewed.

    The score is the probability that the customer picks the book's section next, times the book's
    share of that section's readers. Books without a genre form their own section. The top results
    are exact without a cross join: each is among the most popular books the customer has not
    reviewed, either overall or within a section in their history.
    """
    shop = open_shop(spark, source)
    sections = materialize(_get_book_sections(shop))

    def with_section(books: DataFrame) -> DataFrame:
        return skew_join(books, sections, "isbn", "left").fillna({"section": "none"})

    def explode_charts(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(section, 'overall')) AS chart")

    history = materialize(with_section(get_review_history(shop, train_before)))

    def count_reviews_by(*keys: str, name: str) -> DataFrame:
        return history.groupBy(*keys).agg(count("*").alias(name))

    in_stock = (
        shop.delivered("stores_inventory")
        .filter("quantity > 0")
        .select("isbn")
        .distinct()
    )
    available = with_section(shop.books().join(in_stock, "isbn", "left_semi"))
    available = available.join(
        count_reviews_by("isbn", name="readers"), "isbn", "left"
    ).fillna(0)
    popularity_order = [desc("readers"), "isbn"]
    charts = materialize(
        with_row_number(
            explode_charts(available), popularity_order, "rank", by=["chart"]
        )
    )

    section_counts = map_from_entries(collect_list(struct("section", "own_here")))
    customer_profiles = materialize(
        count_reviews_by("customer_id", "section", name="own_here")
        .groupBy("customer_id")
        .agg(F.sum("own_here").alias("own"), section_counts.alias("own_in"))
    )
    customer_charts = customer_profiles.selectExpr(
        "customer_id", "explode(array_append(map_keys(own_in), 'overall')) AS chart"
    )
    # Candidate ranks never exceed own + places, so reviewed books ranked beyond that can be pruned.
    reviewed = skew_join(
        history.drop("section"), customer_profiles.drop("own_in"), "customer_id"
    )
    used_ranks = skew_join(reviewed, charts, "isbn").filter(f"rank <= own + {places}")
    used_ranks = materialize(used_ranks.select("customer_id", "chart", "rank"))

    # Keep candidates partitioned by customer; only the few books they reference need to be moved.
    num_reviews = history.count()
    num_partitions = estimate_num_partitions(
        spark, (num_reviews + customer_profiles.count()) * places
    )
    candidates = find_lowest_unused_ranks(
        customer_charts, used_ranks, ["customer_id", "chart"], places, num_partitions
    )
    candidate_books = filter_by_keys(charts, candidates.select("chart", "rank"))
    candidate_books = materialize(
        skew_join(
            candidate_books, count_reviews_by("section", name="here"), "section", "left"
        )
    )
    candidates = candidates.join(customer_profiles.hint("shuffle_hash"), "customer_id")
    scored = skew_join(candidates, candidate_books, ["chart", "rank"])
    scored = scored.withColumn("own_here", try_element_at("own_in", "section"))
    scored = scored.fillna(0, ["own_here", "here"])

    prior = (col("here") + 1) / (num_reviews + 1)
    preference = (col("own_here") + PREFERENCE_DAMPING * prior) / (
        col("own") + PREFERENCE_DAMPING
    )
    scored = scored.withColumn("score", preference * expr("(readers + 1) / (here + 1)"))
    scored = scored.select("customer_id", "isbn", "score").distinct()
    return top_k(scored, "customer_id", [desc("score"), "isbn"], places).select(
        "customer_id", "place", "isbn", "score"
    )
