"""Streaming jobs that ingest reviews, aggregate book ratings and publish reviews by book."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfworks.feed.lines import parse_lines_for_table
from shelfworks.functions.books import is_valid_rating
from shelfworks.integrity.rules import (
    any_violation_sql,
    get_row_rules,
    lookup_foreign_keys,
)
from shelfworks.operators.joins import flag_matches, skew_join, seek, union_all
from shelfworks.reports.figures import with_reviewer_name
from shelfworks.schema import BOOK_REVIEWS, INSERT_FEED, REVIEWS, Table
from shelfworks.session import run_concurrently
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output
from shelfworks.streaming.inbox import backfill
from shelfworks.streaming.results import MicroBatch, start_stream

LINE_STATUSES = Table.of(
    "verdicts", ["line_id"], "line_id bigint, review_id bigint, status string"
)
QUARANTINE = Table.of("quarantine", ["line_id"], f"{INSERT_FEED.ddl}, status string")
RATINGS = Table.of(
    "book_ratings",
    ["isbn"],
    "isbn string, ratings bigint, mean_rating double, latest_at timestamp_ntz, rating_sum bigint",
)
PUBLISHED_REVIEWS = Table.of(
    "published_reviews",
    BOOK_REVIEWS.key,
    "isbn string, review_id bigint, title string, rating int, date_submitted timestamp_ntz, "
    "reviewer string",
)
PENDING_LINKS = Table("waiting_links", BOOK_REVIEWS.key, BOOK_REVIEWS.fields)
_ARRIVED_REVIEWS = Table.of(
    "arrived_reviews",
    ["review_id"],
    "review_id bigint, customer_id bigint, rating int, date_submitted timestamp_ntz",
)
_ARRIVALS = Table.of(
    "arrivals", BOOK_REVIEWS.key, f"isbn string, {_ARRIVED_REVIEWS.ddl}"
)


def _select_review_metadata(reviews: DataFrame) -> DataFrame:
    return reviews.withColumnRenamed("id", "review_id").select(
        *_ARRIVED_REVIEWS.columns
    )


def validate_review_lines(
    shop: Shop, lines: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Add a ``status`` to each parsed review line, as if the lines were inserted sequentially.

    Lines depend on each other only through the primary key: the first valid line per id wins.
    """
    lines = materialize(lines)
    parents = shop.limited_to(customers=lines.select("customer_id"))
    lines, orphan_rules = lookup_foreign_keys(lines, REVIEWS, parents.keys)
    is_invalid = any_violation_sql(get_row_rules(REVIEWS))
    is_orphan = any_violation_sql(orphan_rules)
    valid_lines = lines.filter(
        f"problem IS NULL AND NOT {is_invalid} AND NOT {is_orphan}"
    )
    conflicting_ids = seek(existing_ids, lines.select("id"))
    first_occurrences = (
        union_all(
            [
                valid_lines.select("id", "line_id"),
                conflicting_ids.withColumn("stored", lit(True)),
            ]
        )
        .groupBy("id")
        .agg(F.min("line_id").alias("taken_by"), bool_or("stored").alias("stored"))
    )
    status = (
        when(expr("problem IS NOT NULL"), "unreadable")
        .when(expr(is_invalid), "invalid")
        .when(expr("stored OR taken_by < line_id"), "duplicate_key")
        .when(expr(is_orphan), "orphan")
        .otherwise("inserted")
    )
    return skew_join(lines, first_occurrences, "id", "left").withColumn(
        "status", status
    )


def start_review_inserts(
    shop: Shop, feed: DataFrame, output: Output, every: str | None = None
) -> StreamingQuery:
    """Validate each review line, appending to ``REVIEWS``, ``QUARANTINE`` and ``LINE_STATUSES``."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        lines = parse_lines_for_table(batch.unseen(batch_df, LINE_STATUSES), REVIEWS)
        existing_ids = union_all(
            [shop.delivered("reviews"), batch.before.appended(REVIEWS)]
        ).select("id")
        validated = materialize(validate_review_lines(shop, lines, existing_ids))
        appends = [
            (REVIEWS, validated.filter("status = 'inserted'")),
            (QUARANTINE, validated.filter("status != 'inserted'")),
            (
                LINE_STATUSES,
                validated.withColumn(
                    "review_id", expr("if(problem IS NULL, id, NULL)")
                ),
            ),
        ]
        run_concurrently(shop.spark, (partial(batch.append, *args) for args in appends))

    return start_stream(
        feed.filter("target_table = 'reviews'"), process_batch, output, every
    )


def start_book_ratings(
    shop: Shop, reviews: DataFrame, output: Output, every: str | None = None
) -> StreamingQuery:
    """Update ``RATINGS`` incrementally, upserting only the books reviewed in each batch."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_reviews = materialize(batch_df)
        links = seek(
            shop.delivered("book_reviews"), new_reviews.select("review_id")
        ).distinct()
        batch_totals = materialize(
            skew_join(links, new_reviews, "review_id")
            .groupBy("isbn")
            .agg(
                count("*").alias("ratings"),
                F.sum("rating").alias("rating_sum"),
                F.max("date_submitted").alias("latest_at"),
            )
        )
        isbns = batch_totals.select("isbn")
        batch_totals = batch_totals.join(
            shop.limited_to(books=isbns).books(), "isbn", "left_semi"
        )
        totals = (
            union_all([batch_totals, batch.before.current(RATINGS, matching=isbns)])
            .groupBy("isbn")
            .agg(
                F.sum("ratings").alias("ratings"),
                F.sum("rating_sum").alias("rating_sum"),
                F.max("latest_at").alias("latest_at"),
            )
        )
        batch.upsert(
            RATINGS, totals.withColumn("mean_rating", expr("rating_sum / ratings"))
        )

    rated_reviews = (
        _select_review_metadata(reviews)
        .filter(is_valid_rating())
        .dropDuplicates(["review_id"])
    )
    return start_stream(rated_reviews, process_batch, output, every)


def start_review_links(
    shop: Shop,
    reviews: DataFrame,
    links: DataFrame,
    output: Output,
    every: str | None = None,
) -> StreamingQuery:
    """Append each review to ``PUBLISHED_REVIEWS`` once both it and its book link have arrived.

    Either may be arbitrarily late. A stream-stream join would keep every link in state forever,
    with all links for a review in one task; here a link is pending only until its review arrives.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_rows = batch.append(_ARRIVALS, batch_df)
        new_reviews = new_rows.filter("isbn IS NULL")
        new_links = new_rows.filter("isbn IS NOT NULL")
        pending_links = batch.before.current(
            PENDING_LINKS, matching=new_reviews.select("review_id")
        )
        previous_rows = batch.before.appended(
            _ARRIVALS, matching=new_links.select("review_id")
        )
        candidate_links = union_all(
            links.selectExpr("isbn", "review_id", f"{links is pending_links} AS waited")
            for links in (new_links, pending_links)
        )
        candidate_reviews = union_all(
            [new_reviews, previous_rows.filter("isbn IS NULL")]
        ).drop("isbn")
        flagged_links = materialize(
            flag_matches(candidate_links, candidate_reviews, "review_id", "met")
        )
        # Add unmatched new links to the pending table, and delete pending links that now match.
        pending_changes = flagged_links.filter("met = waited").withColumnRenamed(
            "met", "deleted"
        )
        writes = [
            partial(
                batch.append,
                PUBLISHED_REVIEWS,
                _with_title_and_reviewer(shop, flagged_links.filter("met")),
            ),
            partial(batch.upsert, PENDING_LINKS, pending_changes),
        ]
        run_concurrently(shop.spark, writes)

    # Union both feeds into one stream, in which review rows have a null ISBN.
    combined_stream = union_all(
        [_select_review_metadata(reviews), links]
    ).dropDuplicates(["review_id", "isbn"])
    return start_stream(combined_stream, process_batch, output, every)


def _with_title_and_reviewer(shop: Shop, book_reviews: DataFrame) -> DataFrame:
    shop = shop.limited_to(
        books=book_reviews.select("isbn"), customers=book_reviews.select("customer_id")
    )
    return skew_join(
        with_reviewer_name(shop, book_reviews), shop.books("title"), "isbn"
    )


def insert_reviews_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stream the stored insert feed and return the status of every line targeting ``reviews``."""
    shop = open_shop(spark, source)
    start_query = partial(start_review_inserts, shop)
    return backfill(shop, start_query, {"insert_feed": "line_id"}, output).appended(
        LINE_STATUSES
    )


def book_ratings_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stream the stored reviews and return each book's rating count, mean and latest timestamp."""
    shop = open_shop(spark, source)
    results = backfill(
        shop, partial(start_book_ratings, shop), {"reviews": "id"}, output
    )
    return results.current(RATINGS).drop("rating_sum")


def review_links_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stream the stored reviews and links, and return the published reviews for each book."""
    shop = open_shop(spark, source)
    sort_keys = {"reviews": "id", "book_reviews": "review_id"}
    return backfill(
        shop, partial(start_review_links, shop), sort_keys, output
    ).appended(PUBLISHED_REVIEWS)
