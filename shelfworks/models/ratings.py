"""Predicts ratings from customer and book offsets, or from review text."""

from __future__ import annotations

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    size,
)

from shelfworks.analytics.facts import get_linked_ratings
from shelfworks.functions.aggregates import total
from shelfworks.functions.books import is_valid_rating
from shelfworks.functions.text import words
from shelfworks.models.cut_offs import REVIEW_CUTOFF_DATE, submitted_before
from shelfworks.operators.joins import skew_join
from shelfworks.schema import MAX_RATING, MIN_RATING
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop

RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2

# Pseudo-count of zero-residual ratings that shrinks each offset toward 0.
OFFSET_DAMPING = 2

WORD_SMOOTHING = 1.0


def _clamp_rating(prediction: Column) -> Column:
    return greatest(least(prediction, lit(float(MAX_RATING))), lit(float(MIN_RATING)))


def predict_ratings(
    spark: SparkSession,
    source: Source,
    train_before: date = REVIEW_CUTOFF_DATE,
    sweeps: int = 2,
) -> DataFrame:
    """Predict the rating of each review on or after the cutoff from its customer and book.

    The model is the global mean plus an offset for the book and one for the customer, fitted by
    alternating ridge steps. Each step is one grouped sum, so hot keys such as the kiosk account or
    a bestseller add no cost beyond their row count. Unseen customers and books get a zero offset.
    """
    ratings = get_linked_ratings(
        open_shop(spark, source), "customer_id", "date_submitted"
    )
    examples = materialize(ratings.dropna())
    is_before_cutoff = submitted_before(train_before)
    training_df = examples.filter(is_before_cutoff)
    mean = training_df.agg(coalesce(avg("rating"), lit(RATING_MIDPOINT))).first()[0]

    def fit_offsets(key: str, df: DataFrame) -> DataFrame:
        residual = col("rating") - mean - col("offset")
        damped_mean = F.sum(residual) / (count("*") + OFFSET_DAMPING)
        return df.groupBy(key).agg(damped_mean.alias("offset"))

    book_offsets = fit_offsets("isbn", training_df.withColumn("offset", lit(0.0)))
    customer_offsets = fit_offsets(
        "customer_id", skew_join(training_df, book_offsets, "isbn")
    )
    for _ in range(sweeps - 1):
        book_offsets = fit_offsets(
            "isbn", skew_join(training_df, customer_offsets, "customer_id")
        )
        customer_offsets = fit_offsets(
            "customer_id", skew_join(training_df, book_offsets, "isbn")
        )

    scored = skew_join(
        examples.filter(~is_before_cutoff),
        book_offsets.toDF("isbn", "book"),
        "isbn",
        "left",
    )
    scored = skew_join(
        scored, customer_offsets.toDF("customer_id", "customer"), "customer_id", "left"
    )
    predicted = _clamp_rating(expr("coalesce(book, 0) + coalesce(customer, 0)") + mean)
    return scored.select(
        "review_id", "isbn", "customer_id", "rating", predicted.alias("predicted")
    )


def rating_from_text(
    spark: SparkSession, source: Source, train_before: date = REVIEW_CUTOFF_DATE
) -> DataFrame:
    """Predict a rating from text for each review that is new, undated or has no valid rating.

    Naive Bayes over the distinct words of the whole text gives each rating a probability, and the
    prediction is the expected rating. A text with only out-of-vocabulary words gets the training
    mean. The model is a table with one row per vocabulary word, applied with a join.
    """
    is_before_cutoff = submitted_before(train_before)
    reviews = materialize(
        open_shop(spark, source)
        .reviews("text", "rating", "date_submitted")
        .filter("trim(text) != ''")
        .select(
            "review_id",
            "rating",
            array_distinct(words("text")).alias("words"),
            coalesce(is_valid_rating() & is_before_cutoff, lit(False)).alias("trains"),
        )
    )
    training_df = reviews.filter("trains")
    scoring_df = reviews.filter("NOT trains")
    class_stats = (
        training_df.groupBy("rating").agg(count("*"), F.sum(size("words"))).collect()
    )
    if not class_stats:
        return scoring_df.select(
            "review_id", "rating", lit(RATING_MIDPOINT).alias("predicted")
        )

    word_counts = materialize(
        training_df.select("rating", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                expr(f"count_if(rating = {rating}) AS at_{rating}")
                for rating, *_ in class_stats
            )
        )
    )
    smoothing_total = WORD_SMOOTHING * max(word_counts.count(), 1)
    log_scores = {}
    for rating, num_reviews, total_words in sorted(class_stats):
        # Decimal sums are order-independent, so identical texts get identical predictions.
        log_likelihood = F.log(
            (col(f"at_{rating}") + WORD_SMOOTHING) / (total_words + smoothing_total)
        )
        log_scores[rating] = total(log_likelihood.cast("decimal(8,5)")).cast(
            "double"
        ) + log(num_reviews)
    max_score = array_max(array(*log_scores.values()))
    weights = {rating: exp(score - max_score) for rating, score in log_scores.items()}
    expected = sum(rating * weight for rating, weight in weights.items()) / sum(
        weights.values()
    )
    review_words = scoring_df.select(
        "review_id", "rating", explode_outer("words").alias("word")
    )
    return (
        skew_join(review_words, word_counts, "word", "left")
        .groupBy("review_id", "rating")
        .agg(_clamp_rating(expected).alias("predicted"))
    )
