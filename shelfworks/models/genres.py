"""Predicts the genres of books from their titles and authors.

The model is naive Bayes with title words and author ids as features (the ``clue`` column). It has
a feature for every author and so grows with the catalogue, which is why it is joined as a table
rather than broadcast as a vector. Only observed (feature, genre) pairs are stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, explode, expr, lit

from shelfworks.analytics.facts import genre_links
from shelfworks.functions.text import words
from shelfworks.models.cut_offs import BOOK_CUTOFF_DATE, released_before
from shelfworks.operators.joins import flag_matches, skew_join, union_all
from shelfworks.operators.ranking import top_k
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop

# Pseudo-counts, in books, that smooth each feature's genre distribution toward the genre priors.
WORD_SMOOTHING = 20
AUTHOR_SMOOTHING = 1


def _extract_features(shop: Shop, books: DataFrame) -> DataFrame:
    """Return each book's distinct features. Author ids get a # prefix to avoid matching words."""
    title_words = books.select(
        "isbn",
        explode(array_distinct(words("title"))).alias("clue"),
        lit(WORD_SMOOTHING).alias("smoothing"),
    )
    author_links = skew_join(
        shop.table("book_authors"), books.select("isbn"), "isbn", "left_semi"
    )
    return title_words.union(
        author_links.select(
            "isbn", expr("concat('#', author_id)"), lit(AUTHOR_SMOOTHING)
        )
    )


def _compute_genre_priors(labels: DataFrame) -> DataFrame:
    counts = materialize(labels.groupBy("genre_id").count())
    prior = col("count") / counts.agg(F.sum("count")).scalar()
    return counts.select("genre_id", prior.alias("share"))


def _compute_feature_weights(
    features: DataFrame, genres: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute each (feature, genre) weight, as a decimal so that sums are order-independent."""
    pair_counts = (
        skew_join(features, genres, "isbn")
        .groupBy("clue", "smoothing", "genre_id")
        .count()
    )
    return skew_join(pair_counts, priors, "genre_id").selectExpr(
        "clue",
        "genre_id",
        "CAST(log1p(count / (smoothing * share)) AS decimal(8,5)) AS evidence",
    )


def suggest_genres(
    spark: SparkSession, source: Source, train_before: date = BOOK_CUTOFF_DATE
) -> DataFrame:
    """Suggest a genre for each new, undated or unlabelled book from its title words and authors."""
    shop = open_shop(spark, source)
    genres = materialize(genre_links(shop))
    labelled_isbns = genres.select("isbn").distinct()
    books = flag_matches(
        shop.books("title", "release_date"), labelled_isbns, "isbn", "has_genre"
    )
    books = materialize(books)
    is_training = col("has_genre") & released_before(train_before)
    training_df = books.filter(is_training)
    scoring_df = books.filter(~is_training)

    priors = _compute_genre_priors(skew_join(genres, training_df, "isbn", "left_semi"))
    weights = _compute_feature_weights(
        _extract_features(shop, training_df), genres, priors
    )

    # Among genres with no matching features, only the one with the highest prior can rank first.
    default_genre = (
        priors.orderBy(desc("share"), "genre_id").limit(1).select("genre_id").scalar()
    )
    fallback = scoring_df.select(
        "isbn", default_genre.alias("genre_id"), lit(0).alias("evidence")
    )
    scores = (
        union_all(
            [skew_join(_extract_features(shop, scoring_df), weights, "clue"), fallback]
        )
        .groupBy("isbn", "genre_id")
        .agg(F.sum("evidence").alias("evidence"))
    )
    posterior_order = [expr("evidence + ln(share)").desc(), "genre_id"]
    predictions = top_k(
        skew_join(scores, priors, "genre_id"), "isbn", posterior_order, 1
    )
    return scoring_df.join(predictions, "isbn", "left").selectExpr(
        "isbn AS isbn13", "has_genre", "genre_id"
    )
