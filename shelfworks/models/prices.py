"""Predicts book prices from their physical attributes."""

from __future__ import annotations

from datetime import date
from math import inf

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, least, lit, log, when, year

from shelfworks.functions.books import litres
from shelfworks.functions.text import normalize_text
from shelfworks.models.cut_offs import BOOK_CUTOFF_DATE, released_before
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop

CATEGORICAL_FEATURES = ["format", "language"]
RIDGE_PENALTY = 1e-3


def _build_numeric_features(base_year: int) -> dict[str, Column]:
    """Build numeric features and ``has_*`` indicators, imputing 0 for null or non-finite values."""
    measures = {
        "log_pages": log("pages"),
        "log_weight": log("weight"),
        "log_volume": log(litres("dimensions")),
        "log_edition": log("edition"),
        "year": year("release_date") - base_year,
    }
    features = {}
    for name, measure in measures.items():
        is_finite = coalesce(F.abs(measure) < inf, lit(False))
        features[name] = when(is_finite, measure).otherwise(0.0)
        features[f"has_{name}"] = is_finite.cast("double")
    return features


def estimate_book_prices(
    spark: SparkSession,
    source: Source,
    train_before: date = BOOK_CUTOFF_DATE,
    slots: int = 512,
) -> DataFrame:
    """Estimate a price for each new, undated or unpriced book from its physical attributes.

    Format, language and size affect price multiplicatively, so the model is a ridge regression on
    log price. Estimates are clamped to the range of the training prices. Formats and languages are
    hashed into ``slots`` buckets, so the model has a fixed size regardless of their cardinality;
    values that collide share a weight.
    """
    numeric_features = _build_numeric_features(train_before.year)
    books = materialize(
        open_shop(spark, source)
        .table("books")
        .select(
            "isbn13",
            "price",
            when(released_before(train_before), log("price")).alias("log_price"),
            *[normalize_text(name).alias(name) for name in CATEGORICAL_FEATURES],
            *[feature.alias(name) for name, feature in numeric_features.items()],
        )
    )
    training_df = books.filter("log_price IS NOT NULL")
    scoring_df = books.filter("log_price IS NULL")
    min_price, max_price = training_df.agg(F.min("price"), F.max("price")).first()
    if min_price == max_price:
        constant_price = lit(min_price).cast("double")
        return scoring_df.select(
            "isbn13", "price", constant_price.alias("estimated_price")
        )

    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=CATEGORICAL_FEATURES, outputCol="kinds", numFeatures=slots
            ),
            VectorAssembler(
                inputCols=["kinds", *numeric_features], outputCol="features"
            ),
            LinearRegression(
                labelCol="log_price", regParam=RIDGE_PENALTY, solver="normal"
            ),
        ]
    ).fit(training_df)
    estimate = greatest(least(exp("prediction"), lit(max_price)), lit(min_price))
    return model.transform(scoring_df).select(
        "isbn13", "price", estimate.alias("estimated_price")
    )
