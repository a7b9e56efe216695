"""Clusters the stores by the genre mix of their stock."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from shelfworks.analytics.facts import genre_links, filter_known_stores
from shelfworks.defaults import SEED
from shelfworks.operators.joins import skew_join
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop

KMEANS_ITERATIONS = 100


def build_genre_profiles(shop: Shop) -> DataFrame:
    """Return each store's genre link count for in-stock books and each genre's share of it."""
    in_stock = filter_known_stores(shop, shop.stock().filter("quantity > 0"))
    genres = shop.terms("kind").filter("kind = 'genre'")
    return (
        skew_join(in_stock, genre_links(shop), "isbn")
        .groupBy("store_id", "genre_id")
        .count()
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("genre_links"),
            map_from_entries(collect_list(struct("genre_id", "count"))).alias("counts"),
        )
        .withColumn("genres", genres.agg(sort_array(collect_list("term_id"))).scalar())
        .selectExpr(
            "store_id",
            "genre_links",
            "transform(genres, genre -> coalesce(counts[genre], 0) / genre_links) AS profile",
        )
    )


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Add each store's Euclidean distance to its segment's centroid."""
    mean = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    # Safe to broadcast: there is only one centroid per segment.
    centroids = broadcast(assignments.groupBy("segment").agg(mean.alias("centre")))
    return (
        assignments.join(centroids, "segment")
        .withColumn("distance", distance)
        .drop("centre")
    )


def fill_empty_segments(assignments: DataFrame, segments: int) -> DataFrame:
    """Fill each segment that k-means left empty with the profile farthest from its centroid."""
    used_segments = assignments.agg(collect_set("segment")).first()[0]
    for segment in sorted(set(range(segments)) - set(used_segments)):
        profile_counts = assignments.groupBy("segment").agg(
            count_distinct("profile").alias("profiles")
        )
        outlier = (
            _with_centroid_distances(assignments)
            .join(profile_counts.filter("profiles > 1"), "segment", "left_semi")
            .orderBy(desc("distance"), "store_id")
            .first()
        )
        if outlier is None:
            break
        new_segment = when(col("profile") == lit(outlier.profile), segment)
        assignments = materialize(
            assignments.withColumn("segment", coalesce(new_segment, "segment"))
        )
    return assignments


def cluster_stores(
    spark: SparkSession, source: Source, segments: int = 6, seed: int = SEED
) -> DataFrame:
    """Return each store's k-means segment and the distance from its genre mix to the centroid."""
    profiles = materialize(
        build_genre_profiles(open_shop(spark, source)).orderBy("store_id")
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "store_id", "genre_links", "0 AS segment", "0D AS distance"
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=segments, seed=seed, maxIter=KMEANS_ITERATIONS, tol=0)
    assignments = (
        kmeans.setPredictionCol("segment")
        .fit(features)
        .transform(features)
        .drop("features")
    )
    assignments = fill_empty_segments(assignments, segments)
    return _with_centroid_distances(assignments).select(
        "store_id", "genre_links", "segment", "distance"
    )
