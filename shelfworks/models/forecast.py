"""Forecasts how many transfer requests each store will receive."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    last_day,
    lit,
    sequence,
    when,
)

from shelfworks.analytics.facts import filter_known_stores
from shelfworks.functions.aggregates import coalesce_to_zero, total
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop


def forecast_store_requests(
    spark: SparkSession,
    source: Source,
    month: date = date(2024, 5, 1),
    level_weeks: int = 12,
) -> DataFrame:
    """Forecast each store's incoming requests for every day of a month, with the actual counts.

    A store's own daily counts are too sparse to fit, so the forecast is the chain's weekly level,
    times the weekday's share of a week, times the store's share of the chain. The shares come from
    all history. The level is the median of the last ``level_weeks``, which is robust to spikes.
    """
    shop = open_shop(spark, source)
    first_day = month.replace(day=1)
    requests = shop.requests("to_store_id", "requested_at").dropna()
    requests = requests.selectExpr(
        "to_store_id AS store_id", "date(requested_at) AS request_date"
    )
    daily = requests.groupBy("store_id", "request_date").agg(
        F.count("*").alias("actual")
    )
    daily = materialize(filter_known_stores(shop, daily))
    history = daily.filter(col("request_date") < first_day)

    store_totals = history.groupBy("store_id").agg(F.sum("actual").alias("received"))
    # Additive smoothing of 0.5 avoids a forecast of exactly 0 for a store with no history.
    stores = shop.stores().join(store_totals, "store_id", "left")
    stores = stores.selectExpr("store_id", "coalesce(received, 0) + 0.5D AS weight")
    store_share = col("weight") / stores.agg(F.sum("weight")).scalar()
    chain_total = lit(_forecast_weekday_totals(history, first_day, level_weeks))[
        F.weekday("request_date")
    ]
    days = sequence(lit(first_day), last_day(lit(first_day)))
    return (
        stores.withColumn("request_date", explode(days))
        .join(
            daily.filter(col("request_date") >= first_day),
            ["store_id", "request_date"],
            "left",
        )
        .withColumn("forecast", store_share * chain_total)
        .select("store_id", "request_date", *coalesce_to_zero("actual"), "forecast")
    )


def _forecast_weekday_totals(
    history: DataFrame, first_day: date, level_weeks: int
) -> list[float]:
    """Return the expected chain-wide request count for each weekday, starting with Monday."""
    weeks_back = floor((datediff(lit(first_day), "request_date") - 1) / 7)

    def sum_by_bucket(key: Column, num_buckets: int) -> Column:
        return array(
            [total(when(key == bucket, col("actual"))) for bucket in range(num_buckets)]
        )

    start, by_weekday, by_week = history.agg(
        F.min("request_date"),
        sum_by_bucket(F.weekday("request_date"), 7),
        sum_by_bucket(weeks_back, level_weeks),
    ).first()
    num_days = (first_day - start).days if start else 0
    if num_days < 7:
        return [sum(by_weekday) / max(num_days, 1)] * 7
    occurrences = Counter((start + timedelta(day)).weekday() for day in range(num_days))
    means = [count / occurrences[weekday] for weekday, count in enumerate(by_weekday)]
    level = median(by_week[: num_days // 7]) or sum(means)
    return [level * mean / sum(means) for mean in means]
