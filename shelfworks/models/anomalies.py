"""Detects anomalous transfer requests using per-store baselines.

A store's baseline covers the quantity, value and hour of its outgoing requests. It is computed
leave-one-out, so an outlier cannot mask itself by inflating the variance, and is smoothed toward
the chain-wide baseline, so a low-volume store is not scored on a small sample alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from shelfworks.operators.joins import flag_matches, skew_join
from shelfworks.schema import MOVE_REQUESTS
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop

# Weight of the chain-wide prior in each store's baseline, as a pseudo-count of requests.
CHAIN_PRIOR_WEIGHT = 20
# Lower bound on a baseline's standard deviation, on a log scale.
MIN_STDDEV = 0.25

# Maps each flag reason to its SQL condition. Scores are z-scores against the store's baseline.
TYPING_ERROR_RULES = {
    "missing_quantity": "quantity IS NULL",
    "non_positive_quantity": "quantity <= 0",
    "same_store": "from_store_id = to_store_id",
    "unknown_store": "NOT (known_source AND known_destination)",
    "unknown_book": "chain_units IS NULL",
    "outsized_quantity": "quantity_score > 4",
    "exceeds_chain_stock": "quantity > chain_units AND quantity_score > 3",
}
THEFT_RULES = {
    "outsized_value": "value_score > 4",
    "outside_working_hours": "hour_share < 0.001",
}

_HOURS = range(24)
_MEASURES = ("log_quantity", "log_value")


def flag_unusual_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests that look like typing errors or theft, with the reasons and a score.

    Invalid values, unknown stores or books and unusually large quantities suggest a
    ``typing_error``. An otherwise plausible request of unusually high value, or outside working
    hours, is a ``possible_theft``. The ``score`` is the larger of the quantity and value z-scores
    against the source store's baseline, floored at 0.
    """
    requests = _with_scores(materialize(_enrich_requests(open_shop(spark, source))))
    rules = TYPING_ERROR_RULES | THEFT_RULES
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)" for reason, condition in rules.items()
    )
    typing_error_sql = " OR ".join(
        f"({condition})" for condition in TYPING_ERROR_RULES.values()
    )
    return requests.selectExpr(
        *MOVE_REQUESTS.columns,
        f"if({typing_error_sql}, 'typing_error', 'possible_theft') AS suspicion",
        f"concat_ws(', ', {reasons_sql}) AS reasons",
        "round(greatest(quantity_score, value_score, 0), 2) AS score",
    ).filter("reasons != ''")


def _enrich_requests(shop: Shop) -> DataFrame:
    """Add book price, chain-wide stock, known-store flags and scoring features to each request."""
    in_stock = shop.stock().filter("quantity > 0")
    books = (
        shop.books("price")
        .join(
            in_stock.groupBy("isbn").agg(F.sum("quantity").alias("chain_units")),
            "isbn",
            "left",
        )
        .fillna({"chain_units": 0})
    )
    requests = skew_join(shop.table("move_requests"), books, "isbn", "left")
    for column, flag in (
        ("from_store_id", "known_source"),
        ("to_store_id", "known_destination"),
    ):
        requests = flag_matches(requests, shop.stores().toDF(column), column, flag)
    return requests.selectExpr(
        "*",
        "hour(requested_at) AS hour",
        "ln(quantity) AS log_quantity",
        "ln(quantity) + ln(price) AS log_value",
    )


def _with_scores(requests: DataFrame) -> DataFrame:
    """Add ``quantity_score``, ``value_score`` and ``hour_share``."""
    return skew_join(
        requests, _compute_store_baselines(requests), "from_store_id", "left"
    ).selectExpr(
        *requests.columns,
        f"{_z_score_sql('log_quantity')} AS quantity_score",
        f"{_z_score_sql('log_value')} AS value_score",
        "(per_hour[hour] - 1) / (hour_count - 1) AS hour_share",
    )


def _compute_store_baselines(requests: DataFrame) -> DataFrame:
    """Aggregate counts and sums per source store, smoothed with the chain-wide prior."""
    stat_exprs = {f"at_{hour}": f"int(hour = {hour})" for hour in _HOURS}
    for measure in _MEASURES:
        stat_exprs |= {
            f"{measure}_sum": measure,
            f"{measure}_squares": f"{measure} * {measure}",
        }
    chain_means = requests.selectExpr(
        [f"coalesce(avg({expr}), 0) AS {name}" for name, expr in stat_exprs.items()]
    ).first()

    sums = [
        (F.expr(f"sum({expr})") + CHAIN_PRIOR_WEIGHT * chain_means[name]).alias(name)
        for name, expr in stat_exprs.items()
    ]
    counts = [
        (count(name) + CHAIN_PRIOR_WEIGHT).alias(f"{name}_count")
        for name in (*_MEASURES, "hour")
    ]
    baselines = requests.groupBy("from_store_id").agg(*sums, *counts)
    return baselines.withColumn("per_hour", array([f"at_{hour}" for hour in _HOURS]))


def _z_score_sql(measure: str) -> str:
    """Build SQL for a leave-one-out z-score: the mean and variance exclude the current request."""
    mean = f"({measure}_sum - {measure}) / ({measure}_count - 1)"
    mean_square = f"({measure}_squares - {measure} * {measure}) / ({measure}_count - 1)"
    variance = f"greatest({mean_square} - pow({mean}, 2), {MIN_STDDEV**2})"
    return f"({measure} - {mean}) / sqrt({variance})"
