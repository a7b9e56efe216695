"""Read-only reports on transfer requests; no stock is moved."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, struct, when

from shelfworks.functions.rows import explode_rows_sql
from shelfworks.functions.times import to_interval, completed_periods
from shelfworks.operators.joins import flag_matches, filter_by_keys, skew_join
from shelfworks.operators.ranking import with_running_aggregates
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop


def get_source_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct stock rows that match the source store and ISBN of any request."""
    shop = open_shop(spark, source)
    source_keys = shop.delivered("move_requests").selectExpr(
        "from_store_id AS store_id", "isbn"
    )
    return filter_by_keys(shop.delivered("stores_inventory"), source_keys).distinct()


def classify_destination_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each request as an update or an insert of its destination stock row."""
    shop = open_shop(spark, source)
    requests = _with_destination_flag(
        shop.requests("to_store_id", "isbn"), shop.stock()
    )
    return requests.selectExpr(
        "seq", "if(destination_exists, 'update', 'insert') AS action"
    )


def precheck_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Check each request independently against the opening stock."""
    shop = open_shop(spark, source)
    stock = shop.stock()
    requests = shop.requests("from_store_id", "to_store_id", "isbn", "quantity")
    source_stock = stock.toDF("from_store_id", "isbn", "source_quantity")
    joined = skew_join(requests, source_stock, ["from_store_id", "isbn"], "left")
    return _with_destination_flag(joined, stock).selectExpr(
        "seq",
        "source_quantity",
        "(source_quantity >= quantity) IS TRUE AS enough",
        "(source_quantity = quantity) IS TRUE AS empties_source",
        "destination_exists",
    )


def _with_destination_flag(requests: DataFrame, stock: DataFrame) -> DataFrame:
    stock_keys = stock.selectExpr("store_id AS to_store_id", "isbn")
    return flag_matches(
        requests, stock_keys, ["to_store_id", "isbn"], "destination_exists"
    )


def find_late_requests(
    spark: SparkSession, source: Source, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return out-of-order requests more than ``tolerance`` behind the event-time high watermark."""
    requests = open_shop(spark, source).requests("from_store_id", "requested_at")
    timestamped = requests.filter("requested_at IS NOT NULL")
    requested_at = col("requested_at")
    high_watermark = col("high_mark")
    return (
        with_running_aggregates(timestamped, ["seq"], high_mark=(F.max, "requested_at"))
        .filter(high_watermark - requested_at > to_interval(tolerance))
        .withColumn(
            "hours_late",
            completed_periods(requested_at, high_watermark, timedelta(hours=1)),
        )
    )


def find_reversed_requests(
    spark: SparkSession, source: Source, within: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Find requests followed by a return transfer of the same book within the given interval.

    A self-join on the reverse route would be quadratic, so this uses a forward as-of join. Each
    request is emitted twice: as a probe on its own route and as a candidate return (``is_offer``)
    on the reverse route. One scan in descending time order finds each probe's nearest candidate.
    """
    requests = open_shop(spark, source).table("move_requests").dropna()
    requests = _filter_bidirectional_routes(
        requests.filter("quantity > 0 AND from_store_id != to_store_id")
    )
    explode_routes_expr = explode_rows_sql(
        {
            "from_store_id": "from_store_id",
            "to_store_id": "to_store_id",
            "is_offer": "false",
        },
        {
            "from_store_id": "to_store_id",
            "to_store_id": "from_store_id",
            "is_offer": "true",
        },
    )
    both_routes = materialize(requests).selectExpr(
        "seq", "isbn", "quantity", "requested_at", explode_routes_expr
    )
    return_candidate = when(col("is_offer"), struct("requested_at", "seq", "quantity"))
    # Probes sort before candidates on timestamp ties, since a return must be strictly later.
    matched = with_running_aggregates(
        both_routes,
        [desc("requested_at"), "is_offer", "seq"],
        ["isbn", "from_store_id", "to_store_id"],
        back=(F.min, return_candidate),
    )
    return (
        matched.filter("NOT is_offer")
        .filter(col("back.requested_at") - col("requested_at") <= to_interval(within))
        .selectExpr(
            "seq",
            "isbn",
            "from_store_id",
            "to_store_id",
            "back.seq AS return_seq",
            "least(quantity, back.quantity) AS returned_units",
        )
    )


def _filter_bidirectional_routes(requests: DataFrame) -> DataFrame:
    """Keep requests whose ISBN is also requested on the reverse route, which prunes most rows."""
    store_cols = ("from_store_id", "to_store_id")
    requests = requests.withColumns(
        {"low": least(*store_cols), "high": greatest(*store_cols)}
    )
    route_keys = ["isbn", "low", "high"]
    is_bidirectional = F.min("from_store_id") != F.max("from_store_id")
    routes = requests.groupBy(*route_keys).agg(is_bidirectional.alias("both_ways"))
    return skew_join(
        requests, routes.filter("both_ways"), route_keys, "left_semi"
    ).drop("low", "high")
