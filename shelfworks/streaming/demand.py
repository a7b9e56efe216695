"""Streaming aggregations of each store's outgoing requests, including late-arriving data.

No watermark is set because it would drop late requests, which must still update the aggregates.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from shelfworks.functions.times import (
    to_interval,
    hour_start,
    local_time,
    completed_periods,
)
from shelfworks.operators.joins import skew_join
from shelfworks.schema import Table
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Source, open_shop
from shelfworks.sources.snapshots import Output
from shelfworks.streaming.inbox import backfill
from shelfworks.streaming.results import MicroBatch, StreamResults, start_stream

SESSION_GAP = timedelta(minutes=30)

HOURS = Table.of(
    "hourly_requests",
    ["from_store_id", "hour_start"],
    "from_store_id bigint, hour_start timestamp_ntz, requests bigint, units bigint",
)
# first_day and last_day enable data skipping, which works on dates but not on timestamp_ntz.
SESSIONS = Table.of(
    "picking_sessions",
    ["from_store_id", "first_at"],
    "from_store_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "requests bigint, units bigint, first_day date, last_day date",
)

_REQUEST_ARRIVAL_ORDER = {"move_requests": "seq"}


def _filter_and_deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with a null source store or timestamp and deduplicate by ``seq``."""
    return (
        requests.select("seq", "from_store_id", "requested_at", "quantity")
        .dropna(subset=["from_store_id", "requested_at"])
        .dropDuplicates(["seq"])
    )


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("requests"),
        F.sum(expr("greatest(quantity, 0)")).alias("units"),
    ]


def start_hourly_requests(
    requests: DataFrame, output: Output, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts hourly request and unit totals by source store into ``HOURS``."""
    grouped = _filter_and_deduplicate_requests(requests).groupBy(
        "from_store_id", hour_start("requested_at").alias("hour_start")
    )
    return start_stream(
        grouped.agg(*_volume_aggregates()),
        lambda updates, batch: batch.upsert(HOURS, updates),
        output,
        every,
    )


def start_picking_sessions(
    requests: DataFrame,
    output: Output,
    every: str | None = None,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start sessionizing requests by store into ``SESSIONS``, with a maximum gap of ``pause``."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        slot_totals = materialize(_aggregate_by_time_slot(batch_df, pause))
        stored_sessions = _find_adjacent_sessions(batch.before, slot_totals, pause)
        batch.upsert(
            SESSIONS, _compute_session_changes(stored_sessions, slot_totals, pause)
        )

    return start_stream(
        _filter_and_deduplicate_requests(requests), process_batch, output, every
    )


def _aggregate_by_time_slot(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate requests to one row per store and time slot.

    Slots are tumbling windows as long as the session gap, so a store's requests in one slot always
    share a session. This bounds the rows per store and day regardless of request volume.
    """
    slot = completed_periods(local_time(datetime.min), col("requested_at"), gap)
    bounds = F.min("requested_at").alias("first_at"), F.max("requested_at").alias(
        "last_at"
    )
    return (
        requests.groupBy("from_store_id", slot.alias("slot"))
        .agg(*bounds, *_volume_aggregates())
        .drop("slot")
    )


def _find_adjacent_sessions(
    results: StreamResults, slot_totals: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions within ``gap`` of their store's time range in ``slot_totals``."""
    bounds = (
        (F.min("first_at") - to_interval(gap)).alias("since"),
        (F.max("last_at") + to_interval(gap)).alias("until"),
    )
    # Push the batch's date range down to the scan. Sessions only grow, so they stay in range.
    epoch_days = slot_totals.agg(
        *(unix_date(bound.cast("date")) for bound in bounds)
    ).first()
    since, until = (date_from_unix_date(lit(day)) for day in epoch_days)
    stored_sessions = results.current(
        SESSIONS, (col("last_day") >= since) & (col("first_day") <= until)
    )
    return (
        skew_join(
            stored_sessions,
            slot_totals.groupBy("from_store_id").agg(*bounds),
            "from_store_id",
        )
        .filter("last_at >= since AND first_at <= until")
        .select(*slot_totals.columns)
    )


def _compute_session_changes(
    stored_sessions: DataFrame, slot_totals: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new, extended and merged sessions, plus tombstones for superseded stored sessions."""
    intervals = stored_sessions.withColumn("is_new", lit(False)).unionByName(
        slot_totals.withColumn("is_new", lit(True))
    )
    store_window = Window.partitionBy("from_store_id").orderBy("first_at", "is_new")
    prev_max_end = F.max("last_at").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("first_at") - prev_max_end > to_interval(gap), lit(True)
    )
    session_window = Window.partitionBy("from_store_id", "session")
    return (
        intervals.withColumn("opens", is_session_start)
        .withColumn("session", count_if("opens").over(store_window))
        .withColumns(
            {
                "last_at": F.max("last_at").over(session_window),
                "requests": F.sum("requests").over(session_window),
                "units": F.sum("units").over(session_window),
                "changed": F.max("is_new").over(session_window),
                "deleted": ~col("opens"),
            }
        )
        .filter("changed AND (opens OR NOT is_new)")
        .selectExpr("*", "date(first_at) AS first_day", "date(last_at) AS last_day")
    )


def hourly_requests_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay stored requests and return request and unit totals per source store and hour."""
    shop = open_shop(spark, source)
    return backfill(
        shop, start_hourly_requests, _REQUEST_ARRIVAL_ORDER, output
    ).current(HOURS)


def picking_sessions_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay stored requests and return each store's picking sessions, including open ones."""
    shop = open_shop(spark, source)
    results = backfill(shop, start_picking_sessions, _REQUEST_ARRIVAL_ORDER, output)
    return results.current(SESSIONS).drop("first_day", "last_day")
