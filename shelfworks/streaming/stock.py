"""Applies streaming transfer requests and incrementally updates stock, summaries and alerts.

Requests are applied in ``seq`` order within a batch and in arrival order across batches.
A batch reads the ISBN ranges that its requests reference, and writes only changed stock rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfworks.functions.aggregates import total
from shelfworks.functions.money import MONEY_TYPE, line_value
from shelfworks.operators.joins import skew_join, union_all
from shelfworks.reports.figures import repartition_by_isbn
from shelfworks.schema import MOVE_REQUESTS, STOCK_KEY, Table
from shelfworks.session import run_concurrently
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output
from shelfworks.streaming.inbox import backfill
from shelfworks.streaming.results import MicroBatch, StreamResults, start_stream
from shelfworks.transfers import ledger, ordered
from shelfworks.transfers.fold import RESULT_DDL

LOW_STOCK_THRESHOLD = 3

STOCK = Table.of(
    "stores_inventory", STOCK_KEY, "store_id bigint, isbn string, quantity bigint"
)
OUTCOMES = Table.of(
    "outcomes",
    ["seq"],
    f"{MOVE_REQUESTS.ddl}, status string, message string, {RESULT_DDL}",
)
# counted_rows and valued_rows distinguish a sum of 0 from a sum with no non-null inputs.
SUMMARY = Table.of(
    "store_summary",
    ["store_id"],
    f"store_id bigint, titles bigint, units bigint, stock_value {MONEY_TYPE}, "
    "counted_rows bigint, valued_rows bigint",
)
ALERTS = Table.of(
    "low_stock_alerts",
    ["seq"],
    "seq bigint, store_id bigint, isbn string, quantity_before bigint, quantity_after bigint",
)


def start_transfers(
    shop: Shop,
    requests: DataFrame,
    output: Output,
    every: str | None = None,
    summary: bool = True,
    alerts: bool = True,
) -> StreamingQuery:
    """Apply a stream of requests to the shop's opening stock.

    Writes ``STOCK`` and ``OUTCOMES``, and optionally ``SUMMARY`` and ``ALERTS``.
    The same tables must be enabled on every restart.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        outcomes = _apply_new_requests(shop, batch_df, batch)
        writes = [
            partial(batch.upsert, STOCK, _compute_stock_changes(shop, outcomes, batch))
        ]
        if summary:
            writes.append(
                partial(
                    batch.upsert, SUMMARY, _compute_store_summary(shop, outcomes, batch)
                )
            )
        if alerts:
            writes.append(partial(batch.append, ALERTS, low_stock_alerts(outcomes)))
        run_concurrently(shop.spark, writes)

    return start_stream(requests, process_batch, output, every)


def _apply_new_requests(
    shop: Shop, batch_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    stock = shop.delivered("stores_inventory")
    if not batch.is_first:
        stock = batch.before.current(
            STOCK, matching=ordered.get_referenced_stock_keys(batch_df)
        )
    requests = batch.unseen(batch_df, OUTCOMES)
    outcomes = ordered.apply_to_stock(stock, requests, shop.stores())
    return batch.append(OUTCOMES, ledger.with_status(outcomes))


def _compute_stock_changes(
    shop: Shop, outcomes: DataFrame, batch: MicroBatch
) -> DataFrame:
    if batch.is_first:
        return ledger.stock_after(shop, outcomes)
    return ledger.shelf_changes(outcomes)


def _compute_store_summary(
    shop: Shop, outcomes: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Compute each store's metrics by adding the batch's ledger entries to its previous totals."""
    row_count_delta = (
        "CASE action WHEN 'insert' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END"
    )
    changes = ledger.ledger_entries(outcomes).selectExpr(
        *STOCK_KEY, "delta AS units", f"{row_count_delta} AS titles"
    )
    prices = shop.limited_to(books=changes.select("isbn")).books("price")
    changes = skew_join(changes, prices, "isbn", "left")
    if batch.is_first:
        # Deduplicate the opening stock and join it to prices in a single shuffle.
        partitioned_shop = repartition_by_isbn(shop)
        opening_stock = partitioned_shop.stock().selectExpr(
            *STOCK_KEY, "quantity AS units", "1 AS titles"
        )
        changes = changes.unionByName(
            opening_stock.join(partitioned_shop.books("price"), "isbn", "left")
        )
    changes = changes.withColumns(
        {
            "stock_value": line_value("units"),
            "counted_rows": expr("if(units IS NULL, 0, titles)"),
            "valued_rows": expr("if(units IS NULL OR price IS NULL, 0, titles)"),
        }
    )
    metric_columns = SUMMARY.columns[1:]
    return (
        union_all([changes, batch.before.current(SUMMARY), shop.stores()])
        .groupBy("store_id")
        .agg(*[total(name).alias(name) for name in metric_columns])
        .join(shop.stores(), "store_id", "left_semi")
        .withColumns(
            {
                "units": expr("if(counted_rows > 0, units, NULL)"),
                "stock_value": expr("if(valued_rows > 0, stock_value, NULL)"),
            }
        )
    )


def low_stock_alerts(
    outcomes: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return the transfers that reduce source stock from at least ``threshold`` to below it."""
    return (
        outcomes.filter("moved_in_pass IS NOT NULL")
        .selectExpr(
            "seq",
            "from_store_id AS store_id",
            "isbn",
            "source_before AS quantity_before",
            "source_before - quantity AS quantity_after",
        )
        .filter(f"quantity_before >= {threshold} AND quantity_after < {threshold}")
    )


def _backfill(
    shop: Shop, output: Output, summary: bool = False, alerts: bool = False
) -> StreamResults:
    start_query = partial(start_transfers, shop, summary=summary, alerts=alerts)
    return backfill(shop, start_query, {"move_requests": "seq"}, output)


def move_books_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stream the stored requests and return the stock after the last batch."""
    return _backfill(open_shop(spark, source), output).current(STOCK)


def store_summary_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stream the stored requests and return each store's final title count, units and value."""
    results = _backfill(open_shop(spark, source), output, summary=True)
    return results.current(SUMMARY).drop("counted_rows", "valued_rows")


def low_stock_alerts_stream(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Stream the stored requests and return an alert for each drop below the stock threshold."""
    return _backfill(open_shop(spark, source), output, alerts=True).appended(ALERTS)
