"""Audit reports on the results of applying transfer requests in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from shelfworks.functions.aggregates import total
from shelfworks.functions.money import line_value
from shelfworks.functions.rows import explode_rows_sql
from shelfworks.functions.times import month_start
from shelfworks.operators.joins import skew_join, union_all
from shelfworks.operators.ranking import with_running_aggregates
from shelfworks.reports.figures import store_detail_rows
from shelfworks.reports.views import register_view
from shelfworks.schema import STOCK_KEY
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output
from shelfworks.transfers import fold
from shelfworks.transfers.ledger import ledger_entries
from shelfworks.transfers.moves import run_transfers
from shelfworks.transfers.ordered import apply_requests

DETAIL_VIEW = "store_detail_rows"


def build_stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the audit trail of every debit and credit, with the store's resulting balance."""
    entries = ledger_entries(apply_requests(open_shop(spark, source)))
    return entries.select("seq", "store_id", "isbn", "delta", "balance", "action")


def compute_month_end_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Compute inbound, outbound and closing units per store for every month with any transfer.

    Transfers are assigned to the month requested. Those with no timestamp count as opening stock.
    """
    shop = open_shop(spark, source)
    monthly_totals = materialize(
        ledger_entries(apply_requests(shop))
        .groupBy("store_id", month_start("requested_at").alias("month_start"))
        .agg(
            F.sum(expr("greatest(delta, 0)")).alias("units_in"),
            F.sum(expr("greatest(-delta, 0)")).alias("units_out"),
            F.sum("delta").alias("change"),
        )
    )
    months = monthly_totals.agg(collect_set("month_start")).scalar()
    month_spine = shop.stores().withColumn("months", months)
    month_spine = month_spine.select("store_id", explode("months").alias("month_start"))
    opening_stock = shop.stock().selectExpr("store_id", "quantity AS change")

    # Opening stock has a null month, so it sorts first. The window has one row per store and month.
    cumulative_window = Window.partitionBy("store_id").orderBy(
        asc_nulls_first("month_start")
    )
    return (
        union_all([monthly_totals, month_spine, opening_stock])
        .groupBy("store_id", "month_start")
        .agg(*[total(name).alias(name) for name in ("units_in", "units_out", "change")])
        .withColumn("closing_units", F.sum("change").over(cumulative_window))
        .filter("month_start IS NOT NULL")
        .join(shop.stores(), "store_id", "left_semi")
        .drop("change")
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stockout periods caused by transfers, with the missed request count for each.

    Refills and missed requests occur only while a store has no stock row for the book, so each
    such event belongs to the most recent stockout for that store and ISBN.
    """
    stockout_expr = "if(credited AND source_before = quantity, 'emptying', NULL)"
    refill_expr = "if(credited AND destination_before IS NULL, 'refill', NULL)"
    rejection_expr = "if(source_before IS NULL, 'refusal', NULL)"
    events_expr = explode_rows_sql(
        {
            "store_id": "from_store_id",
            "event": f"coalesce({stockout_expr}, {rejection_expr})",
        },
        {"store_id": "to_store_id", "event": refill_expr},
    )
    outcomes = apply_requests(open_shop(spark, source))
    events = materialize(outcomes.selectExpr("seq", "isbn", events_expr).dropna())
    stockout_seq = when(col("event") == "emptying", col("seq"))
    return (
        with_running_aggregates(
            events, ["seq"], STOCK_KEY, start_seq=(F.max, stockout_seq)
        )
        .filter("start_seq IS NOT NULL")
        .groupBy("start_seq", *STOCK_KEY)
        .agg(
            F.min(when(col("event") == "refill", col("seq"))).alias("end_seq"),
            count_if(col("event") == "refusal").alias("missed_requests"),
        )
    )


def aggregate_transfers_by_route(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate requests, completed transfers, moved units and value by source and destination."""
    shop = open_shop(spark, source)
    requests = (
        apply_requests(shop)
        .dropna(subset=["from_store_id", "to_store_id"])
        .withColumn("units", expr("if(credited, quantity, NULL)"))
    )
    return (
        skew_join(requests, shop.books("price"), "isbn", "left")
        .groupBy("from_store_id", "to_store_id")
        .agg(
            count("*").alias("requests"),
            count("units").alias("moved"),
            total("units").alias("moved_units"),
            total(line_value("units")).alias("moved_value"),
        )
    )


def diff_stock_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return the store detail report rows that the transfers remove or add.

    The report is read through a named view, which reflects the closing stock afterwards.
    """

    def read_view(shop: Shop, side: int) -> DataFrame:
        report = register_view(DETAIL_VIEW, store_detail_rows(spark, shop))
        return report.withColumn("side", lit(side))

    initial_shop = open_shop(spark, source)
    before = read_view(initial_shop, -1)
    after = read_view(
        initial_shop.replace(
            stores_inventory=run_transfers(initial_shop, output).stock
        ),
        1,
    )
    report_columns = ("store_id", "title", "price", "quantity")
    return (
        before.unionByName(after)
        .groupBy(*report_columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .selectExpr("if(side < 0, 'before', 'after') AS side", *report_columns)
    )


def simulate_unvalidated_move_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lost units and negative balances per book if only source stock were validated.

    That rule accepts zero and negative quantities, and debits the source even when the destination
    is unknown or has a null quantity. This job measures the losses that the other checks prevent.
    """
    shop = open_shop(spark, source)
    debit = {
        "store_id": "from_store_id",
        "quantity": "-quantity",
        "passed": "1",
        "lost": "0L",
    }
    credit = {
        "store_id": "to_store_id",
        "quantity": "if(credited, quantity, 0)",
        "passed": "0",
        "lost": "if(credited, 0, quantity)",
    }
    accepted = apply_requests(shop, fold.unguarded).filter("moved_in_pass IS NOT NULL")
    entries = accepted.selectExpr("isbn", explode_rows_sql(debit, credit))
    return (
        union_all([entries, shop.stock()])
        .groupBy(*STOCK_KEY)
        .agg(*[total(name).alias(name) for name in ("quantity", "passed", "lost")])
        .groupBy("isbn")
        .agg(
            F.sum("passed").alias("passed"),
            F.sum("lost").alias("lost_units"),
            F.sum("quantity").alias("closing_units"),
            count_if(col("quantity") < 0).alias("negative_rows"),
        )
        .filter("passed > 0")
    )
