"""Plans transfers to replenish low stock or to reduce transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, lead, when

from shelfworks.operators.joins import skew_join
from shelfworks.operators.ranking import with_row_number
from shelfworks.schema import MOVE_REQUESTS, STOCK_KEY
from shelfworks.sources.shop import Source, conform_to_schema, open_shop
from shelfworks.sources.snapshots import Output, write_snapshot
from shelfworks.transfers.ledger import ledger_entries
from shelfworks.transfers.ordered import apply_requests


def match_surpluses_to_deficits(stock: DataFrame) -> DataFrame:
    """Return transfers per book from stores with a positive ``surplus`` to stores with a deficit.

    Running totals turn a book's deficits and surpluses, largest first, into two series of
    intervals. Each segment between adjacent endpoints overlaps exactly one donor and one recipient
    and becomes a transfer, so no unused donor-recipient pairs are generated. A book has at most
    one row per store, and all steps share one shuffle.
    """
    stock = stock.filter("surplus != 0").withColumn("gives", col("surplus") > 0)
    cumulative_window = Window.partitionBy("isbn").orderBy(
        F.abs("surplus").desc(), "store_id"
    )
    running_surplus = F.sum(expr("greatest(surplus, 0)")).over(cumulative_window)
    running_deficit = F.sum(expr("greatest(-surplus, 0)")).over(cumulative_window)
    endpoints = stock.withColumn(
        "ends_at", when(col("gives"), running_surplus).otherwise(running_deficit)
    )

    reverse_window = Window.partitionBy("isbn").orderBy(desc("ends_at"), "gives")
    donor = last(expr("if(gives, store_id, NULL)"), ignorenulls=True).over(
        reverse_window
    )
    recipient = last(expr("if(gives, NULL, store_id)"), ignorenulls=True).over(
        reverse_window
    )
    quantity = col("ends_at") - lead("ends_at", default=0).over(reverse_window)
    transfers = endpoints.select(
        "isbn",
        donor.alias("from_store_id"),
        recipient.alias("to_store_id"),
        quantity.alias("quantity"),
    )
    return transfers.dropna().filter("quantity > 0")


def plan_rebalance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    refill_to: int = 3,
    min_donor_stock: int = 10,
    first_seq: int = 1,
) -> DataFrame:
    """Propose transfers that replenish low stock from stores with a surplus of the same book.

    The plan is written as ``move_requests``, numbered from ``first_seq``.
    """
    if min_donor_stock < refill_to:
        raise ValueError("a donor must keep at least what a shelf is refilled to")
    shop = open_shop(spark, source)
    quantity = col("quantity")
    target_level = when(quantity > min_donor_stock, min_donor_stock).when(
        quantity.between(0, refill_to), refill_to
    )
    stock = skew_join(shop.stock(), shop.stores(), "store_id", "left_semi")
    transfers = match_surpluses_to_deficits(
        stock.withColumn("surplus", quantity - target_level)
    )

    route_columns = ["isbn", "from_store_id", "to_store_id"]
    plan = with_row_number(transfers, route_columns, "seq").withColumn(
        "seq", col("seq") + (first_seq - 1)
    )
    written = write_snapshot(
        conform_to_schema(plan, MOVE_REQUESTS), output, "move_requests"
    )
    return written.selectExpr(*route_columns, "bigint(quantity)")


def compute_net_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute direct transfers that match the requests' closing stock with the least transport.

    Units that the requests forward or send back are moved once, or not at all.
    """
    changes = ledger_entries(apply_requests(open_shop(spark, source)))
    return match_surpluses_to_deficits(
        changes.groupBy(*STOCK_KEY).agg((-F.sum("delta")).alias("surplus"))
    )
