"""Order-independent changes to the stock table, implemented as aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

from shelfworks.defaults import SEED
from shelfworks.functions.rows import explode_rows_sql
from shelfworks.operators.joins import skew_join, union_all
from shelfworks.schema import STOCK_KEY
from shelfworks.sources.shop import Source, open_shop
from shelfworks.sources.snapshots import Output, write_snapshot

SEEDED_QUANTITIES = 1000


def _merge_deltas(stock: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each stock key in either input with its total ``delta`` and a ``stored`` flag.

    A single aggregation replaces deduplicating the stock, summing the deltas and a full outer join.
    """
    combined = union_all(
        [stock.withColumn("stored", lit(True)), deltas.select(*STOCK_KEY, "delta")]
    )
    return combined.groupBy(*STOCK_KEY).agg(
        F.max("quantity").alias("quantity"),
        F.sum("delta").alias("delta"),
        F.max("stored").isNotNull().alias("stored"),
    )


def apply_deltas_to_existing(stock: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add each ``delta`` to its stock row, ignoring unmatched deltas. Null quantities stay null."""
    return (
        _merge_deltas(stock, deltas)
        .filter("stored")
        .fillna({"delta": 0})
        .selectExpr(*STOCK_KEY, "quantity + delta AS quantity", "delta")
    )


def upsert_deltas(stock: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add each ``delta`` to its stock row, inserting the row if it is missing."""
    return _merge_deltas(stock, deltas).selectExpr(
        *STOCK_KEY,
        "if(stored, quantity + coalesce(delta, 0), delta) AS quantity",
        "CASE WHEN NOT stored THEN 'inserted' WHEN delta IS NULL THEN 'kept' ELSE 'updated' END "
        "AS action",
    )


def update_quantity(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Update existing stock rows as if every request were fulfilled, ignoring availability."""
    shop = open_shop(spark, source)
    debit_credit_sql = explode_rows_sql(
        {"store_id": "from_store_id", "delta": "-quantity"},
        {"store_id": "to_store_id", "delta": "quantity"},
    )
    requests = shop.requests("from_store_id", "to_store_id", "isbn", "quantity")
    deltas = requests.filter("quantity > 0").selectExpr("isbn", debit_credit_sql)
    projected = apply_deltas_to_existing(shop.delivered("stores_inventory"), deltas)
    return write_snapshot(projected, output, "stores_inventory")


def upsert_stock_from_requests(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert requests for known books and stores as deliveries, without debiting source stores."""
    shop = open_shop(spark, source)
    deliveries = (
        shop.requests("to_store_id", "isbn", "quantity")
        .filter("quantity > 0")
        .selectExpr("to_store_id AS store_id", "isbn", "quantity AS delta")
    )
    deliveries = skew_join(deliveries, shop.stores(), "store_id", "left_semi")
    deliveries = skew_join(deliveries, shop.books(), "isbn", "left_semi")
    stock = upsert_deltas(shop.delivered("stores_inventory"), deliveries)
    return write_snapshot(stock, output, "stores_inventory")


def delete_sold_out_stock(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Delete stock rows with a quantity of exactly 0 that no request would restock."""
    shop = open_shop(spark, source)
    restocks = (
        shop.delivered("move_requests")
        .filter("quantity > 0")
        .selectExpr("to_store_id AS store_id", "isbn", "quantity AS delta")
    )
    remaining = (
        _merge_deltas(shop.delivered("stores_inventory"), restocks)
        .filter("stored AND (quantity IS DISTINCT FROM 0 OR delta IS NOT NULL)")
        .select(*STOCK_KEY, "quantity")
    )
    return write_snapshot(remaining, output, "stores_inventory")


def seed_stock(
    spark: SparkSession, source: Source, output: Output = None, seed: int = SEED
) -> DataFrame:
    """Assign every stock row a pseudorandom initial quantity from 0 to 999.

    The quantity comes from a hash of the seed, store and ISBN. Unlike ``rand``, it is deterministic
    across repartitioning and task retries.
    """
    digest = md5(concat_ws("|", lit(seed), *STOCK_KEY))
    hash_value = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
    stock_keys = open_shop(spark, source).keys("stores_inventory")
    seeded = stock_keys.withColumn(
        "quantity", (hash_value % SEEDED_QUANTITIES).cast("int")
    )
    return write_snapshot(seeded, output, "stores_inventory")
