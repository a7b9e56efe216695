"""Parent row deletes that avoid orphans by restricting, reassigning or anonymising."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, isnull, lit

from shelfworks.functions.aggregates import total
from shelfworks.functions.times import local_time
from shelfworks.maintenance.catalogue import validate_deletes
from shelfworks.operators.joins import flag_matches, skew_join, union_all
from shelfworks.schema import REVIEWS, STOCK_KEY
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output, SnapshotFolder

# Reviews reference customers, so customer deletes are validated against the remaining reviews.
_DELETE_ORDER = (("authors", "stores", "catalog_terms", "reviews"), ("customers",))
PARENT_TABLES = tuple(name for names in _DELETE_ORDER for name in names)


def delete_parents(
    shop: Shop, ids: Mapping[str, DataFrame], output: Output = None
) -> DataFrame:
    """Delete rows of ``PARENT_TABLES`` by id, unless a child row still references them.

    ``ids`` maps each target table to a single-column DataFrame; unknown ids are ignored. Writes all
    five tables and the results (``verdicts``) to one snapshot. Returns the results: ``table_name``,
    ``id``, the number of referencing ``child_rows``, and ``deleted``.
    """
    if unknown := set(ids) - set(PARENT_TABLES):
        raise ValueError(f"cannot delete from {', '.join(sorted(unknown))}")

    def validate_table_deletes(name: str) -> DataFrame:
        requested_ids = (
            ids[name].toDF("id") if name in ids else shop.keys(name).limit(0)
        )
        results = validate_deletes(
            shop, name, shop.keys(name).join(requested_ids, "id", "left_semi")
        )
        child_rows_sql = f"{' + '.join(results.columns[1:-1])} AS child_rows"
        return results.selectExpr(
            f"'{name}' AS table_name", "id", child_rows_sql, "deleted"
        )

    def apply_deletes(name: str, results: DataFrame) -> DataFrame:
        deleted = results.filter(f"deleted AND table_name = '{name}'")
        return (
            shop.partitioned(**{name: "id"})
            .table(name)
            .join(deleted, "id", "left_anti")
        )

    results = []
    with SnapshotFolder(shop.spark, output).create() as snapshot:
        for names in _DELETE_ORDER:
            results.append(materialize(union_all(map(validate_table_deletes, names))))
            updated_tables = snapshot.write_all(
                {name: apply_deletes(name, results[-1]) for name in names}
            )
            shop = shop.replace(**updated_tables)
        return snapshot.write("verdicts", union_all(results))


def delete_parents_restricted(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Delete all unreferenced authors, stores, terms, reviews and customers."""
    shop = open_shop(spark, source)
    return delete_parents(
        shop, {name: shop.keys(name) for name in PARENT_TABLES}, output
    )


def merge_stores(
    shop: Shop, successor_mapping: DataFrame, output: Output = None
) -> DataFrame:
    """Close stores and transfer their stock, given (closing store, successor) id pairs.

    Pairs whose closing store no longer exists are ignored, so a rerun on the result moves no stock.
    Raises ``ValueError`` unless every other closing store has exactly one successor, which exists
    and stays open.

    Writes ``stores``, ``stores_inventory`` and ``handovers`` to one snapshot. Returns the stock,
    with the copies each row ``received``, and ``recount`` set where any input quantity was null.
    """
    pairs = successor_mapping.toDF("store_id", "successor_id").distinct()
    pairs = materialize(skew_join(pairs, shop.stores(), "store_id", "left_semi"))
    open_stores = shop.table("stores").join(
        pairs.selectExpr("store_id AS id"), "id", "left_anti"
    )
    flagged_pairs = flag_matches(
        pairs, open_stores.selectExpr("id AS successor_id"), "successor_id", "sound"
    )
    store_checks = flagged_pairs.groupBy("store_id").agg(
        expr("count(*) = 1 AND bool_and(sound) AS sound")
    )
    if invalid_store := store_checks.filter("NOT sound").first():
        raise ValueError(
            f"store {invalid_store.store_id} needs one successor that stays open"
        )

    stock = skew_join(shop.stock(), pairs, "store_id", "left")
    transfers = stock.filter("successor_id IS NOT NULL").selectExpr(
        "store_id AS from_store_id", "successor_id AS to_store_id", "isbn", "quantity"
    )
    merged = (
        stock.withColumn("store_id", coalesce("successor_id", "store_id"))
        .groupBy(*STOCK_KEY)
        .agg(
            F.sum("quantity").alias("quantity"),
            total(expr("if(successor_id IS NULL, NULL, quantity)")).alias("received"),
            bool_or(isnull("quantity")).alias("recount"),
        )
    )
    with SnapshotFolder(shop.spark, output).create() as snapshot:
        tables = {
            "stores": open_stores,
            "stores_inventory": merged,
            "handovers": transfers,
        }
        return snapshot.write_all(tables)["stores_inventory"]


def close_stores(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge stores with the same name and city into the one with the lowest id; return the stock."""
    shop = open_shop(spark, source)
    successor_id = (
        F.min("store_id").over(Window.partitionBy("name", "city")).alias("successor_id")
    )
    pairs = shop.stores("name", "city").dropna().select("store_id", successor_id)
    return merge_stores(shop, pairs.filter("store_id != successor_id"), output)


def erase_customer_ids(shop: Shop, ids: DataFrame, output: Output = None) -> DataFrame:
    """Delete customers and anonymise their reviews. Unknown ids are ignored.

    Writes ``customers`` and ``reviews`` to one snapshot. Returns the reviews, with ``anonymised``
    set where this run removed the customer. Older snapshots are unchanged and still contain the
    erased rows.
    """
    erased_ids = shop.customers().join(
        ids.toDF("customer_id"), "customer_id", "left_semi"
    )
    erased_ids = materialize(erased_ids)
    shop = shop.partitioned(customers="id", reviews="id")
    # Run the skewed customer_id join on key columns only, so review text is shuffled only by id.
    review_keys = shop.delivered("reviews").select("id", "customer_id")
    affected_ids = (
        skew_join(review_keys, erased_ids, "customer_id", "left_semi")
        .select("id")
        .distinct()
    )
    reviews = (
        shop.table("reviews")
        .join(affected_ids.withColumn("anonymised", lit(True)), "id", "left")
        .fillna({"anonymised": False})
        .withColumn("customer_id", expr("if(anonymised, NULL, customer_id)"))
        .select(*REVIEWS.columns, "anonymised")
    )
    customers = shop.table("customers").join(erased_ids.toDF("id"), "id", "left_anti")
    with SnapshotFolder(shop.spark, output).create() as snapshot:
        return snapshot.write_all({"customers": customers, "reviews": reviews})[
            "reviews"
        ]


def erase_customers(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    inactive_since: date = date(2022, 6, 1),
) -> DataFrame:
    """Erase customers with no review since ``inactive_since``, and anonymise their reviews."""
    shop = open_shop(spark, source)
    recent_reviews = shop.delivered("reviews").filter(
        col("date_submitted") >= local_time(inactive_since)
    )
    active_ids = recent_reviews.select("customer_id").distinct()
    return erase_customer_ids(shop, shop.customers().subtract(active_ids), output)
