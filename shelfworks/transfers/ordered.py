"""Applies transfer requests as if they ran sequentially, in ``seq`` order.

Each transfer changes the stock available to the next, so net sums give wrong results. However, a
request affects a single ISBN, so books are independent: stock and requests are shuffled once by
``lane``, a hash of the ISBN, and all books are processed in parallel.

Spark sorts each lane, stock first and then by ``seq``, and streams the rows through the fold. A
task keeps one batch and one book's stock in memory, however many requests that book has.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfworks.operators.joins import flag_matches, union_all
from shelfworks.sources.shop import Shop
from shelfworks.transfers import fold

# Serialize the fold module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(fold)


def apply_requests(
    shop: Shop, rule: fold.TransferRule = fold.guarded, retry: bool = False
) -> DataFrame:
    """Apply the shop's requests to its opening stock using ``apply_to_stock``."""
    stock = shop.delivered("stores_inventory")
    requests = shop.delivered("move_requests")
    return apply_to_stock(stock, requests, shop.stores(), rule, retry)


def apply_to_stock(
    stock: DataFrame,
    requests: DataFrame,
    stores: DataFrame,
    rule: fold.TransferRule = fold.guarded,
    retry: bool = False,
) -> DataFrame:
    """Return one row per request with its outcome. Stock and requests may contain duplicates.

    Adds the columns in ``fold.RESULT_DDL``; ``moved_in_pass`` is null for a rejected request.
    With ``retry``, rejected requests are retried until a full pass accepts none of them.
    """
    destinations = stores.selectExpr("store_id AS to_store_id")
    requests = flag_matches(requests, destinations, "to_store_id", "known_destination")
    stock_rows = stock.selectExpr("store_id AS from_store_id", "isbn", "quantity")
    combined = union_all([requests, stock_rows]).withColumns(
        {
            name: col(name).cast("bigint")
            for name in ("from_store_id", "to_store_id", "quantity")
        }
    )
    # Requests with a null ISBN affect no stock, so distribute them by seq to avoid skew.
    partition_key = expr("xxhash64(coalesce(isbn, string(seq)))")
    # Hashes do not compress, so add the column only after the shuffle.
    combined = combined.repartition(partition_key).withColumn("lane", partition_key)
    input_ddl = ", ".join(f"{name} {data_type}" for name, data_type in combined.dtypes)
    process_partition = partial(fold.fold_partition, rule=rule, retry=retry)
    return (
        combined.sortWithinPartitions("lane", "seq")
        .mapInArrow(process_partition, f"{input_ddl}, {fold.RESULT_DDL}")
        .drop("lane")
    )


def get_referenced_stock_keys(requests: DataFrame) -> DataFrame:
    """Return the (store, ISBN) keys that the requests reference as source or destination."""
    return requests.selectExpr(
        "explode(array(from_store_id, to_store_id)) AS store_id", "isbn"
    )
