"""Streaming file sources for feeds, and backfills that replay historical data through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from os import PathLike
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfworks.schema import TABLES
from shelfworks.sources import files
from shelfworks.sources.shop import Shop
from shelfworks.sources.snapshots import Output, resolve_output_path
from shelfworks.streaming.results import StreamResults

DEFAULT_NUM_DELIVERIES = 3


def read_inbox(
    spark: SparkSession,
    inbox: str | PathLike,
    table_name: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``<inbox>/<table>`` using the table's declared schema.

    If order matters, a delivery must arrive atomically: as one file or a folder moved into place.
    ``batch_bytes`` splits a backlog into micro-batches of about that size, oldest files first.
    This may split one delivery's files across batches.
    """
    reader = spark.readStream.schema(TABLES[table_name].ddl).option(
        "recursiveFileLookup", True
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(files.escape_glob(f"{inbox}/{table_name}"))


def backfill(
    shop: Shop,
    start_query: Callable[..., StreamingQuery],
    arrival_order: Mapping[str, str],
    output: Output = None,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> StreamResults:
    """Replay raw stored tables through a streaming query in several deliveries.

    ``arrival_order`` maps each input table of ``start_query`` to its numeric ordering column.
    The query restarts from its checkpoint for each delivery, like a scheduled job, and can
    continue with live deliveries to the same inbox afterwards.
    """
    spark = shop.spark
    folder = resolve_output_path(spark, output)
    inbox = f"{folder}/inbox"
    run_id = f"backfill-{uuid4().hex[:12]}"
    if files.exists(spark, inbox):
        # An interrupted backfill may have left a partial delivery; process the rest along with it.
        num_deliveries = 1
    for name, order_column in arrival_order.items():
        df = shop.delivered(name)
        df = df.withColumn(
            "delivery", _assign_delivery_number(df, order_column, num_deliveries)
        )
        df.write.partitionBy("delivery").parquet(f"{folder}/{run_id}/{name}")

    for delivery_number in range(num_deliveries):
        for name in arrival_order:
            staging_path = f"{folder}/{run_id}/{name}/delivery={delivery_number}"
            if not files.exists(spark, staging_path):
                # An empty delivery still triggers a micro-batch, which persists the initial state.
                shop.delivered(name).limit(0).write.parquet(staging_path)
            files.move(
                spark, staging_path, f"{inbox}/{name}/{run_id}-{delivery_number}"
            )
        streams = [read_inbox(spark, inbox, name) for name in arrival_order]
        start_query(*streams, folder).awaitTermination()
    return StreamResults.in_folder(spark, folder)


def _assign_delivery_number(
    df: DataFrame, order_column: str, num_deliveries: int
) -> Column:
    """Assign rows to approximate quantile buckets, numbered by ascending ``order_column``."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    quantiles = (
        df.approxQuantile(order_column, probabilities, 0.01) if probabilities else []
    )
    return sum(
        ((col(order_column) >= quantile).cast("int") for quantile in quantiles), lit(0)
    )
