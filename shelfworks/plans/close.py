"""End-to-end pipeline from raw tables to published reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64

from shelfworks.defaults import AS_OF
from shelfworks.functions.aggregates import coalesce_to_zero
from shelfworks.operators.joins import union_all
from shelfworks.plans.load import LoadedTables, load_tables
from shelfworks.plans.publish import write_reports
from shelfworks.reports.figures import aggregate_stock_by_store
from shelfworks.schema import MOVE_REQUESTS, STORED_TABLES, Table
from shelfworks.sources import files
from shelfworks.sources.scratch import materialize
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import (
    Output,
    Snapshot,
    SnapshotFolder,
    resolve_output_path,
)
from shelfworks.transfers.ledger import ledger_entries
from shelfworks.transfers.moves import write_transfers
from shelfworks.transfers.ordered import apply_requests


def _compute_input_digest(shop: Shop) -> str:
    """Compute a digest of the input rows that is independent of row order and file layout."""

    def hash_rows(table: Table) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = lit(table.name), *table.columns, *map(isnull, table.columns)
        return shop.delivered(table.name).select(xxhash64(*hash_inputs).alias("row"))

    hashes = union_all(map(hash_rows, (*STORED_TABLES, MOVE_REQUESTS)))
    return str(hashes.agg(F.sum(col("row").cast("decimal(20,0)"))).first()[0])


def run_close_pipeline(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Load the tables, apply all transfers, publish the reports and return per-store metrics.

    The stages write snapshots to ``load``, ``transfers`` and ``reports`` under the output folder.
    An interrupted run resumes after its last completed stage, unless the input has changed.
    Once the reports are published, the next call starts a new run.
    """
    raw_shop = open_shop(spark, source)
    output_path = resolve_output_path(spark, output)
    run_number = SnapshotFolder(spark, f"{output_path}/reports").next_number()
    run_marker = f"_RUN-{run_number}-{_compute_input_digest(raw_shop)}"

    def run_stage(name: str, write_fn: Callable[[Snapshot], object]) -> Snapshot:
        snapshots = SnapshotFolder(spark, f"{output_path}/{name}")
        for latest in snapshots.complete()[-1:]:
            if files.exists(spark, latest.location(run_marker)):
                return latest
        with snapshots.create() as snapshot:
            write_fn(snapshot)
            files.make_empty_file(spark, snapshot.location(run_marker))
        return snapshot

    load_snapshot = run_stage("load", lambda target: load_tables(raw_shop, target))
    opening = LoadedTables(load_snapshot).in_place_of(raw_shop)
    transfer_snapshot = run_stage(
        "transfers",
        lambda target: write_transfers(opening, apply_requests(opening), target),
    )
    closing = opening.replace(
        stores_inventory=transfer_snapshot.read("stores_inventory")
    )
    store_totals = materialize(aggregate_stock_by_store(spark, closing))
    run_stage(
        "reports", lambda target: write_reports(closing, target, as_of, store_totals)
    )

    transfer_counts = (
        ledger_entries(transfer_snapshot.read("outcomes"))
        .groupBy("store_id")
        .agg(
            count_if(col("delta") < 0).alias("moves_out"),
            count_if(col("delta") > 0).alias("moves_in"),
        )
    )
    return store_totals.join(transfer_counts, "store_id", "left").select(
        "store_id",
        *coalesce_to_zero("moves_out", "moves_in"),
        "titles",
        "units",
        "stock_value",
    )
