"""Publishes the five reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfworks.defaults import AS_OF
from shelfworks.operators.joins import union_all
from shelfworks.reports.views import register_report_views
from shelfworks.sources.shop import Shop, Source, open_shop
from shelfworks.sources.snapshots import Output, Snapshot, SnapshotFolder


def write_reports(
    shop: Shop,
    snapshot: Snapshot,
    as_of: date | None,
    store_totals: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Register the report views, then read each by name and write it to its own folder."""
    return snapshot.write_all(register_report_views(shop, as_of, store_totals))


def publish_reports(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """Publish the five reports as one snapshot and return the row count of each."""
    with SnapshotFolder(spark, output).create() as snapshot:
        reports = write_reports(open_shop(spark, source), snapshot, as_of)
    return union_all(
        report.select(lit(name).alias("report"), count("*").alias("row_count"))
        for name, report in reports.items()
    )
