"""Collect shuffle metrics for an entire job, including the DataFrames it writes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparison import find_plan_nodes

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Allows broadcasting a materialized table with a few rows, but not one with thousands.
TINY_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "6k"}


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int


def collect_shuffle_metrics(job: Callable[[], object]) -> list[ShuffleMetrics]:
    """Run a job and collect shuffle metrics for each DataFrame it writes to Parquet or returns."""
    metrics = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(df: DataFrame) -> None:
        for node in find_plan_nodes(df, "Exchange"):
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metrics.append(
                ShuffleMetrics(set(node.schema().fieldNames()), records_written)
            )

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_shuffles(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        result = job()
    if isinstance(result, DataFrame):
        record_shuffles(result)
    return metrics
