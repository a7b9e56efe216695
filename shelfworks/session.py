"""Helpers for building a Spark session and running independent actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Threads share the catalog, so hold this lock while creating a view or table and reading it back.
CATALOG_LOCK = RLock()

# Sorting or grouping this many narrow rows takes a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000

DEFAULT_SPARK_CONF = {
    # Joins rely on AQE to split skewed partitions and choose broadcasts from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Micro-batches and iterative jobs reuse more generated code than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The plan description is rebuilt after every stage, so simple mode saves time on large plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default configuration and any ``overrides``.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster.
    """
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("shelfworks").config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed to stay within ``ROWS_PER_TASK`` and use all cores.

    AQE sizes partitions by compressed bytes, which is a poor estimate of task memory when rows
    compress very well or fan out after the shuffle.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
