"""Stores streaming results as one snapshot per micro-batch.

All tables in a batch are committed atomically, and a batch with a complete snapshot is never
reapplied, which gives exactly-once processing across stops and restarts.

A batch writes only new or changed rows, sorted by the last key column, so later batches can skip
irrelevant key ranges. A keyed table is read by taking the latest record for each key. Every 8th
batch also compacts the last 8, every 64th the last 64, and so on. The number of directories to
read and the write amplification therefore grow only logarithmically with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfworks.operators.joins import skew_join, seek
from shelfworks.schema import Table
from shelfworks.sources import files
from shelfworks.sources.scratch import cleaned_up
from shelfworks.sources.shop import conform_to_schema
from shelfworks.sources.snapshots import Output, Snapshot, SnapshotFolder

# Part of the on-disk layout: changing it makes existing results unreadable.
BATCHES_PER_MERGE = 8

# Duplicates may arrive arbitrarily late, so deduplication state never expires. Keep it on disk.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamResults:
    """Reads the tables written by a stream's committed batches."""

    def __init__(self, spark: SparkSession, snapshots: Sequence[Snapshot]) -> None:
        self.spark = spark
        self.snapshots = snapshots

    @classmethod
    def in_folder(cls, spark: SparkSession, output: Output) -> StreamResults:
        return cls(spark, SnapshotFolder(spark, output).complete())

    def appended(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read an append-only table, optionally filtered to the keys in ``matching``."""
        df = self._read(table.name, table.ddl)
        return df if matching is None or not self.snapshots else seek(df, matching)

    def current(
        self, table: Table, matching: DataFrame | Column | None = None
    ) -> DataFrame:
        """Read a keyed table's current state, optionally filtered to the keys in ``matching``.

        ``matching`` may also be a predicate, provided that once a version of a row satisfies it,
        all later versions do too.
        """
        changelog = self._read(
            _changelog_table_name(table), f"{table.ddl}, deleted boolean, batch int"
        )
        if isinstance(matching, Column):
            changelog = changelog.filter(matching)
        elif matching is not None and self.snapshots:
            changelog = seek(changelog, matching)
        return (
            _get_latest_records(table, changelog)
            .filter("NOT deleted")
            .select(*table.columns)
        )

    def _read(self, name: str, schema: StructType | str, first: int = 0) -> DataFrame:
        """Read the batches from ``first`` onwards, using as few directories as possible."""
        paths, batch_id = [], len(self.snapshots) - 1
        while batch_id >= first:
            path = self.snapshots[batch_id].location(
                name if _compaction_span(batch_id) == 1 else f"{name}_merged"
            )
            paths.append(files.escape_glob(path))
            batch_id -= _compaction_span(batch_id)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class MicroBatch:
    """Writes one micro-batch's snapshot and exposes earlier batches' results as ``before``."""

    def __init__(self, before: StreamResults, snapshot: Snapshot) -> None:
        self.before = before
        self._snapshot = snapshot

    @property
    def is_first(self) -> bool:
        return self._snapshot.number == 0

    def unseen(self, df: DataFrame, table: Table) -> DataFrame:
        """Return the rows whose key is not yet in the given append-only table."""
        existing = self.before.appended(table, matching=df.select(*table.key))
        return skew_join(df, existing.select(*table.key), table.key, "left_anti")

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written."""
        df = conform_to_schema(df.select(*table.columns), table)
        return self._store(table, table.name, df, merge=lambda _, df: df)

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Upsert one row per key. A row with ``deleted`` set to true deletes its key."""
        deleted_expr = "deleted" if "deleted" in changes.columns else "false AS deleted"
        cast_exprs = [f"CAST({field.name} AS {field.type})" for field in table.fields]
        changelog = changes.selectExpr(
            *cast_exprs, deleted_expr, f"{self._snapshot.number} AS batch"
        )
        self._store(
            table, _changelog_table_name(table), changelog, merge=self._compacted
        )

    def _store(
        self, table: Table, name: str, df: DataFrame, merge: Callable[..., DataFrame]
    ) -> DataFrame:
        batch_id = self._snapshot.number
        sort_key = table.key[-1]
        written = self._snapshot.write(name, df.sortWithinPartitions(sort_key))
        if _compaction_span(batch_id) > 1:
            previous = self.before._read(
                name, written.schema, first=batch_id + 1 - _compaction_span(batch_id)
            )
            merged = merge(table, previous.unionByName(written))
            self._snapshot.write(f"{name}_merged", merged.sort(sort_key))
        return written

    def _compacted(self, table: Table, changelog: DataFrame) -> DataFrame:
        """Return the latest record per key, keeping tombstones only if older batches remain."""
        has_older_batches = (
            _compaction_span(self._snapshot.number) <= self._snapshot.number
        )
        return _get_latest_records(table, changelog).filter(
            f"{has_older_batches} OR NOT deleted"
        )


def _compaction_span(batch_id: int) -> int:
    """Return how many batches, ending with ``batch_id``, are compacted together."""
    span = 1
    while (batch_id + 1) % (span * BATCHES_PER_MERGE) == 0:
        span *= BATCHES_PER_MERGE
    return span


def _get_latest_records(table: Table, changelog: DataFrame) -> DataFrame:
    value_columns = (name for name in changelog.columns if name not in table.key)
    return changelog.groupBy(*table.key).agg(
        *(max_by(c, "batch").alias(c) for c in value_columns)
    )


def _changelog_table_name(table: Table) -> str:
    """Return a separate name so that a batch's changes cannot be mistaken for the full table."""
    return f"{table.name}_versions"


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    output: Output,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint under ``output``.

    The query stops once it has caught up, unless ``every`` is a trigger interval like ``1 minute``.
    """
    spark = stream_df.sparkSession
    folder = SnapshotFolder(spark, output)
    checkpoint_path = f"{folder.path}/checkpoint"
    mismatch_message = f"the checkpoint and the results in {folder.path} do not match"
    committed = folder.complete()
    if committed and not files.exists(spark, checkpoint_path):
        raise RuntimeError(mismatch_message)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == len(committed):
            with cleaned_up(spark), folder.create(batch_id) as snapshot:
                process_batch(
                    batch_df, MicroBatch(StreamResults(spark, committed), snapshot)
                )
            committed.append(snapshot)
        elif batch_id == len(committed) - 1:
            # The batch is already written, but Spark must consume its rows to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(mismatch_message)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(spark, _STATE_STORE_CONF):
        return writer.option("checkpointLocation", checkpoint_path).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)
