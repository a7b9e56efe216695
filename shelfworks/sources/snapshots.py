"""Versioned snapshots of job output.

Jobs never overwrite existing output. Each run writes its tables to a new subfolder of the output
folder and then adds a completion marker; readers ignore subfolders without one. A run's tables
therefore become visible atomically, an interrupted run leaves the previous snapshot readable, and
no atomic rename is required. An output folder supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfworks.session import run_concurrently
from shelfworks.sources import files
from shelfworks.sources.scratch import new_scratch_path

COMPLETION_MARKER = "_COMPLETE"

# Snapshots are retained, so use a codec that compresses better than Spark's default.
_CODEC = "zstd"

# A job's output location. None means a new folder under spark.checkpoint.dir.
Output = str | PathLike | None


@dataclass(frozen=True)
class Snapshot:
    """The tables written by one job run or streaming micro-batch."""

    spark: SparkSession
    number: int
    path: str

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(files.escape_glob(self.location(name)))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        df.write.parquet(self.location(name), compression=_CODEC)
        return self.read(name, df.schema)

    def write_parts(
        self, name: str, df: DataFrame, partition_by: str, sort_by: Sequence[str]
    ) -> None:
        """Write a table in one pass as sorted files in ``<partition_by>=<value>`` partitions."""
        sorted_df = df.sortWithinPartitions(partition_by, *sort_by)
        sorted_df.write.parquet(
            self.location(name), partitionBy=partition_by, compression=_CODEC
        )

    def write_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        writes = (partial(self.write, name, df) for name, df in dfs.items())
        return dict(zip(dfs, run_concurrently(self.spark, writes), strict=True))


class SnapshotFolder:
    """Lists and creates snapshots in one output folder."""

    def __init__(self, spark: SparkSession, path: Output = None) -> None:
        self.spark = spark
        self.path = resolve_output_path(spark, path)

    def complete(self) -> list[Snapshot]:
        """Return all complete snapshots, oldest first."""
        markers = files.glob_paths(
            self.spark, f"{files.escape_glob(self.path)}/[0-9]*/{COMPLETION_MARKER}"
        )
        folder_names = [marker.split("/")[-2] for marker in markers]
        return [
            Snapshot(self.spark, int(name.partition("-")[0]), f"{self.path}/{name}")
            for name in folder_names
        ]

    def latest(self) -> Snapshot:
        """Return the latest complete snapshot."""
        snapshots = self.complete()
        if not snapshots:
            raise FileNotFoundError(f"{self.path} holds no complete snapshot")
        return snapshots[-1]

    def next_number(self) -> int:
        return max((snapshot.number + 1 for snapshot in self.complete()), default=0)

    @contextmanager
    def create(self, number: int | None = None) -> Iterator[Snapshot]:
        """Yield a new snapshot and commit it when the block exits without an error.

        Pass the next snapshot ``number``, if known, to avoid listing the folder.
        """
        number = self.next_number() if number is None else number
        snapshot = Snapshot(
            self.spark, number, f"{self.path}/{number:08d}-{uuid4().hex[:12]}"
        )
        yield snapshot
        files.make_empty_file(self.spark, snapshot.location(COMPLETION_MARKER))


def resolve_output_path(spark: SparkSession, output: Output) -> str:
    """Resolve a job's ``output`` to a path, defaulting to a new scratch path."""
    return (
        new_scratch_path(spark, "output") if output is None else str(output).rstrip("/")
    )


def write_snapshot(df: DataFrame, output: Output, name: str) -> DataFrame:
    """Write one table as a new snapshot and read it back."""
    with SnapshotFolder(df.sparkSession, output).create() as snapshot:
        return snapshot.write(name, df)
