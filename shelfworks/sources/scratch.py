"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfworks.session import is_local
from shelfworks.sources import files

_working_folders: ContextVar[list[str] | None] = ContextVar(
    "working_folders", default=None
)
_local_folder: str | None = None


def set_local_checkpoint_folder(folder: str | None) -> None:
    """Name the folder that stands in for an unset ``spark.checkpoint.dir`` outside a cluster."""
    global _local_folder
    _local_folder = folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and is_local(spark):
        folder = _local_folder
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, namespaced by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_folder(spark)}/shelfworks-{app_id}/{prefix}-{uuid4().hex}"


def new_working_path(spark: SparkSession) -> str:
    """Return a unique temporary path that the enclosing ``cleaned_up`` block, if any, deletes."""
    path = new_scratch_path(spark, "step")
    if (temp_paths := _working_folders.get()) is not None:
        temp_paths.append(path)
    return path


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Job output is kept.

    Lazy DataFrames may still depend on those tables, so write or collect them inside the block.
    """
    temp_paths = []
    token = _working_folders.set(temp_paths)
    try:
        yield
    finally:
        _working_folders.reset(token)
        for path in temp_paths:
            fs, hadoop_path = files.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result is
    columnar and has accurate size statistics, enabling downstream pruning and better join plans.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_working_path(spark)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))
