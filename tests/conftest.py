from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from shelfworks import Shop
from shelfworks.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import build_shop, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch unintended conversions of local timestamps.
            "spark.sql.session.timeZone": "Europe/Stockholm",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def shop_of(spark: SparkSession) -> Callable[..., Shop]:
    return partial(build_shop, spark)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lose_shuffle_output(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Unregister all shuffle output every few seconds, and on demand via the yielded function."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def remove_map_outputs() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def remove_periodically() -> None:
        while not stop_event.wait(3):
            remove_map_outputs()

    thread = Thread(target=remove_periodically)
    thread.start()
    yield remove_map_outputs
    stop_event.set()
    thread.join()
