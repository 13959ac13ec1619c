"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning defaults. These settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs exceed the default codegen cache size of 100 classes, which would force recompilation for every batch or wave.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes 45-column plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Hourly rows expand to about 20x their Parquet size in a sort, so a default 128 MB split would need gigabytes of memory.
SORTED_SPLIT_BYTES = 16 * 2**20
FILES_PER_SPLIT = 4
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("meteomart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def limit_split_size(
    spark: SparkSession, size: int = SORTED_SPLIT_BYTES
) -> Iterator[None]:
    """Temporarily cap input splits at ``size`` bytes, for actions whose tasks buffer their entire input.

    This applies to sorts and to shuffles into more than 200 partitions. Data that spills is written to disk twice.
    Each task reads at most ``FILES_PER_SPLIT`` files, however small they are.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_size = min(parse_bytes(spark.conf.get(_SPLIT_SETTING)), size)
    open_cost = max(
        parse_bytes(spark.conf.get(_OPEN_COST_SETTING)), split_size // FILES_PER_SPLIT
    )
    with override_setting(spark, _SPLIT_SETTING, split_size), override_setting(
        spark, _OPEN_COST_SETTING, open_cost
    ):
        yield


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs can use task slots a large job leaves idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
