"""SparkSession configuration and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Every date, hour and week in the library is UTC.
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions and oversized date partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Messages with duplicate JSON keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus tuning defaults for options that are not already set."""
    tuning_defaults = {
        # By default Spark starts one task per partition directory, which costs more than the listing itself.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, 8
        ),
        # A small result can still span many date partitions, which a single task would write sequentially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # Events take over 10x their on-disk size in memory, and date-partitioned writes sort each task's input.
        "spark.sql.files.maxPartitionBytes": "32m",
        # Events are stored in several layers, and Snappy cannot compress the hexadecimal keys of the star schema.
        "spark.sql.parquet.compression.codec": "zstd",
    }
    unset_defaults = {
        name: value
        for name, value in tuning_defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | unset_defaults).items():
        spark.conf.set(name, value)
    return spark


def start_session(
    app_name: str = "playlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and its resources come from `settings` or from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        # Streaming and iterative jobs rerun the same plans, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every expression takes longer than planning most queries.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently, so small jobs can use the cores a large one leaves idle.

    Waits for all jobs to finish and raises the first failure in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
