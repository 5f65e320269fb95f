"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

# Compressed files expand to several times their on-disk size in memory.
_BYTES_PER_PARTITION = 64 * 1024 * 1024
_MAX_PARTITIONS = 200_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works in any classic (non-Connect) session."""
    builder = SparkSession.builder.appName("accountwatch").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_codegen_limit(spark)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the number of shuffle partitions from the input size, unless already configured.

    Spark's default of 200 is too many for a laptop and far too few for terabytes. Overestimating is cheap, since
    adaptive query execution (AQE) coalesces small partitions at runtime.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(input_bytes // _BYTES_PER_PARTITION, _MAX_PARTITIONS),
    )
    _set_conf_if_unset(spark, "spark.sql.shuffle.partitions", num_partitions)


def configure_codegen_limit(spark: SparkSession) -> None:
    """Cap the whole-stage codegen method size at the JIT compilation limit, unless already configured.

    Model scoring or CSV parsing can compile to a single method of over 8,000 bytes, which the JVM only interprets,
    running several times slower. The setting does not affect results. Jobs apply it when opening their input; plain
    transformations do not modify the session config.
    """
    _set_conf_if_unset(spark, "spark.sql.codegen.hugeMethodLimit", 8000)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so the final stages of one overlap with the scans of others.

    Results are returned in submission order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _set_conf_if_unset(spark: SparkSession, key: str, value: int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
