"""Spark session setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Speculative execution of a send task would duplicate its endpoint calls.
    "spark.speculation": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Load waves and micro-batches rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from cluster config."""
    builder = SparkSession.builder.appName("rowferry")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args)``, which runs Spark actions concurrently in a thread pool.

    Independent writes share the cluster instead of leaving it idle during planning or straggler
    tasks. On exit, waits for all futures and raises the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
