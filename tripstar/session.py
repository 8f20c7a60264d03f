"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Required to read trip files with nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # The JVM does not JIT-compile methods above this size, and wide codegen stages come close to it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One load generates more classes than the default cache holds (100), forcing the next to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. ``spark-submit`` sets the master and resources."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that small ones do not leave the cluster idle.

    Returns their results in order. If a job fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        # Each wrapper copies the caller's Spark local properties, which threads must not share.
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
