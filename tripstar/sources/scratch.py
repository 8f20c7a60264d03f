"""Scratch storage in the checkpoint directory shared by all executors."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripstar.sources.filesystem import make_temp_directory, remove_directory

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()
_tables_to_free: ContextVar[list[str] | None] = ContextVar(
    "tables_to_free", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tripstar-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that is deleted when the application ends."""
    return f"{make_temp_directory(spark, _get_application_dir(spark))}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and provides size statistics for join planning. It is deleted when the enclosing
    ``own_scratch`` block exits, or otherwise when the application ends.
    """
    return _write(rows, _new_table_path(rows.sparkSession))


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the tables materialized in this block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _tables_to_free.set(scratch_paths)
    try:
        yield
    finally:
        _tables_to_free.reset(token)
        for path in scratch_paths:
            remove_directory(spark, path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = _new_table_path(spark)
    with own_scratch(spark):
        return _write(compute(), path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return observed metrics without running an extra Spark job."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def _new_table_path(spark: SparkSession) -> str:
    path = make_temp_directory(spark, _get_application_dir(spark))
    if (scratch_paths := _tables_to_free.get()) is not None:
        scratch_paths.append(path)
    return path


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/tripstar-{spark.sparkContext.applicationId}"
