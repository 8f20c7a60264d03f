"""Run NumPy and Arrow code on the executors in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tripstar.sources.filesystem import create_file
from tripstar.sources.scratch import new_scratch_path

type Batches = Iterable[pa.RecordBatch]

_CHUNK_SIZE = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parent.parent
_PACKAGE_ZIP_NAME = "tripstar-library.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors and limit the Arrow batch size.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _CHUNK_SIZE)
    sc = spark.sparkContext
    if any(path.endswith(_PACKAGE_ZIP_NAME) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, _PACKAGE_ZIP_NAME)
    create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a string, binary or array column, one bounded chunk at a time."""
    prepare_workers(SparkSession.active())

    def process_batch(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(batch[chunk]) for chunk in pieces(batch)])
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(process_batch, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the executors and apply a function from this library with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def pieces(values: pa.Array, chunk_size: int = _CHUNK_SIZE) -> list[slice]:
    """Return slices of ``values``, each at most ``chunk_size`` bytes or elements plus one value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // chunk_size
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size`` rows. The last batch may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= batch_size:
            combined = pa.concat_batches(buffered)
            yield combined[:batch_size]
            buffered = [combined[batch_size:]]
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)
