"""Parquet tables with atomic commits, which a job can safely update while reading them.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses the table. Here
each write goes to a new numbered directory, which becomes visible only once it has a commit marker::

    trips_fact/write=000001-all/load_year=2025/load_month=1/...
    trips_fact/write=000002-months/load_year=2025/load_month=1/...

Writes are therefore atomic, and no job deletes another job's output. Concurrent writers to the
same table are not supported.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, year
from pyspark.sql.types import StructType

from tripstar.months import LOAD_MONTH_COLUMNS, Month, count_rows_by_month
from tripstar.sources import filesystem
from tripstar.sources.scratch import materialize, own_scratch
from tripstar.sources.tables import create_literal_df

_COMMIT_MARKER = "_COMMITTED"
_LAST_KEY_PREFIX = "_LAST_KEY."

# Directory name suffixes for each write mode: full overwrite, month overwrite and append.
_ALL = "all"
_MONTHS = "months"
_NOTHING = "append"


class _StagedWrite(NamedTuple):
    """An uncommitted write and the metrics observed while it ran."""

    folder: str
    last_key: int | None
    totals: dict[str, Any]


class ParquetTable:
    """A table with a declared schema that supports append and overwrite.

    ``key`` names a column whose high-water mark is tracked across writes. Rows within each file
    are sorted by ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        key: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.key = key
        self.sort_by = tuple(sort_by)
        self._own_writes: list[str] = []

    def exists(self) -> bool:
        return bool(self._live_writes())

    def read(self) -> DataFrame:
        """Return a snapshot that later writes do not affect, empty if nothing is committed."""
        return self._read(self._live_writes())

    def append(self, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append ``df`` and return its observed metrics. An empty write is discarded."""
        staged = self._write(df, _NOTHING, metrics)
        if staged.totals["_rows"]:
            self._commit(staged)
        else:
            filesystem.remove_directory(self.spark, staged.folder)
        return {name: staged.totals[name] for name in metrics}

    def replace(self, df: DataFrame) -> None:
        self._commit(self._write(df, _ALL, {}))

    def copy_from(self, source: "ParquetTable") -> None:
        """Overwrite this table with the rows of ``source`` and carry over its high-water mark."""
        staged = self._write(source.read(), _ALL, {})
        self._commit(
            staged._replace(last_key=source._highest_key()) if self.key else staged
        )

    def clear(self) -> None:
        self.replace(self._read([]))

    def last_key(self) -> int:
        """Return the highest ``key`` value ever committed to this table, or 0.

        Every commit records this value, so it survives row deletion and needs no table scan.
        """
        return self._highest_key() or 0

    def folders(self) -> list[str]:
        """List the current snapshot's directories, for tools that read Parquet directly."""
        return [f"{self.path}/{write}" for write in self._live_writes()]

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while no job is running."""
        live_writes = set(self._live_writes())
        writes = filesystem.find(self.spark, self.path, "write=*")
        return [f"{self.path}/{write}" for write in writes if write not in live_writes]

    def free_own_writes(self) -> None:
        """Delete unused directories written by this instance, invalidating snapshots using them."""
        own_prefixes = tuple(f"{folder}/" for folder in self._own_writes)
        for folder in self.unused_folders():
            if f"{folder}/".startswith(own_prefixes):
                filesystem.remove_directory(self.spark, folder)

    def _highest_key(self) -> int | None:
        writes = self._live_writes()
        if not writes:
            return None
        if markers := filesystem.find(
            self.spark, f"{self.path}/{writes[-1]}", f"{_LAST_KEY_PREFIX}*"
        ):
            return json.loads(markers[0].removeprefix(_LAST_KEY_PREFIX))
        return self._read(writes).agg(F.max(self.key)).first()[0]

    def _live_writes(self) -> list[str]:
        """List committed writes from the last full overwrite onward, oldest first."""
        markers = filesystem.find(self.spark, self.path, f"write=*/{_COMMIT_MARKER}")
        writes = sorted(
            (marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers),
            key=_parse_write_number,
        )
        start = max(
            (i for i, write in enumerate(writes) if write.endswith(_ALL)), default=0
        )
        return writes[start:]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = (filesystem.escape_glob(f"{self.path}/{folder}") for folder in folders)
        return reader.parquet(*paths).select(*self.schema.names)

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _write(
        self, df: DataFrame, suffix: str, metrics: dict[str, Column]
    ) -> _StagedWrite:
        last_number = max(
            map(_parse_write_number, filesystem.find(self.spark, self.path, "write=*")),
            default=0,
        )
        folder = f"{self.path}/write={last_number + 1:06d}-{suffix}"
        metrics = {**metrics, "_rows": count("*"), "_key": F.max(self.key or lit(0))}
        observation = Observation()
        observed_df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        output_df = self._stored_columns(observed_df)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        output_df.write.parquet(folder, partitionBy=self.partition_by or None)
        self._own_writes.append(folder)
        return _StagedWrite(folder, observation.get["_key"], observation.get)

    def _commit(self, staged: _StagedWrite) -> None:
        if self.key:
            known_keys = {self._highest_key(), staged.last_key} - {None}
            last_key = json.dumps(max(known_keys, default=None))
            filesystem.create_file(
                self.spark, f"{staged.folder}/{_LAST_KEY_PREFIX}{last_key}"
            )
        filesystem.create_file(self.spark, f"{staged.folder}/{_COMMIT_MARKER}")


class MonthlyTable(ParquetTable):
    """A table partitioned by month, whose partitions can be read and overwritten independently.

    Rows are partitioned by load month, or by the calendar month of the non-null column ``dated_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
        key: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        partition_by = (
            ("calendar_year", "calendar_month") if dated_by else LOAD_MONTH_COLUMNS
        )
        super().__init__(spark, path, schema, partition_by, key, sort_by)
        self.dated_by = dated_by

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the given months, or the whole table if ``months`` is None."""
        folders, _ = self._month_folders()
        if months is not None:
            partitions = tuple(map(self._folder_name, months))
            folders = [folder for folder in folders if folder.endswith(partitions)]
        return self._read(folders)

    def writes_by_month(self) -> dict[Month, list[str]]:
        """Map each month to its write names, newest first. These identify the month's version."""
        writes: dict[Month, list[str]] = {}
        for folder in self._month_folders()[0]:
            write, *parts = folder.split("/")
            month = Month(*(int(part.partition("=")[2]) for part in parts))
            writes.setdefault(month, []).append(write)
        return writes

    def replace_months(self, df: DataFrame, months: Collection[Month]) -> None:
        """Overwrite ``months`` with ``df``, whose rows must all fall within those months.

        A month with no rows in ``df`` is emptied.
        """
        with self.staging(df, months, replace=True):
            pass

    @contextmanager
    def staging(
        self,
        df: DataFrame,
        months: Collection[Month],
        replace: bool,
        label: str = "",
        **metrics: Column,
    ) -> Iterator[dict[str, Any]]:
        """Stage an overwrite of, or append to, ``months``, with ``label`` in the write's name.

        Yields the observed ``metrics`` of the written rows. The write is committed only if the
        block exits without an exception.
        """
        suffix = "-".join(filter(None, [label, _MONTHS if replace else _NOTHING]))
        staged = self._write(df, suffix, metrics)
        yield {name: staged.totals[name] for name in metrics}
        for month in months:
            filesystem.make_directory(
                self.spark, f"{staged.folder}/{self._folder_name(month)}"
            )
        self._commit(staged)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` by ``key``, rewriting only the months it contains."""
        with own_scratch(self.spark):
            df = materialize(df)
            if months := self.months_of(df):
                unchanged_df = self.read(months).join(df, list(key), "left_anti")
                self.replace_months(unchanged_df.unionByName(df), months)

    def months_of(self, df: DataFrame) -> list[Month]:
        """Return the month partitions that ``df`` would be written to."""
        return list(count_rows_by_month(self._with_month(df), self.partition_by))

    def folders(self) -> list[str]:
        live, _ = self._month_folders()
        return [f"{self.path}/{folder}" for folder in live]

    def unused_folders(self) -> list[str]:
        _, superseded = self._month_folders()
        return super().unused_folders() + [
            f"{self.path}/{folder}" for folder in superseded
        ]

    def _month_folders(self) -> tuple[list[str], list[str]]:
        """Return the live partition directories and those superseded by a later write."""
        live = []
        superseded = []
        overwritten_partitions = set()
        for write in reversed(self._live_writes()):
            partitions = filesystem.find(
                self.spark, f"{self.path}/{write}", "*_year=*/*_month=*"
            )
            for partition in partitions:
                (superseded if partition in overwritten_partitions else live).append(
                    f"{write}/{partition}"
                )
            if write.endswith(_MONTHS):
                overwritten_partitions.update(partitions)
        return live, superseded

    def _folder_name(self, month: Month) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, month)
        )

    def _with_month(self, df: DataFrame) -> DataFrame:
        if not self.dated_by:
            return df
        year_col, month_col = self.partition_by
        return df.withColumns(
            {year_col: year(self.dated_by), month_col: F.month(self.dated_by)}
        )

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return self._with_month(super()._stored_columns(df))


def find_unused_directories(spark: SparkSession, folder: str) -> list[str]:
    """List unused directories of all tables in ``folder``, such as a warehouse or stream output."""
    table_names = sorted(
        {path.split("/")[0] for path in filesystem.find(spark, folder, "*/write=*")}
    )
    # Only directory names are inspected, so an empty schema is sufficient.
    tables = (
        MonthlyTable(spark, f"{folder}/{name}", StructType()) for name in table_names
    )
    return [unused for table in tables for unused in table.unused_folders()]


def _parse_write_number(write: str) -> int:
    return int(write.removeprefix("write=").partition("-")[0])
