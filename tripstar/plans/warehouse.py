"""Star schema warehouse: a fact table, five dimensions and a load ledger in one directory."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tripstar import schemas
from tripstar.months import Month
from tripstar.plans.dimensions import SEED_CODES, build_code_rows
from tripstar.session import run_concurrently
from tripstar.sources.parquet_table import MonthlyTable, ParquetTable
from tripstar.sources.scratch import new_scratch_path
from tripstar.sources.tables import TableDirectory, Tables, create_literal_df

# Label for fact table writes that contain a single chunk of a month.
CHUNK_LABEL = "piece"


class Warehouse:
    """Warehouse tables stored under ``path``. Reports read a table with ``warehouse[name]``."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("the warehouse path must be set")
        self.spark = spark
        self.path = path

        def build_table[Kind](table_cls: type[Kind], name: str, **options: Any) -> Kind:
            return table_cls(
                spark, f"{path}/{name}", schemas.WAREHOUSE_TABLES[name], **options
            )

        # Sort the files so that Parquet min/max statistics enable data skipping.
        self.facts = build_table(
            MonthlyTable, "trips_fact", key="trip_id", sort_by=["pickup_datetime_id"]
        )
        self.datetimes = build_table(
            MonthlyTable,
            "datetime_dim",
            dated_by="full_datetime",
            key="datetime_id",
            sort_by=["datetime_id"],
        )
        self.quarantine = MonthlyTable(spark, f"{path}/quarantine", schemas.QUARANTINE)
        self.tables: dict[str, ParquetTable] = {
            **{
                name: build_table(ParquetTable, name)
                for name in schemas.WAREHOUSE_TABLES
            },
            "trips_fact": self.facts,
            "datetime_dim": self.datetimes,
            "location_dim": build_table(
                ParquetTable, "location_dim", key="location_sk"
            ),
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(
                f"{self.path} is a warehouse, which has no table {name}"
            )
        return self.tables[name].read()

    def require_set_up(self) -> None:
        """Raise if a table is missing, so a mistyped path does not create a second warehouse."""
        missing = [name for name, table in self.tables.items() if not table.exists()]
        if missing:
            raise FileNotFoundError(
                f"{self.path} is not set up; it lacks {', '.join(missing)}"
            )

    def create_missing_tables(self) -> None:
        """Create any missing warehouse tables as empty tables, without seed codes."""
        missing = [table for table in self.tables.values() if not table.exists()]
        run_concurrently(self.spark, *(table.clear for table in missing))

    def rebuild(self) -> None:
        """Recreate all tables empty and seed the standard payment and rate codes.

        Surrogate key sequences are not reset, so published copies can identify new rows.
        """
        # Clear the ledger first, so an interrupted rebuild leaves no month marked as loaded.
        self.tables["etl_metadata"].clear()
        jobs = [
            (
                partial(table.replace, build_code_rows(table, SEED_CODES[name]))
                if name in SEED_CODES
                else table.clear
            )
            for name, table in self.tables.items()
            if name != "etl_metadata"
        ]
        run_concurrently(self.spark, *jobs, self.quarantine.clear)

    def import_tables(self, source: Tables) -> None:
        """Overwrite the seven warehouse tables with those from ``source``, such as a backup."""
        tables = self.tables.items()
        if isinstance(source, Warehouse):
            jobs = (
                partial(target.copy_from, source.tables[name])
                for name, target in tables
            )
        else:
            jobs = (partial(target.replace, source[name]) for name, target in tables)
        run_concurrently(self.spark, *jobs)

    def ledger(self) -> dict[Month, datetime]:
        return get_loaded_months(self)

    def pieces_stored(self, month: Month) -> int:
        """Count the chunks written to the fact table for a month that is loaded in chunks."""
        return sum(
            CHUNK_LABEL in write
            for write in self.facts.writes_by_month().get(month, ())
        )

    def record(self, load_times: Mapping[Month, datetime]) -> None:
        """Upsert load timestamps into the ledger, keeping one row per month."""
        table = self.tables["etl_metadata"]
        existing = self.ledger()
        if existing.keys() & load_times.keys():
            table.replace(self._ledger_rows({**existing, **load_times}))
        else:
            table.append(self._ledger_rows(load_times))

    def withdraw(self, months: Collection[Month]) -> None:
        """Roll back complete or partial loads of ``months``, keeping dimension rows and keys."""
        if not months:
            return
        remaining = {
            month: ts for month, ts in self.ledger().items() if month not in months
        }
        self.tables["etl_metadata"].replace(self._ledger_rows(remaining))
        for table in (self.facts, self.quarantine):
            table.replace_months(table.read([]), months)

    def unused_folders(self) -> list[str]:
        """List superseded directories. Deleting them frees space but does not allow key reuse."""
        tables = (*self.tables.values(), self.quarantine)
        return [folder for table in tables for folder in table.unused_folders()]

    def _ledger_rows(self, load_times: Mapping[Month, datetime]) -> DataFrame:
        """Build one ledger row per month, coalesced to produce a single output file."""
        rows = [(*month, loaded_at) for month, loaded_at in load_times.items()]
        return create_literal_df(self.spark, rows, schemas.LEDGER).coalesce(1)


def get_loaded_months(tables: Tables) -> dict[Month, datetime]:
    """Return the ledger's load timestamp for each fully loaded month, oldest month first."""
    entries = tables["etl_metadata"].select(*schemas.LEDGER.names).collect()
    return {Month(year, month): loaded_at for year, month, loaded_at in sorted(entries)}


def get_load_versions(tables: Tables) -> dict[Month, str]:
    """Return a version string for each loaded month that changes on every reload.

    No fact rows are read. For non-warehouse tables, the version is just the ledger timestamp.
    """
    writes = tables.facts.writes_by_month() if isinstance(tables, Warehouse) else {}
    return {
        month: " ".join([loaded_at.isoformat(), *writes.get(month, ())])
        for month, loaded_at in get_loaded_months(tables).items()
    }


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count of each of the seven warehouse tables."""
    count_dfs = (
        tables[name].agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name in schemas.WAREHOUSE_TABLES
    )
    return reduce(DataFrame.union, count_dfs)


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open ``path`` as either a warehouse or a directory of NAME.parquet tables."""
    warehouse = Warehouse(spark, path)
    return warehouse if warehouse.facts.exists() else TableDirectory(spark, path)


def create_working_copy(source: TableDirectory) -> Warehouse:
    """Copy a directory's warehouse tables to a scratch warehouse that a job can modify."""
    warehouse = Warehouse(source.spark, new_scratch_path(source.spark, "warehouse"))
    warehouse.import_tables(source)
    return warehouse
