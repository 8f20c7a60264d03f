"""Load, validate and analyse a star-schema warehouse of taxi trips."""

import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tripstar.catalog import all_queries
from tripstar.months import Month
from tripstar.plans import load
from tripstar.plans.archive import archive_months
from tripstar.plans.load import LoadOptions, LoadResult, Status, TripIds
from tripstar.plans.pieces import load_chunk
from tripstar.plans.rollback import roll_back
from tripstar.plans.warehouse import Warehouse, open_tables
from tripstar.publishing.daily_summary import DailySummary
from tripstar.publishing.database import synchronize
from tripstar.publishing.export import export_trips, list_stale_exports
from tripstar.quality.constraints import count_violations
from tripstar.session import build_session
from tripstar.sources.database import Database
from tripstar.sources.landing import LandedFiles
from tripstar.sources.parquet_table import find_unused_directories

DATABASE_URL_ENV_VAR = "TRIPSTAR_DATABASE_URL"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a load or validation fails, and 2 on invalid input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstar").setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))


def _setup(args: Namespace) -> None:
    """Recreate the warehouse tables, either with seed data only or by copying existing tables."""
    warehouse = Warehouse(_get_spark(), args.warehouse)
    if args.copy_from:
        warehouse.import_tables(open_tables(_get_spark(), args.copy_from))
    else:
        warehouse.rebuild()


def _load(args: Namespace) -> int:
    """Load a monthly file or one chunk of a month, skipping data that is already loaded."""
    stores = (_open_warehouse(args), _get_landed_files(args))
    options = _build_load_options(args, args.reload)
    if args.piece is None:
        return _exit_status([load.load_month(*stores, *args.month, options)])
    return _exit_status(
        [load_chunk(*stores, args.month, args.piece, args.last, options)]
    )


def _backfill(args: Namespace) -> int:
    """Load all pending months from the landing directory, optionally within a range."""
    results = load.backfill(
        _open_warehouse(args),
        _get_landed_files(args),
        args.first,
        args.last,
        _build_load_options(args),
    )
    return _exit_status(results)


def _watch(args: Namespace) -> int:
    """Load landed months missing from the load ledger, retrying any that previously failed."""
    while True:
        results = load.watch(
            _open_warehouse(args), _get_landed_files(args), _build_load_options(args)
        )
        if not args.every:
            return _exit_status(results)
        time.sleep(args.every)


def _withdraw(args: Namespace) -> None:
    """Delete a month's fact rows and load ledger entry, making it pending again."""
    _open_warehouse(args).withdraw([args.month])


def _rollback(args: Namespace) -> None:
    """Roll back all loads after a cutoff timestamp, and any incomplete loads."""
    roll_back(_open_warehouse(args), args.cutoff)


def _archive(args: Namespace) -> None:
    """Move fact rows for all but the latest months to an archive warehouse."""
    archive_months(_open_warehouse(args), Warehouse(_get_spark(), args.to), args.keep)


def _check(args: Namespace) -> int:
    """Validate the warehouse's key constraints and location history."""
    violations = count_violations(_open_warehouse(args))
    for violation_type, count in violations.items():
        print(f"{violation_type}: {count}")
    return int(any(violations.values()))


def _export(args: Namespace) -> None:
    """Export the fact table as denormalized Parquet, replacing any previous export."""
    export_trips(_open_warehouse(args), args.output)


def _summarize(args: Namespace) -> None:
    """Merge newly loaded months into a daily summary and print its data directories."""
    warehouse = _open_warehouse(args)
    summary = DailySummary(_get_spark(), args.output)
    summary.merge(warehouse, warehouse.ledger())
    print(*summary.days.folders(), sep="\n")


def _publish(args: Namespace) -> None:
    """Sync the warehouse to a relational database."""
    synchronize(_open_warehouse(args), Database(_get_spark(), args.url))


def _unused(args: Namespace) -> None:
    """List stale directories in a warehouse or other output. Only delete them while no job runs."""
    spark = _get_spark()
    for path in (
        *find_unused_directories(spark, args.folder),
        *list_stale_exports(spark, args.folder),
    ):
        print(path)


def _list(args: Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:37}{query.__doc__}")


def _query(args: Namespace) -> None:
    """Run a query, and write its result or show its first rows."""
    result = all_queries()[args.name](_get_spark(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    ingest_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    ingest_parser.add_argument(
        "--trips", required=True, help="folder of the monthly trip files"
    )
    ingest_parser.add_argument(
        "--zones", required=True, help="CSV file that lists the zones"
    )
    ingest_parser.add_argument(
        "--quarantine", action="store_true", help="set unfit rows aside and go on"
    )
    ingest_parser.add_argument(
        "--month-end-times",
        action="store_true",
        help="stamp a month with its end, and not now",
    )
    ingest_parser.add_argument(
        "--trip-ids", type=TripIds, choices=TripIds, default=LoadOptions.trip_ids
    )

    parser = ArgumentParser(prog="tripstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command("setup", _setup, warehouse_parser)
    subparser.add_argument(
        "--copy-from", help="a warehouse, or a folder of NAME.parquet tables"
    )

    subparser = add_command("load", _load, ingest_parser)
    subparser.add_argument("month", type=Month.parse, metavar="YYYY-MM")
    subparser.add_argument(
        "--reload", action="store_true", help="replace the month if it is loaded"
    )
    subparser.add_argument(
        "--piece", type=int, help="the file is this piece of the month, from 0"
    )
    subparser.add_argument(
        "--last", action="store_true", help="this piece completes the month"
    )

    subparser = add_command("backfill", _backfill, ingest_parser)
    subparser.add_argument("--first", type=Month.parse, metavar="YYYY-MM")
    subparser.add_argument("--last", type=Month.parse, metavar="YYYY-MM")

    subparser = add_command("watch", _watch, ingest_parser)
    subparser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking this often"
    )

    subparser = add_command("withdraw", _withdraw, warehouse_parser)
    subparser.add_argument("month", type=Month.parse, metavar="YYYY-MM")

    subparser = add_command("rollback", _rollback, warehouse_parser)
    subparser.add_argument(
        "cutoff", type=datetime.fromisoformat, help="such as 2025-03-01T12:00"
    )

    subparser = add_command("archive", _archive, warehouse_parser)
    subparser.add_argument("--to", required=True, help="folder of the archive")
    subparser.add_argument(
        "--keep", type=int, required=True, help="number of months that stay"
    )

    add_command("check", _check, warehouse_parser)
    add_command("export", _export, warehouse_parser).add_argument(
        "--output", required=True
    )
    add_command("summarize", _summarize, warehouse_parser).add_argument(
        "--output", required=True
    )

    subparser = add_command("publish", _publish, warehouse_parser)
    subparser.add_argument(
        "--url",
        default=os.environ.get(DATABASE_URL_ENV_VAR),
        help=f"JDBC URL; by default ${DATABASE_URL_ENV_VAR}",
    )

    add_command("unused", _unused).add_argument("folder")
    add_command("list", _list)

    subparser = add_command("query", _query)
    subparser.add_argument("name", choices=all_queries(), metavar="NAME")
    subparser.add_argument(
        "--tables", required=True, help="a warehouse, or a folder of tables"
    )
    subparser.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("tripstar")


def _open_warehouse(args: Namespace) -> Warehouse:
    warehouse = Warehouse(_get_spark(), args.warehouse)
    warehouse.require_set_up()
    return warehouse


def _get_landed_files(args: Namespace) -> LandedFiles:
    return LandedFiles(_get_spark(), args.trips, args.zones)


def _build_load_options(args: Namespace, reload: bool = False) -> LoadOptions:
    clock = None if args.month_end_times else load.wall_clock
    return LoadOptions(clock, reload, args.quarantine, args.trip_ids)


def _exit_status(results: Sequence[LoadResult]) -> int:
    return int(any(result.status == Status.FAILED for result in results))
