"""End-to-end CLI tests, from warehouse setup to reporting."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import make_trip_file_table, make_trip
from tripstar.cli import main
from tripstar.months import Month
from tripstar.plans.star import read_enriched_facts
from tripstar.plans.warehouse import Warehouse
from tripstar.sources.trip_files import get_month_path


def test_cli_end_to_end(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    zones_path = tmp_path / "zones.csv"
    zones_path.write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Old,N/A\n1,North,Park,N/A\n"
    )
    warehouse_args = ["--warehouse", warehouse.path]
    load_args = [*warehouse_args, "--trips", str(tmp_path), "--zones", str(zones_path)]

    def write_trip_file(month, *trips):
        pq.write_table(
            make_trip_file_table(trips), get_month_path(tmp_path, Month(2025, month))
        )

    write_trip_file(1, make_trip(), make_trip(seconds=0))
    write_trip_file(2, make_trip(), make_trip(vendorid=None))
    assert main(["setup", *warehouse_args]) == 0
    assert main(["load", "2025-01", *load_args]) == 0
    assert main(["backfill", *load_args]) == 1
    assert main(["backfill", *load_args, "--quarantine"]) == 0
    write_trip_file(3, make_trip())
    assert main(["watch", *load_args]) == 0
    assert main(["check", *warehouse_args]) == 0

    enriched_df = read_enriched_facts(
        warehouse, "pickup_zone", "pickup_service_zone"
    ).orderBy("trip_id")
    actual = enriched_df.select(
        "load_month", "pickup_zone", "pickup_service_zone"
    ).collect()
    assert actual == [(month, "Park", "Unknown") for month in (1, 2, 3)]

    report_path = str(tmp_path / "report")
    assert (
        main(
            ["query", "top_routes", "--tables", warehouse.path, "--output", report_path]
        )
        == 0
    )
    assert spark.read.parquet(report_path).count() == 3

    assert main(["export", *warehouse_args, "--output", str(tmp_path / "export")]) == 0
    assert spark.read.parquet(str(tmp_path / "export")).count() == 3
    capsys.readouterr()
    assert (
        main(["summarize", *warehouse_args, "--output", str(tmp_path / "summary")]) == 0
    )
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 1

    write_trip_file(4, make_trip())
    assert main(["load", "2025-04", *load_args, "--piece", "1"]) == 1
    assert main(["load", "2025-04", *load_args, "--piece", "0", "--last"]) == 0
    assert (
        main(["rollback", *warehouse_args, warehouse.ledger()[2025, 3].isoformat()])
        == 0
    )
    assert (
        main(
            [
                "archive",
                *warehouse_args,
                "--to",
                str(tmp_path / "archive"),
                "--keep",
                "1",
            ]
        )
        == 0
    )
    assert [fact.load_month for fact in warehouse["trips_fact"].collect()] == [3]
    assert main(["unused", warehouse.path]) == 0
    assert sorted(capsys.readouterr().out.split()) == sorted(warehouse.unused_folders())


def test_check_fails_on_invalid_warehouse(spark, awkward_folder, tmp_path, capsys):
    assert (
        main(["setup", "--warehouse", str(tmp_path), "--copy-from", awkward_folder])
        == 0
    )
    assert main(["check", "--warehouse", str(tmp_path)]) == 1
    assert ": 0\n" not in capsys.readouterr().out


@pytest.mark.parametrize("argv", [["setup"], ["check", "--warehouse", "nowhere"]])
def test_missing_setting_or_warehouse_exits_with_usage_error(spark, argv):
    with pytest.raises(SystemExit, match="2"):
        main(argv)
