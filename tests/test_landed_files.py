"""Test the monthly trip file and zone file readers with synthetic data."""

from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import MONDAY, DST_GAP_START, make_trip_file_table, make_trip
from tripstar.months import Month
from tripstar.schemas import TRIPS_RAW
from tripstar.sources import trip_files
from tripstar.sources.zone_files import NULL_TOKENS, read_zone_files

JANUARY, FEBRUARY = Month(2025, 1), Month(2025, 2)


def replace_column(table, name, values):
    return table.set_column(table.schema.get_field_index(name), name, pa.array(values))


def test_files_with_schema_drift_are_conformed_to_raw_schema(spark, tmp_path):
    baseline = make_trip_file_table(
        [make_trip(DST_GAP_START, passenger_count=3, extra=None, mta_tax=None)]
    )
    drifted = replace_column(baseline, "passenger_count", [2.9])
    drifted = replace_column(drifted, "extra", [float("nan")])
    drifted = replace_column(
        drifted, "tpep_pickup_datetime", [DST_GAP_START.replace(tzinfo=UTC)]
    )
    dropoff_ns = (
        baseline["tpep_dropoff_datetime"].combine_chunks().cast(pa.timestamp("ns"))
    )
    drifted = replace_column(drifted, "tpep_dropoff_datetime", dropoff_ns)
    drifted = drifted.drop_columns("mta_tax").append_column(
        "file_name", [["undeclared"]]
    )
    drifted = drifted.rename_columns([name.upper() for name in drifted.column_names])
    pq.write_table(baseline, trip_files.get_month_path(tmp_path, JANUARY))
    pq.write_table(drifted, trip_files.get_month_path(tmp_path, FEBRUARY))

    trips_df = trip_files.read_months(spark, str(tmp_path), [JANUARY, FEBRUARY])
    assert trips_df.schema == TRIPS_RAW
    january, february = (
        row.asDict() for row in trips_df.orderBy("load_month").collect()
    )
    assert february == {**january, "load_month": 2}


def test_row_numbers_increase_across_part_files(spark, tmp_path):
    folder = tmp_path / trip_files.FILE_NAME_TEMPLATE.format(month=JANUARY)
    folder.mkdir()
    for name, fares in {"b part": [4.0, 5.0], "a part": [1.0, 2.0, 3.0]}.items():
        table = make_trip_file_table(
            [make_trip(MONDAY, fare_amount=fare) for fare in fares]
        )
        pq.write_table(table, folder / name, row_group_size=2)
    trips_df = trip_files.read_month(spark, str(tmp_path), JANUARY).dropDuplicates(
        ["src_row"]
    )
    assert [row.fare_amount for row in trips_df.orderBy("src_row").collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_available_months_are_parsed_from_file_names(spark, tmp_path):
    for month in ("2025-02", "2024-12", "2025-13", "latest"):
        (tmp_path / trip_files.FILE_NAME_TEMPLATE.format(month=month)).touch()
    assert trip_files.list_available_months(spark, str(tmp_path)) == [
        Month(2024, 12),
        FEBRUARY,
    ]


def read_zone_rows(spark, folder, **files):
    for name, text in files.items():
        (folder / f"{name} [new].csv").write_bytes(text.encode())
    zones_df = read_zone_files(spark, str(folder)).orderBy("file_name", "line_id")
    assert zones_df.count() == len(zones_df.collect())
    return [row[2:] for row in zones_df.collect()]


def test_each_zone_file_is_parsed_with_its_own_header(spark, tmp_path):
    zones = read_zone_rows(
        spark,
        tmp_path,
        a='\ufeff"LocationID","Borough","Zone","service_zone"\n1,North,Park,Hail\n',
        b="ZONE,note,SERVICE_ZONE,BOROUGH,LOCATIONID\r\nDocks,x,Call,South,2\r\n",
        c="locationid,borough,zone\n3,East,Hill\n",
        d="",
    )
    assert zones == [(1, "North", "Park", "Hail"), (2, "South", "Docks", "Call")]


@pytest.mark.parametrize("ends", [["\n"], ["\r\n"], ["\n", "\r\n"], ["\r\n", "\n"]])
def test_parses_csv_edge_cases_and_drops_malformed_records(spark, tmp_path, ends):
    expected_by_record = {
        '1,"North, far","The ""Old"" Town", N/A': (
            1,
            "North, far",
            'The "Old" Town',
            " N/A",
        ),
        '-2,none,"two\nlines",back\\slash': (-2, "none", "two\nlines", "back\\slash"),
        '"007",Café ,"",': (7, "Café ", None, None),
        "1,again,#1, ": (1, "again", "#1", " "),
    }
    malformed = [
        "",
        "tbd,a,b,c",
        ",a,b,c",
        " 4,a,b,c",
        "+4,a,b,c",
        "4.0,a,b,c",
        f"{2**63},a,b,c",
    ]
    lines = [
        "locationid,borough,zone,service_zone",
        *malformed,
        "5,a,b",
        "5,a,b,c,",
        *expected_by_record,
    ]
    text = "".join(line + ends[i % len(ends)] for i, line in enumerate(lines))
    assert read_zone_rows(spark, tmp_path, zones=text) == list(
        expected_by_record.values()
    )


def test_missing_value_tokens_become_null(spark, tmp_path):
    records = "".join(f'1,{token},"{token}",x\n' for token in NULL_TOKENS)
    zones = read_zone_rows(
        spark, tmp_path, zones=f"locationid,borough,zone,service_zone\n{records}"
    )
    assert zones == [(1, None, None, "x")] * len(NULL_TOKENS)
