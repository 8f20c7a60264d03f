"""Test data builders. All values are synthetic, and many are deliberately invalid."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripstar import schemas
from tripstar.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema

ORDERS_SCHEMA = build_schema(
    o_orderkey=LONG,
    o_custkey=LONG,
    o_orderstatus=STRING,
    o_orderdate=TIMESTAMP_NTZ,
    o_orderpriority=STRING,
)
SCHEMAS = {**schemas.INPUT_TABLES, **schemas.WAREHOUSE_TABLES, "orders": ORDERS_SCHEMA}

MONDAY = datetime(2025, 1, 6, 8)

# Start of the hour skipped by the daylight saving transition in the tests' time zone.
DST_GAP_START = datetime(2025, 3, 9, 2)


def make_trip(pickup=MONDAY, seconds=1800, month=1, **overrides):
    """Build a valid ten-mile raw trip from a 2025 file, with optional column overrides."""
    dropoff = (
        None if seconds is None else (pickup or MONDAY) + timedelta(seconds=seconds)
    )
    return {
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, 0.0),
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 2,
        "trip_distance": 10.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "Y",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 20.0,
        "tip_amount": 4.0,
        "total_amount": 24.0,
        "load_year": 2025,
        "load_month": month,
        **overrides,
    }


def make_zone_row(location_id, zone, month=1, borough="North"):
    return {
        "load_year": 2025,
        "load_month": month,
        "locationid": location_id,
        "borough": borough,
        "zone": zone,
        "service_zone": "Hail",
    }


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. The first column defaults to a 1-based row number, others to null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    numbered_rows = [
        {schema.names[0]: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_trip_file_table(trips):
    """Build an Arrow table in the monthly source file schema, without row numbers or load months."""
    return make_arrow_table("trips_raw", trips).select(schemas.SOURCE_COLUMNS)


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all tables to `folder` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


class _EdgeCaseRandom(random.Random):
    def mostly(self, typical_value, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else typical_value

    def moment(self):
        start = self.choice(
            [DST_GAP_START, datetime(2024, 11, 3, 1), datetime(2024, 12, 1)]
        )
        start = self.mostly(start, datetime(1969, 12, 31, 23), datetime(2031, 1, 1))
        offset = timedelta(
            weeks=self.choice([-2, -1, 0, 0, 1]), minutes=5 * self.randint(-15, 15)
        )
        return start + offset + timedelta(microseconds=self.mostly(0, 1, -1, 500_000))

    def text(self, *typical_values):
        return self.mostly(
            self.choice(typical_values),
            None,
            "",
            "Unknown",
            "north ",
            "Café",
            "Cafe\u0301",
        )


def generate_edge_case_tables(seed=0, num_rows=6000):
    """Generate tables with nulls, NaN, infinities, ties, boundary values, invalid keys and hot keys."""
    rng = _EdgeCaseRandom(seed)
    timestamps = sorted({rng.moment() for _ in range(900)} | {DST_GAP_START})
    datetime_ids = rng.sample(range(-5, 2000), len(timestamps))
    return {
        "trips_raw": _generate_edge_case_trips(rng, num_rows),
        "trips_fact": _generate_edge_case_facts(rng, num_rows, datetime_ids),
        "zone_lookup": [
            make_zone_row(
                rng.mostly(rng.randint(1, 14), None),
                rng.text("Park", "Park", "Docks"),
                rng.choice([1, 2, 4]),
                rng.text("North", "North", "South"),
            )
            for _ in range(60)
        ],
        "zone_csv": [
            {"file_name": f"{i}.csv", "csv_text": text}
            for i, text in enumerate(_ZONE_CSV_SAMPLES)
        ],
        "datetime_dim": [
            {
                "datetime_id": datetime_id,
                "full_datetime": timestamp,
                "is_weekend": rng.mostly(timestamp.weekday() > 4, None),
                "time_of_day": rng.text("Night", "Morning"),
            }
            for datetime_id, timestamp in zip(datetime_ids, timestamps)
        ],
        "location_dim": [
            {
                "location_id": rng.mostly(rng.randint(1, 12), -3, 2**40),
                "borough": rng.text("North", "South"),
                "zone": rng.text("Park", "Park", "Docks"),
                "service_zone": rng.text("Hail"),
                "valid_from": rng.choice(timestamps[::80]),
                "valid_to": rng.choice([None, None, None, *timestamps[::80]]),
                "is_current": rng.mostly(rng.random() < 0.5, None),
            }
            for _ in range(40)
        ],
        "vendor_dim": [
            {"vendor_id": 2, "vendor_name": None},
            {"vendor_id": 9, "vendor_name": "X"},
        ],
        "payment_dim": [{"payment_description": "Card"}, {"payment_type_id": 9}],
        "ratecode_dim": [{"rate_description": "Meter"}, {"ratecode_id": 8}],
        "etl_metadata": [
            {"year": 2024, "month": month, "loaded_at": datetime(2025, 6, month)}
            for month in (7, 10, 12)
        ],
        "orders": [
            {
                "o_custkey": rng.mostly(rng.choice([7, rng.randint(1, 400)]), None),
                "o_orderdate": rng.mostly(rng.moment(), None),
                "o_orderstatus": rng.choice(["O", "O", None]),
                "o_orderpriority": rng.text("HIGH", None),
            }
            for _ in range(num_rows)
        ],
    }


def _generate_edge_case_trips(rng, num_rows):
    edge_case_seconds = (None, -60, 0, 59.999999, 60, 18000, 18001)
    edge_case_miles = (None, nan, inf, -inf, 0.0, -0.0, 0.004, 1000.0, 1000.01)

    def make_random_trip():
        row = make_trip(
            pickup=rng.mostly(rng.moment(), None),
            seconds=rng.mostly(300 * rng.randint(1, 9), *edge_case_seconds),
            month=rng.randint(1, 4),
            vendorid=rng.mostly(rng.randint(1, 3), -1, 2**40),
            passenger_count=rng.mostly(1, None, 0, -1, 32767),
            trip_distance=rng.mostly(2.01, *edge_case_miles),
            ratecodeid=rng.mostly(rng.randint(1, 6), None, 0, 99),
            store_and_fwd_flag=rng.mostly("N", None, "", " ", "Y", "y", "🚕"),
            pulocationid=rng.mostly(rng.randint(1, 13), -3, 2**40),
            dolocationid=rng.randint(1, 13),
            payment_type=rng.mostly(rng.randint(0, 6), None),
        )
        for column in schemas.AMOUNT_COLUMNS:
            typical_amount = rng.choice([0.0, 1.005, 2.675, 12.5])
            row[column] = rng.mostly(
                typical_amount, None, nan, -0.0, -0.125, -12.5, 10000.0, 999999.994
            )
        if row["load_month"] == 4:
            row.update(load_year=2024, load_month=12)
        if row["load_month"] == 2 and rng.random() < 0.1:
            row.update(rng.choice(_INVALID_TRIP_OVERRIDES))
        return row

    def make_hot_key_trip():
        total = rng.choice([24.0, -24.0])
        return make_trip(DST_GAP_START, month=rng.choice([1, 3]), total_amount=total)

    rows = [
        make_hot_key_trip() if i % 2 else make_random_trip() for i in range(num_rows)
    ]
    rows += [{**row, "load_month": 2, "load_year": 2025} for row in rows[::59]]
    rows.append(make_trip(pickup=None, seconds=None, load_year=2024, month=10))
    row_numbers = rng.sample(range(-(10**12), 10**12), len(rows))
    return [
        {**row, "src_row": row_number} for row, row_number in zip(rows, row_numbers)
    ]


_ZONE_CSV_SAMPLES = [
    'Zone,LocationID,borough,service_zone\r\n"a,""b",-1,NA,',
    "locationid,borough,zone,service_zone\n\n1,a,b\nx,a,b,c\n",
    "locationid,zone\n1,a\n",
    "",
]

_INVALID_TRIP_OVERRIDES = [
    {"vendorid": None},
    {"pulocationid": None},
    {"dolocationid": None},
    {"payment_type": 9},
    {"passenger_count": 32768},
    {"tip_amount": inf},
    {"mta_tax": -999999.995},
    {"store_and_fwd_flag": "Y "},
]


def _generate_edge_case_facts(rng, num_rows, datetime_ids):
    def sample_decimal(min_hundredths, max_hundredths):
        return rng.mostly(
            Decimal(rng.randint(min_hundredths, max_hundredths)) / 100,
            None,
            Decimal(0),
            Decimal(-1),
        )

    def make_fact(row_index):
        pickup_index = rng.randrange(1, len(datetime_ids) - 9)
        year, month = rng.choice([(2024, 8), (2024, 10), (2024, 12), (2025, 1)])
        row = {
            **{column: sample_decimal(0, 3) for column in schemas.AMOUNT_COLUMNS},
            "trip_id": 3 * row_index - 50,
            "pickup_datetime_id": rng.mostly(
                datetime_ids[pickup_index], None, 5000, 5001
            ),
            "dropoff_datetime_id": rng.mostly(
                datetime_ids[pickup_index + rng.randint(-1, 8)], None, 5000
            ),
            "pickup_location_sk": rng.mostly(rng.randint(1, 38), None, 99),
            "dropoff_location_sk": rng.mostly(rng.randint(1, 38), None, 99),
            "payment_type_id": rng.mostly(rng.randint(1, 2), None),
            "vendor_id": rng.mostly(rng.randint(1, 2), None),
            "ratecode_id": rng.mostly(1, None, 2, 5),
            "passenger_count": rng.mostly(1, None, 0),
            "trip_distance": sample_decimal(-100, 900),
            "trip_duration_minutes": sample_decimal(100, 4000),
            "avg_speed_mph": sample_decimal(11990, 12000),
            "fare_amount": rng.mostly(sample_decimal(1000, 1200), Decimal("999999.99")),
            "is_tipped": rng.mostly(rng.random() < 0.5, None),
            "store_and_fwd_flag": rng.mostly("N", None, "", " ", "Y", "🚕"),
            "load_year": year,
            "load_month": month,
        }
        if row_index % 3 == 0:
            row.update(
                pickup_datetime_id=datetime_ids[200],
                dropoff_datetime_id=datetime_ids[203],
            )
            row.update(pickup_location_sk=1, dropoff_location_sk=1, vendor_id=1)
        return row

    return [make_fact(row_index) for row_index in range(num_rows)]
