"""Schema definitions for the raw input and warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

# Source trips have no ID, so these raw columns form a composite natural key.
TRIP_NATURAL_KEY = (
    "vendorid",
    PICKUP_TIME,
    DROPOFF_TIME,
    "pulocationid",
    "dolocationid",
)

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")

BOOLEAN = BooleanType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MEASURE = DecimalType(6, 2)
MONEY = DecimalType(8, 2)
TOTAL = DecimalType(18, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS_RAW = build_schema(
    src_row=LONG,
    vendorid=LONG,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    ratecodeid=LONG,
    store_and_fwd_flag=STRING,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
    load_year=INT,
    load_month=INT,
)

# Columns reported by the meter, excluding ingestion metadata (row number and load month).
SOURCE_COLUMNS = tuple(
    name
    for name in TRIPS_RAW.names
    if name not in ("src_row", "load_year", "load_month")
)

ZONE_LOOKUP = build_schema(
    line_id=LONG,
    load_year=INT,
    load_month=INT,
    locationid=LONG,
    **dict.fromkeys(ZONE_ATTRIBUTES, STRING),
)

ZONE_CSV = build_schema(file_name=STRING, csv_text=STRING)

TRIPS_FACT = build_schema(
    trip_id=LONG,
    pickup_datetime_id=LONG,
    dropoff_datetime_id=LONG,
    pickup_location_sk=LONG,
    dropoff_location_sk=LONG,
    payment_type_id=LONG,
    vendor_id=LONG,
    ratecode_id=LONG,
    passenger_count=SHORT,
    trip_distance=MEASURE,
    trip_duration_minutes=MEASURE,
    avg_speed_mph=MEASURE,
    **dict.fromkeys(AMOUNT_COLUMNS, MONEY),
    is_tipped=BOOLEAN,
    store_and_fwd_flag=STRING,
    load_year=INT,
    load_month=INT,
)

DATETIME_DIM = build_schema(
    datetime_id=LONG,
    full_datetime=TIMESTAMP_NTZ,
    minute=SHORT,
    hour=SHORT,
    day=SHORT,
    month=SHORT,
    year=SHORT,
    weekday=SHORT,
    weekday_name=STRING,
    is_weekend=BOOLEAN,
    time_of_day=STRING,
)

LOCATION_DIM = build_schema(
    location_sk=LONG,
    location_id=LONG,
    **dict.fromkeys(ZONE_ATTRIBUTES, STRING),
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    is_current=BOOLEAN,
)

VENDOR_DIM = build_schema(vendor_id=LONG, vendor_name=STRING)
PAYMENT_DIM = build_schema(payment_type_id=LONG, payment_description=STRING)
RATECODE_DIM = build_schema(ratecode_id=LONG, rate_description=STRING)
LEDGER = build_schema(year=INT, month=INT, loaded_at=TIMESTAMP_NTZ)

QUARANTINE = StructType([*TRIPS_RAW.fields, StructField("reason", STRING)])

INPUT_TABLES = {
    "trips_raw": TRIPS_RAW,
    "zone_lookup": ZONE_LOOKUP,
    "zone_csv": ZONE_CSV,
}

WAREHOUSE_TABLES = {
    "trips_fact": TRIPS_FACT,
    "datetime_dim": DATETIME_DIM,
    "location_dim": LOCATION_DIM,
    "vendor_dim": VENDOR_DIM,
    "payment_dim": PAYMENT_DIM,
    "ratecode_dim": RATECODE_DIM,
    "etl_metadata": LEDGER,
}

# Each dimension's primary key, and the fact columns that reference it.
FOREIGN_KEYS = {
    "datetime_dim": ("datetime_id", ("pickup_datetime_id", "dropoff_datetime_id")),
    "location_dim": ("location_sk", ("pickup_location_sk", "dropoff_location_sk")),
    "vendor_dim": ("vendor_id", ("vendor_id",)),
    "payment_dim": ("payment_type_id", ("payment_type_id",)),
    "ratecode_dim": ("ratecode_id", ("ratecode_id",)),
}
