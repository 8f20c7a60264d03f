"""Test streaming output against batch SQL, with incremental, out-of-order input and restarts."""

import shutil
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import assert_matches_sql, run_sql
from tests.made_up import MONDAY, make_arrow_table, create_df, make_trip
from tripstar.months import LOAD_MONTH_COLUMNS, Month, count_rows_by_month
from tripstar.plans.warehouse import create_working_copy
from tripstar.sources.tables import TableDirectory
from tripstar.statements import load_statement
from tripstar.streaming import totals
from tripstar.streaming.cleaning import TripDeduplicator, TripRouter
from tripstar.streaming.loading import StarSchemaLoader, ZoneHistory
from tripstar.streaming.queries import stream_scd2_zones
from tripstar.streaming.running import run_available_now
from tripstar.streaming.spells import PickupSessionizer


@pytest.fixture
def source(spark, awkward_folder):
    return TableDirectory(spark, awkward_folder)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def arrivals(spark, source, tmp_path):
    """Return a function that lands a table in chunks and yields a new stream after each one."""

    def land_chunks(
        name,
        split=lambda table: [table[offset::3] for offset in (2, 0, 1)] + [table[:0]],
    ):
        landing_dir = tmp_path / "landing" / f"{name}.parquet"
        landing_dir.mkdir(parents=True)
        for index, chunk in enumerate(
            split(pq.read_table(Path(source.path) / landing_dir.name))
        ):
            pq.write_table(chunk, landing_dir / f"{index}.parquet")
            yield TableDirectory(spark, str(landing_dir.parent)).stream(name)

    return land_chunks


def run_with_replay(make_writer):
    """Fail after a micro-batch is processed but before it is committed, then restart the query."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("made-up stop")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            run_available_now(make_writer())
    run_available_now(make_writer())


def test_every_row_is_routed_once(source, output, arrivals):
    for trips in arrivals("trips_raw"):
        router = TripRouter(output, trips, source["zone_lookup"])
        run_available_now(*router.writers())
    clean_sql = load_statement("stream_clean_trips")
    clean_df = router.read("clean").select(run_sql(source.path, clean_sql).column_names)
    assert_matches_sql(clean_df, source.path, clean_sql)

    expected_df = source["trips_raw"].join(clean_df, "src_row", "left_anti")
    rejected_df = router.read("rejected")
    assert (
        rejected_df.count() == expected_df.count()
        and rejected_df.exceptAll(expected_df).isEmpty()
    )


def test_late_duplicates_are_dropped(spark, source, output, arrivals):
    for trips in arrivals("trips_raw"):
        run_with_replay(partial(TripDeduplicator(spark, output).writer, trips))
    deduped_df = TripDeduplicator(spark, output).table.read()
    expected_sql = "SELECT * EXCLUDE (src_row) FROM $first_trip_copies"
    assert_matches_sql(deduped_df.drop("src_row"), source.path, expected_sql)
    matched_df = deduped_df.join(
        source["trips_raw"], deduped_df.drop("is_reversal").columns, "left_semi"
    )
    assert matched_df.count() == deduped_df.count()


def test_late_trips_update_hourly_counts(source, output, arrivals):
    for trips in arrivals("trips_raw"):
        hourly = totals.aggregate_hourly_pickups(output, trips)
        run_with_replay(hourly.writer)
    assert_matches_sql(
        hourly.table.read(), source.path, load_statement("stream_hourly_zone_pickups")
    )


def test_late_trips_update_sliding_window_revenue(source, output, arrivals):
    for trips in arrivals("trips_raw"):
        revenue = totals.aggregate_sliding_revenue(
            output, trips, source["location_dim"]
        )
        run_with_replay(revenue.writer)
    expected_sql = load_statement("stream_sliding_borough_revenue")
    assert_matches_sql(revenue.table.read(), source.path, expected_sql)


def test_late_trips_merge_sessions(spark, source, output, arrivals):
    for trips in arrivals("trips_raw"):
        run_with_replay(partial(PickupSessionizer(spark, output).writer, trips))
    sessions = PickupSessionizer(spark, output).read()
    assert_matches_sql(sessions, source.path, load_statement("stream_zone_busy_spells"))


def test_scd2_handles_out_of_order_zone_records(spark, source, output, arrivals):
    for zone_records in arrivals("zone_lookup"):
        run_with_replay(partial(ZoneHistory(spark, output).writer, zone_records))
    history = ZoneHistory(spark, output).table.read()
    assert_matches_sql(history, source.path, load_statement("stream_scd2_zones"))


def test_month_partitioned_table_can_be_streamed(spark, source, tmp_path):
    source["zone_lookup"].write.parquet(
        f"{tmp_path}/zone_lookup.parquet", partitionBy=LOAD_MONTH_COLUMNS
    )
    history = stream_scd2_zones(spark, str(tmp_path))
    assert_matches_sql(history, source.path, load_statement("stream_scd2_zones"))


def test_loader_handles_out_of_order_months(spark, source, arrivals, tmp_path):
    def split_by_month(table):
        return [
            table.filter(pc.field("load_month").isin(months))
            for months in ([3, 12], [2, 1])
        ]

    warehouse = create_working_copy(source)
    for trips in arrivals("trips_raw", split_by_month):
        shutil.copy(f"{source.path}/zone_lookup.parquet", tmp_path / "landing")
        loader = StarSchemaLoader(
            warehouse, TableDirectory(spark, str(tmp_path / "landing"))
        )
        run_with_replay(partial(loader.writer, trips))
    revenue = (
        warehouse["trips_fact"].groupBy("load_year", "load_month").sum("total_amount")
    )
    expected_sql = "SELECT load_year, load_month, revenue FROM $resume_stopped_load"
    assert_matches_sql(
        revenue.toDF("load_year", "load_month", "revenue"), source.path, expected_sql
    )


def test_months_load_atomically_regardless_of_batch_size(spark, warehouse, tmp_path):
    (tmp_path / "trips_raw.parquet").mkdir()
    pq.write_table(
        make_arrow_table("zone_lookup", []), tmp_path / "zone_lookup.parquet"
    )
    for index, trip in enumerate(
        [
            make_trip(),
            make_trip(),
            make_trip(month=2),
            make_trip(month=2, vendorid=None),
        ]
    ):
        table = make_arrow_table("trips_raw", [{**trip, "src_row": index}])
        pq.write_table(table, tmp_path / "trips_raw.parquet" / f"{index}.parquet")

    source = TableDirectory(spark, str(tmp_path))
    loader = StarSchemaLoader(warehouse, source)
    run_with_replay(
        partial(loader.writer, source.stream("trips_raw", bytes_per_batch=1))
    )
    assert count_rows_by_month(warehouse["trips_fact"]) == {Month(2025, 1): 2}
    assert loader.results[Month(2025, 2)].status == "failed"


def test_late_pickup_rewrites_one_partition_and_merges_sessions_across_months(
    spark, output
):
    def create_pickups_df(*timestamps):
        trips = create_df(
            spark, "trips_raw", [make_trip(timestamp) for timestamp in timestamps]
        )
        return trips.selectExpr("pulocationid AS location_id", "tpep_pickup_datetime")

    month_boundary = datetime(2025, 2, 1)
    gap = timedelta(minutes=10)
    sessionizer = PickupSessionizer(spark, output, gap)
    sessionizer.add_batch(
        create_pickups_df(MONDAY, month_boundary - gap, month_boundary + gap), 0
    )
    assert sessionizer.read().count() == 3
    dirs_before = set(sessionizer.table.folders())

    sessionizer.add_batch(create_pickups_df(month_boundary), 1)
    assert [path[-7:] for path in set(sessionizer.table.folders()) - dirs_before] == [
        "month=2"
    ]
    expected = [
        (1, MONDAY, MONDAY, 1),
        (1, month_boundary - gap, month_boundary + gap, 3),
    ]
    assert sorted(sessionizer.read().collect()) == expected


def test_deduplicator_limits_file_count_and_reads_only_matching_days(
    spark, output, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    records = [
        make_trip(datetime(2025, 1, 1) + timedelta(hours=4 * step))
        for step in range(365 * 6)
    ]
    trips = create_df(spark, "trips_raw", records).selectExpr(
        "*", "false AS is_reversal"
    )
    deduplicator = TripDeduplicator(spark, output)
    deduplicator.add_batch(trips, 0)
    assert len(deduplicator.table.read().inputFiles()) < 16 + 12
    assert deduplicator.seen_on_days_of(trips.where("src_row = 100")).count() == 6
