"""Test export and summary publishing when jobs are rerun or interrupted."""

from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql
from tripstar.plans.warehouse import get_loaded_months, create_working_copy
from tripstar.publishing.daily_summary import DailySummary
from tripstar.publishing.export import export_trips, list_stale_exports
from tripstar.schemas import AMOUNT_COLUMNS, WAREHOUSE_TABLES
from tripstar.sources.tables import TableDirectory
from tripstar.statements import load_statement


@pytest.fixture
def source(spark, awkward_folder):
    return TableDirectory(spark, awkward_folder)


def test_reexport_replaces_previous_export_for_spark_and_pyarrow(
    spark, source, tmp_path
):
    first_export_df = export_trips(source, str(tmp_path))
    assert {*AMOUNT_COLUMNS, "trip_distance", "avg_speed_mph"} <= set(
        first_export_df.columns
    )
    partition_dirs = {path.name for path in tmp_path.iterdir()}
    assert {
        "pickup_month=2025-03-01",
        "pickup_month=__HIVE_DEFAULT_PARTITION__",
    } <= partition_dirs

    march_ids = [
        row.trip_id
        for row in first_export_df.where("pickup_month = '2025-03-01'").collect()
    ]
    march_tables = {name: source[name] for name in WAREHOUSE_TABLES}
    march_tables["trips_fact"] = march_tables["trips_fact"].where(
        col("trip_id").isin(march_ids)
    )
    export_trips(march_tables, str(tmp_path))
    second_export_df = spark.read.parquet(str(tmp_path))
    assert sorted(row.trip_id for row in second_export_df.collect()) == sorted(
        march_ids
    )
    assert pq.read_table(tmp_path).num_rows == len(march_ids)
    assert len(list_stale_exports(spark, str(tmp_path))) == 1


def test_retrying_unrecorded_merge_does_not_double_count(
    spark, source, tmp_path, monkeypatch
):
    months = list(get_loaded_months(source))
    summary = DailySummary(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(summary.merged, "replace", lambda rows: None)
        summary.merge(source, months[:2])
    assert summary.merge(source, months) == months
    # A no-op merge only needs the load ledger (etl_metadata).
    assert summary.merge({"etl_metadata": source["etl_metadata"]}, months) == []
    assert_matches_sql(
        summary.read(), source.path, load_statement("daily_summary_upsert")
    )


def test_summary_detects_new_facts_when_ledger_is_unchanged(spark, source, tmp_path):
    warehouse = create_working_copy(source)
    months = list(warehouse.ledger())[-1:]
    summary = DailySummary(spark, str(tmp_path))
    summary.merge(warehouse, months)
    overrides = {"trip_id": col("trip_id") + 10**6, "total_amount": lit(Decimal(2))}
    warehouse.facts.replace_months(
        warehouse.facts.read(months).withColumns(overrides), months
    )
    assert summary.merge(warehouse, []) == months
    assert {row.revenue / row.trips for row in summary.read().collect()} == {2}
