"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from tripstar.catalog import all_queries
from tripstar.functions import rules
from tripstar.months import Month
from tripstar.plans import facts
from tripstar.plans.locations import LOCATION_SCD2
from tripstar.sources.scratch import materialize
from tripstar.sources.tables import TableDirectory

QUERIES = all_queries()
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in ("tripstar.reports.queries", "tripstar.quality.queries")
]


@pytest.fixture
def plan_of(spark, small_folder, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, small_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, name):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["trip_metrics", "conform_fact_types", "check_value_fit"]
)
def test_cleaning_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("borough_time_of_day_revenue")
    assert "LessThanOrEqual(fare_amount,10000.0)" in plan and "In(ratecodeid" in plan
    assert "mta_tax" not in plan


@pytest.mark.parametrize(
    "name", ["resolve_fact_keys", "zone_hourly_net_flow", "fare_outliers"]
)
def test_tables_above_size_threshold_are_not_broadcast(as_if_large, plan_of, name):
    assert "Broadcast" not in plan_of(name)


def test_fact_write_is_single_stage_within_jit_method_size_limit(
    spark, small_folder, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    source = TableDirectory(spark, small_folder)
    locations_df = materialize(LOCATION_SCD2.current(source["location_dim"]))
    storable_df = source["trips_raw"].where(rules.is_storable())
    trips_df = facts.with_sparse_ids(storable_df, 0, {Month(2025, 1): range(9)})
    execution = facts.build_fact_rows(
        trips_df, source["datetime_dim"], locations_df
    )._jdf.queryExecution()

    assert "partitioning(" not in execution.executedPlan().toString()
    stages = execution.debug().codegenToSeq()
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8000
    )
