"""Test every query with an exact result against its reference SQL."""

import inspect

import pytest

from tests.compare import assert_matches_sql
from tripstar.catalog import all_queries
from tripstar.plans.load_queries import monthly_star_load
from tripstar.statements import load_statement

QUERIES = all_queries()

# Maps query names to reference SQL names where the two differ.
SQL_NAME_OVERRIDES = {
    "approx_heavy_routes": "heavy_routes",
    "stream_dedup_trips": "first_trip_copies",
}

# These queries have no single exact result, so their tests check properties of the output instead.
QUERIES_WITHOUT_EXACT_SQL = {
    "monthly_star_load",
    "approx_datetime_growth",
    "approx_measure_quantiles",
    "stratified_trip_sample",
    "cab_trip_chains",
    "zone_pagerank",
    "zone_fastest_paths",
    "zone_flow_communities",
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ == "tripstar.models.queries"
    ),
}

with_all_datasets = pytest.mark.parametrize(
    "folder", ["medium", "awkward", "empty"], indirect=True
)


@with_all_datasets
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_EXACT_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(
        QUERIES[name](spark, folder),
        folder,
        load_statement(SQL_NAME_OVERRIDES.get(name, name)),
    )


@with_all_datasets
def test_monthly_load_writes_expected_facts_with_unique_ids(spark, folder):
    facts_df = monthly_star_load(spark, folder)
    assert_matches_sql(
        facts_df.drop("trip_id"), folder, load_statement("newly_loaded_facts")
    )
    assert facts_df.select("trip_id").dropna().distinct().count() == facts_df.count()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []
