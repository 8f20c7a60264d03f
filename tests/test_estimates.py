"""Test approximate aggregations and sampling against exact results."""

from bisect import bisect_left, bisect_right
from math import ceil, sqrt

import pytest

from tests.compare import run_sql
from tripstar.operators.sampling import stratified_sample
from tripstar.quality.queries import approx_datetime_growth, approx_measure_quantiles
from tripstar.reports.queries import stratified_trip_sample

folders = pytest.mark.parametrize(
    "folder", ["large", "awkward", "empty"], indirect=True
)


def query_values_by_key(folder, sql):
    """Run the query and return its last column, keyed by a tuple of the other columns."""
    rows = (tuple(row.values()) for row in run_sql(folder, sql).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


@folders
def test_distinct_timestamp_estimates_are_within_five_percent(spark, folder):
    timestamps_by_month = query_values_by_key(
        folder,
        """SELECT load_year, load_month,
                  flatten(list([epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime)]))
           FROM trips_raw GROUP BY ALL""",
    )
    rows = sorted(approx_datetime_growth(spark, folder).collect())
    seen = set()
    assert [row[:2] for row in rows] == sorted(timestamps_by_month)
    for row in rows:
        timestamps = [ts for ts in timestamps_by_month[row[:2]] if ts is not None]
        seen.update(timestamps)
        assert row.timestamps == len(timestamps)
        assert row.distinct_estimate == pytest.approx(
            len(set(timestamps)), rel=0.05, abs=2
        )
        assert row.cumulative_estimate == pytest.approx(len(seen), rel=0.05, abs=2)


@folders
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    measures = query_values_by_key(
        folder,
        """SELECT load_year, load_month, measure, list_sort(list(cell))
           FROM (SELECT *, trip_duration_minutes AS duration_minutes FROM $measured_trips)
           UNPIVOT (cell FOR measure IN (
               trip_distance, fare_amount, total_amount, duration_minutes))
           WHERE NOT isnan(cell) AND NOT isinf(cell) GROUP BY ALL""",
    )
    rows = approx_measure_quantiles(spark, folder).collect()
    expected_keys = [
        (*key, per_mille) for key in measures for per_mille in (10, 500, 900, 990, 999)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected_keys)
    for row in rows:
        values = measures[row[:3]]
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = 0.0005 * len(values) + 1
        assert row.value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.per_mille * len(values) / 1000
            <= max_rank + tolerance
        )


@folders
def test_samples_one_percent_of_each_stratum_uniformly(spark, folder):
    ids_by_stratum = query_values_by_key(
        folder,
        """SELECT load_year, load_month, coalesce(pickup_borough, 'Unknown'),
                  list_sort(list(trip_id))
           FROM $joined_facts GROUP BY ALL""",
    )
    rows = stratified_trip_sample(spark, folder).collect()
    assert {row[1:4] for row in rows} == ids_by_stratum.keys()
    for stratum, ids in ids_by_stratum.items():
        sample, expected_size = [row for row in rows if row[1:4] == stratum], ceil(
            len(ids) / 100
        )
        sample_ids = {row.trip_id for row in sample}
        assert len(sample) == len(sample_ids & set(ids)) == expected_size
        assert {row[4:] for row in sample} == {(len(ids), len(ids) / expected_size)}
        lower_half_fraction = (
            len(sample_ids & set(ids[: len(ids) // 2])) / expected_size
        )
        assert lower_half_fraction == pytest.approx(0.5, abs=2.5 / sqrt(expected_size))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    population_df = spark.range(3000).selectExpr("id", "id % 3 AS stratum")

    def sample_ids(df, seed):
        return {
            row.id
            for row in stratified_sample(df, ["stratum"], "id", 10, seed).collect()
        }

    assert (
        sample_ids(population_df, 1)
        == sample_ids(population_df.repartition(7), 1)
        != sample_ids(population_df, 2)
    )
