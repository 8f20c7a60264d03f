"""Test model accuracy on held-out data and behaviour on edge-case and empty input."""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.compare import run_sql
from tests.made_up import make_trip, write_tables
from tripstar.models import anomalies, forecast, queries, rhythms, trip_outcomes
from tripstar.months import before_month
from tripstar.sources.tables import TableDirectory

HOURLY_SCHEMA = "location_id bigint, hour_start timestamp_ntz, pickups bigint"
LATER_FACTS_SQL = (
    "SELECT trip_id FROM trips_fact WHERE load_year * 100 + load_month >= 202412"
)

with_realistic_datasets = pytest.mark.parametrize(
    "folder", ["medium", "large"], indirect=True
)
with_edge_case_datasets = pytest.mark.parametrize(
    "folder", ["awkward", "empty"], indirect=True
)


def scalar(folder, sql):
    return run_sql(folder, sql)[0][0].as_py()


def override_fact_columns(spark, folder, overrides):
    source = TableDirectory(spark, folder)
    tables = {name: source[name] for name in ("datetime_dim", "location_dim")}
    return {**tables, "trips_fact": source["trips_fact"].withColumns(overrides)}


@with_realistic_datasets
def test_duration_model_beats_training_median_baseline(spark, folder):
    predictions = queries.trip_duration_model(spark, folder).toPandas().dropna()
    training_clause = f"trips_fact WHERE trip_id NOT IN ({LATER_FACTS_SQL})"
    median = scalar(
        folder, f"SELECT median(trip_duration_minutes) FROM {training_clause}"
    )
    actual = predictions.actual_minutes.astype(float)
    mae = (predictions.predicted_minutes - actual).abs().mean()
    assert mae <= 0.6 * (actual - float(median)).abs().mean()


@with_realistic_datasets
def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, folder):
    predictions = queries.tip_propensity_model(spark, folder).toPandas().dropna()
    is_tipped = predictions.is_tipped.astype(bool)
    mean_positive_rank = predictions.tip_probability.rank()[is_tipped].mean()
    roc_auc = (mean_positive_rank - (is_tipped.sum() + 1) / 2) / (~is_tipped).sum()
    assert roc_auc >= 0.82
    assert predictions.tip_probability.mean() == pytest.approx(
        is_tipped.mean(), abs=0.05
    )


@with_edge_case_datasets
@pytest.mark.parametrize(
    ("query", "low", "high"),
    [(queries.trip_duration_model, 1, 300), (queries.tip_propensity_model, 0, 1)],
)
def test_every_holdout_fact_has_prediction_in_range(spark, folder, query, low, high):
    predictions = query(spark, folder).toPandas()
    assert sorted(predictions.trip_id) == sorted(
        run_sql(folder, LATER_FACTS_SQL)[0].to_pylist()
    )
    assert predictions.iloc[:, 2].between(low, high).all()


@pytest.mark.parametrize(
    "predict", [trip_outcomes.predict_duration, trip_outcomes.predict_tipping]
)
def test_no_target_leakage_from_scored_facts(spark, small_folder, predict):
    cutoff = queries.FIRST_SCORED_MONTH
    outcome_cols = (
        "trip_duration_minutes",
        "is_tipped",
        "tip_amount",
        "total_amount",
        "avg_speed_mph",
    )
    masked_cols = {name: when(before_month(cutoff), col(name)) for name in outcome_cols}
    unmasked_rows, masked_rows = (
        predict(override_fact_columns(spark, small_folder, overrides), cutoff)
        .sort("trip_id")
        .collect()
        for overrides in ({}, masked_cols)
    )
    assert [row[2] for row in masked_rows] == pytest.approx(
        [row[2] for row in unmasked_rows]
    )


def test_models_can_be_trained_on_a_single_row(spark, tmp_path):
    fact = {"trip_duration_minutes": Decimal(7), "is_tipped": True, "load_year": 2024}
    folder = write_tables(
        tmp_path,
        trips_fact=[{**fact, "load_month": month} for month in (11, 12)],
        trips_raw=[make_trip(ratecodeid=3), make_trip(month=2, ratecodeid=None)],
    )
    assert queries.trip_duration_model(spark, folder).collect() == [
        (2, 7, pytest.approx(7))
    ]
    assert queries.tip_propensity_model(spark, folder).collect() == [(2, True, 1.0)]
    assert queries.ratecode_imputation(spark, folder).collect() == [(2, None, 3)]


@with_realistic_datasets
def test_imputation_halves_majority_class_baseline_errors(spark, folder):
    predictions = queries.ratecode_imputation(spark, folder).toPandas().dropna()
    error_count = (predictions.predicted_ratecode != predictions.known_ratecode).sum()
    assert (
        error_count
        <= 0.5
        * (predictions.known_ratecode != predictions.known_ratecode.mode()[0]).sum()
    )


@with_edge_case_datasets
def test_imputes_valid_ratecode_for_every_non_training_trip(spark, folder):
    predictions = queries.ratecode_imputation(spark, folder).toPandas()
    non_training_sql = """
        SELECT src_row FROM $accepted_trips
        WHERE (ratecodeid BETWEEN 1 AND 6) IS NOT TRUE
           OR [load_year, load_month] = (SELECT max([load_year, load_month]) FROM trips_raw)"""
    assert sorted(predictions.src_row) == sorted(
        run_sql(folder, non_training_sql)[0].to_pylist()
    )
    assert predictions.predicted_ratecode.between(1, 6).all()


@with_realistic_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    predictions = queries.zone_demand_forecast(spark, folder).toPandas()
    l2_error = np.linalg.norm(predictions.forecast_pickups - predictions.actual_pickups)
    assert l2_error <= 0.85 * np.linalg.norm(
        predictions.last_week_pickups - predictions.actual_pickups
    )


@pytest.mark.parametrize("folder", ["small", "awkward", "empty"], indirect=True)
def test_forecast_covers_every_known_location_and_hour(spark, folder):
    start = queries.FORECAST_START
    week = timedelta(days=7)
    counts = {
        (row["location_id"], row["hour_start"]): row["pickups"]
        for row in run_sql(folder, "FROM $hourly_pickups").to_pylist()
    }
    expected = [
        (
            location,
            hour,
            counts.get((location, hour), 0),
            counts.get((location, hour - week), 0),
        )
        for location in {location for location, hour in counts if hour < start}
        for hour in (start + timedelta(hours=step) for step in range(168))
    ]
    rows = queries.zone_demand_forecast(spark, folder).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row.forecast_pickups < np.inf for row in rows)


def test_forecast_continues_weekly_pattern_without_lookahead(spark):
    start = datetime(2025, 2, 3)
    history = [
        (1, start - timedelta(weeks=weeks) + timedelta(hours=9), 10)
        for weeks in (1, 2, 3)
    ]
    hourly_df = spark.createDataFrame(
        [*history, (1, start, 999), (2, start, 5)], HOURLY_SCHEMA
    )
    nonzero_rows = (
        forecast.forecast_week(hourly_df, start).where("forecast_pickups > 0").collect()
    )
    assert nonzero_rows == [(1, start + timedelta(hours=9), 0, 10, pytest.approx(10))]


def test_forecast_clips_spike_caused_by_clock_reset(spark):
    start = datetime(2025, 2, 3)
    history = [
        (1, start - timedelta(hours=lag), 10**6 if lag == 48 else 5)
        for lag in range(1, 505)
    ]
    hourly_df = spark.createDataFrame(history, HOURLY_SCHEMA)
    predicted = forecast.forecast_week(hourly_df, start).toPandas().forecast_pickups
    assert predicted.between(4, 8).all()
    unclipped_df = forecast.forecast_week(hourly_df, start, pile_factor=None)
    assert unclipped_df.toPandas().forecast_pickups.max() > 1000


@pytest.mark.parametrize(
    ("folder", "spread_left"),
    [("small", 0.95), ("medium", 0.95), ("awkward", 0.95), ("large", 0.7)],
    indirect=["folder"],
)
def test_clustering_converges_and_reduces_variance(spark, folder, spread_left):
    hourly_pickups = run_sql(
        folder, "SELECT *, hour(hour_start) AS hour FROM $hourly_pickups"
    ).to_pandas()
    counts = hourly_pickups.pivot_table(
        "pickups", "location_id", "hour", "sum", fill_value=0
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        queries.zone_profile_clusters(spark, folder).toPandas().set_index("location_id")
    )
    assignments = assignments.sort_index()

    assert assignments.pickups.to_dict() == counts.sum(axis=1).to_dict()
    members = assignments.groupby("cluster_id").groups
    assert len(members) == 4 and all(
        cluster_id == min(ids) for cluster_id, ids in members.items()
    )
    centroids = profiles.groupby(assignments.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[assignments.cluster_id].values, axis=1
    )
    nearest_dist = np.min(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids.values],
        axis=0,
    )
    assert assignments.distance.values == pytest.approx(assigned_dist)
    assert (assigned_dist - nearest_dist).max() <= 0.001
    assert (assigned_dist**2).sum() <= spread_left * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize(("kinds", "clusters"), [(0, 0), (1, 1), (4, 4), (5, 4)])
def test_cluster_count_is_capped_by_distinct_profiles(spark, kinds, clusters):
    rows = [
        (location, 1, [float(hour == location % kinds) for hour in range(24)])
        for location in range(3 * kinds)
    ]
    profiles_df = spark.createDataFrame(
        rows, "location_id long, pickups long, profile array<double>"
    )
    assert (
        rhythms.cluster_profiles(profiles_df).select("cluster_id").distinct().count()
        == clusters
    )


def test_injected_anomalies_score_high_with_expected_reason(spark, medium_folder):
    normal_trips_sql = "SELECT trip_id FROM $routed_facts WHERE trip_distance BETWEEN 2 AND 3 ORDER BY 1"
    slow_trip_id, high_fare_id, high_total_id = run_sql(
        medium_folder, normal_trips_sql
    )[0].to_pylist()[:3]
    # Synthetic anomalies: a meter left running, a tenfold fare, and a total far above its fare.
    anomalies_by_column = {
        "trip_duration_minutes": ([slow_trip_id], 280),
        "fare_amount": ([high_fare_id], 160),
        "total_amount": ([high_fare_id, high_total_id], 175),
    }
    overrides = {
        name: when(col("trip_id").isin(ids), Decimal(value)).otherwise(col(name))
        for name, (ids, value) in anomalies_by_column.items()
    }
    scores_df = anomalies.score_trips(
        override_fact_columns(spark, medium_folder, overrides)
    )
    scores = scores_df.toPandas().set_index("trip_id")

    injected_scores = scores.loc[[slow_trip_id, high_fare_id, high_total_id]]
    expected_reasons = ["duration_for_distance", "fare_for_distance", "total_for_fare"]
    assert list(injected_scores.main_reason) == expected_reasons
    assert injected_scores.anomaly_score.min() > scores.anomaly_score.quantile(0.99)
    assert 1 < scores.anomaly_score.median() < 3


@with_edge_case_datasets
def test_every_fact_gets_an_anomaly_score(spark, folder):
    scores = queries.trip_anomaly_scores(spark, folder).toPandas()
    assert scores.trip_id.is_unique and len(scores) == scalar(
        folder, "SELECT count(*) FROM trips_fact"
    )
    assert np.isfinite(scores.anomaly_score).all()
