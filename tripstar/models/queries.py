"""Entry points that train and apply each model on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripstar.models import anomalies, forecast, ratecodes, rhythms, trip_outcomes
from tripstar.months import Month
from tripstar.plans.warehouse import open_tables
from tripstar.reports.demand import hourly_pickups

FIRST_SCORED_MONTH = Month(2024, 12)
FORECAST_START = datetime(2024, 12, 2)


def trip_duration_model(
    spark: SparkSession, sf_dir: str, first_scored_month: Month = FIRST_SCORED_MONTH
) -> DataFrame:
    """Train on earlier months and return predicted and actual minutes for later trips."""
    return trip_outcomes.predict_duration(
        open_tables(spark, sf_dir), first_scored_month
    )


def tip_propensity_model(
    spark: SparkSession, sf_dir: str, first_scored_month: Month = FIRST_SCORED_MONTH
) -> DataFrame:
    """Train on earlier months and return the tip probability for later trips."""
    return trip_outcomes.predict_tipping(open_tables(spark, sf_dir), first_scored_month)


def ratecode_imputation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing rate codes so that the affected trips do not have to be dropped."""
    return ratecodes.impute_ratecodes(open_tables(spark, sf_dir)["trips_raw"])


def zone_demand_forecast(
    spark: SparkSession, sf_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return one week of forecast and actual hourly pickups per location."""
    return forecast.forecast_week(hourly_pickups(open_tables(spark, sf_dir)), start)


def zone_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group locations into four clusters by daily pickup profile, e.g. residential or nightlife."""
    return rhythms.cluster_profiles(
        rhythms.build_daily_profiles(open_tables(spark, sf_dir))
    )


def trip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each trip's distance, duration and charges, and report the most anomalous metric."""
    return anomalies.score_trips(open_tables(spark, sf_dir))
