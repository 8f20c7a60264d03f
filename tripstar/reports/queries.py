"""Report entry points that read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.plans.warehouse import open_tables
from tripstar.reports import demand, revenue, routes, trips


def borough_time_of_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, tipped trips and revenue by pickup borough and time of day, from raw trips."""
    tables = open_tables(spark, data_dir)
    return revenue.revenue_by_borough_and_time_of_day(
        tables["trips_raw"], tables["zone_lookup"]
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily borough revenue with 7-day and month-to-date totals and week-over-week change."""
    return revenue.daily_trend(open_tables(spark, data_dir))


def monthly_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup locations by revenue in each load month, with their trip share and growth."""
    return revenue.zone_growth(open_tables(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue with every subtotal over borough, time of day and payment type."""
    return revenue.cube(open_tables(spark, data_dir))


def revenue_restated_by_current_borough(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return how much historical revenue moves between boroughs under current boundaries."""
    return revenue.restated_by_current_borough(open_tables(spark, data_dir))


def tipping_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip frequency and amounts by payment type, weekend flag and time of day."""
    return revenue.tipping_summary(open_tables(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's monthly market share, revenue and meter data quality metrics."""
    return revenue.vendor_scores(open_tables(spark, data_dir))


def charges_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fares, tips, tolls, taxes and surcharges per load month and rate code."""
    return revenue.charge_totals(open_tables(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand profile by pickup weekday and hour."""
    return demand.demand_by_weekday_and_hour(open_tables(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly arrivals minus departures per location, to show taxi surpluses and shortages."""
    return demand.net_flow(open_tables(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top three hours by pickups above its baseline."""
    return demand.demand_spikes(open_tables(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent trips, a lower bound on the active fleet size."""
    return demand.peak_concurrency(open_tables(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes of each load month."""
    return routes.busiest_routes(open_tables(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p95 trip durations for each route."""
    return routes.duration_percentiles(open_tables(spark, data_dir))


def borough_flow_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip volume and average speed between boroughs by time of day."""
    return routes.borough_flows(open_tables(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each dropoff to the vendor's next pickup at the same location."""
    return routes.wait_for_next_pickup(open_tables(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares that are outliers for their rate code and distance."""
    return trips.outlying_fares(open_tables(spark, data_dir))


def location_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's location version as of pickup with the one assigned at load time."""
    return trips.location_at_pickup_time(open_tables(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample stratified by load month and pickup borough."""
    return trips.sample(open_tables(spark, data_dir))
