"""Queries for the dashboard's demand pages."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import dashboard, sampling, trips
from tripyard.plans import sql_terms as sql
from tripyard.sources.tables import stored_routes, stored_trips

_ROUTE_NAME = (
    "(SELECT min(route_name) FROM stored_routes r WHERE r.route_id = t.route_id)"
)


def passenger_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-level KPIs: total trips and total passengers."""
    return dashboard.headline_figures(stored_trips(spark, data_dir))


PASSENGER_KPI_SQL = f"""
SELECT count(*) AS trip_count, {sql.TOTAL_PASSENGERS} AS total_passengers FROM stored_trips
"""


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip and passenger totals per operating day."""
    return dashboard.daily_demand(stored_trips(spark, data_dir))


DAILY_DEMAND_TREND_SQL = f"""
SELECT operating_day, count(*) AS trip_count, {sql.TOTAL_PASSENGERS} AS total_passengers
FROM stored_trips GROUP BY ALL
"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and passenger load by hour of day and peak-hour flag."""
    return dashboard.hourly_demand(stored_trips(spark, data_dir))


HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT hour, is_peak_hour, count(*) AS trip_count, {sql.TOTAL_PASSENGERS} AS total_passengers,
    avg(passenger_count) AS avg_passengers
FROM stored_trips GROUP BY ALL
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's trips, passengers, peak hour, mean delay and most frequent weather."""
    return dashboard.daily_summary(stored_trips(spark, data_dir))


def _daily_mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM stored_trips other
        WHERE other.operating_day IS NOT DISTINCT FROM t.operating_day AND {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


DAILY_SUMMARY_SQL = f"""
SELECT operating_day, count(*) AS total_trips, {sql.TOTAL_PASSENGERS} AS total_passengers,
    {_daily_mode_sql("hour")} AS peak_hour, {sql.MEAN_DELAY} AS avg_delay_min,
    {_daily_mode_sql("weather_main")} AS weather_condition
FROM stored_trips t GROUP BY operating_day
"""


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a demand cube over route, weekday and hour, covering every filter combination."""
    return dashboard.demand_rollup(stored_trips(spark, data_dir))


DEMAND_ROLLUP_SQL = f"""
SELECT grouping(route_id) = 0 AS by_route, grouping(day_of_week) = 0 AS by_weekday,
    grouping(hour) = 0 AS by_hour, route_id, day_of_week, hour, count(*) AS trips,
    {sql.TOTAL_PASSENGERS} AS total_passengers, {sql.MEAN_DELAY} AS avg_delay_min
FROM stored_trips GROUP BY CUBE (route_id, day_of_week, hour) HAVING count(*) > 0
"""


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers and mean delay per route, and add the route name."""
    routes = stored_routes(spark, data_dir)
    return dashboard.route_performance(stored_trips(spark, data_dir), routes)


ROUTE_PERFORMANCE_SQL = f"""
SELECT route_id, {_ROUTE_NAME} AS route_name, count(*) AS trips,
    {sql.TOTAL_PASSENGERS} AS total_passengers, {sql.MEAN_DELAY} AS avg_delay_min
FROM stored_trips t WHERE route_id IS NOT NULL GROUP BY route_id
"""


def route_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag peak hours per route, using the same quantile rule as for the whole network."""
    peaks = trips.peak_hours(stored_trips(spark, data_dir), by=["route_id"])
    return peaks.withColumnRenamed("is_peak_hour", "is_route_peak")


ROUTE_PEAK_HOURS_SQL = """
SELECT *, trip_count >= threshold AS is_route_peak
FROM (
    SELECT *, list_sort(list(trip_count) OVER route)[3 * (count(*) OVER route - 1) // 4 + 1]
        AS threshold
    FROM (
        SELECT route_id, hour, count(*) AS trip_count FROM stored_trips
        WHERE route_id IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)
    WINDOW route AS (PARTITION BY route_id))
"""


def trips_with_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with its route name."""
    trip_facts = stored_trips(spark, data_dir).select(
        "trip_id", "source", "route_id", "operating_day", "passenger_count", "delay_min"
    )
    return dashboard.with_route(trip_facts, stored_routes(spark, data_dir))


TRIPS_WITH_ROUTES_SQL = f"""
SELECT trip_id, source, route_id, operating_day, passenger_count, delay_min,
    EXISTS (FROM stored_routes r WHERE r.route_id = t.route_id) AS route_known,
    {_ROUTE_NAME} AS route_name
FROM stored_trips t
"""


def trips_with_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with the summary metrics for its operating day."""
    return dashboard.with_daily_metrics(stored_trips(spark, data_dir)).select(
        "trip_id",
        "route_id",
        "operating_day",
        "hour",
        "delay_min",
        *dashboard.DAILY_METRIC_ALIASES.values(),
    )


TRIPS_WITH_DAILY_SUMMARY_SQL = f"""
SELECT trip_id, route_id, operating_day, hour, delay_min, total_trips AS day_trips,
    total_passengers AS day_passengers, peak_hour AS day_peak_hour,
    avg_delay_min AS day_avg_delay_min, weather_condition AS day_weather
FROM stored_trips LEFT JOIN ({DAILY_SUMMARY_SQL}) USING (operating_day)
"""


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample stratified by source and route, with sampling weights."""
    return sampling.stratified_sample(stored_trips(spark, data_dir))


STRATIFIED_TRIP_SAMPLE_SQL = """
SELECT source, route_id, trip_id, stratum_trips,
    stratum_trips / ((stratum_trips + 99) // 100) AS weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY source, route_id) AS stratum_trips,
        row_number() OVER (PARTITION BY source, route_id ORDER BY trip_id) AS place
    FROM (SELECT DISTINCT source, route_id, trip_id FROM stored_trips WHERE trip_id IS NOT NULL))
WHERE place <= (stratum_trips + 99) // 100
"""
