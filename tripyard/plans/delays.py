"""Queries for delay breakdowns, trends and causes."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import delays
from tripyard.plans import sql_terms as sql
from tripyard.sources.tables import stored_trips


def delay_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delay separately by route, by hour and by weather condition."""
    return delays.by_dimension(stored_trips(spark, data_dir))


DELAY_BY_DIMENSION_SQL = " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, {column}::VARCHAR AS dimension_value, count(*) AS trips,
        {sql.MEAN_DELAY} AS avg_delay_min
    FROM stored_trips GROUP BY {column}
    """ for dimension, column in delays.DIMENSIONS.items())


def route_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's mean delay and counts of weather- and traffic-delayed trips."""
    return delays.route_causes(stored_trips(spark, data_dir))


ROUTE_DELAY_CAUSES_SQL = f"""
SELECT route_id, count(*) AS trips, {sql.MEAN_DELAY} AS avg_delay_min,
    {sql.WEATHER_DELAYED_TRIPS} AS weather_trips,
    {sql.count_if("delay_reason = 'Traffic'")} AS traffic_trips
FROM stored_trips WHERE route_id IS NOT NULL GROUP BY ALL
"""


def on_time_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate (share of trips with zero delay) per weather condition."""
    return delays.on_time_by_weather(stored_trips(spark, data_dir))


ON_TIME_BY_WEATHER_SQL = f"""
SELECT weather_main, count(*) AS trips, {sql.count_if("delay_min = 0")} AS on_time_trips,
    on_time_trips / trips AS on_time_rate
FROM stored_trips GROUP BY weather_main
"""


def weather_delay_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean delay between bad and fair weather per source and hour."""
    return delays.weather_lift(stored_trips(spark, data_dir))


WEATHER_DELAY_LIFT_SQL = f"""
SELECT source, hour, {sql.count_if("bad")} AS bad_trips, {sql.count_if("NOT bad")} AS fair_trips,
    avg(delay_min) FILTER (WHERE bad) AS bad_avg_delay_min,
    avg(delay_min) FILTER (WHERE NOT bad) AS fair_avg_delay_min,
    bad_avg_delay_min - fair_avg_delay_min AS lift_min
FROM (SELECT *, {sql.BAD_WEATHER} AS bad FROM stored_trips)
WHERE hour IS NOT NULL AND weather_main IS NOT NULL AND isfinite(delay_min)
GROUP BY source, hour
"""


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean delay per route, with a seven-day rolling mean and a seven-day lag."""
    return delays.route_trend(stored_trips(spark, data_dir))


ROUTE_DELAY_TREND_SQL = f"""
SELECT route_id, operating_day,
    {sql.count_if("age = 0")} AS trips, {sql.MEAN_DELAY} FILTER (WHERE age = 0) AS avg_delay_min,
    {sql.count_if("age < 7")} AS trips_7d,
    {sql.MEAN_DELAY} FILTER (WHERE age < 7) AS avg_delay_7d_min,
    {sql.MEAN_DELAY} FILTER (WHERE age = 7) AS week_ago_delay_min
FROM (
    SELECT d.*, d.operating_day - t.operating_day AS age, delay_min
    FROM (SELECT DISTINCT route_id, operating_day FROM stored_trips) d
    JOIN stored_trips t ON t.route_id = d.route_id
        AND t.operating_day BETWEEN d.operating_day - 7 AND d.operating_day)
GROUP BY route_id, operating_day
"""


def worst_routes_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top five routes by mean delay, with their share of weather-delayed trips."""
    return delays.worst_routes_per_week(stored_trips(spark, data_dir))


WORST_ROUTES_PER_WEEK_SQL = f"""
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY round(avg_delay_min, 6) DESC, route_id))
        ::INT AS delay_rank,
    route_id, trips, avg_delay_min, weather_share
FROM (
    SELECT date_trunc('week', operating_day)::DATE AS week_start, route_id, count(*) AS trips,
        avg(delay_min) AS avg_delay_min, {sql.WEATHER_DELAYED_TRIPS} / count(*) AS weather_share
    FROM stored_trips
    WHERE route_id IS NOT NULL AND operating_day IS NOT NULL AND isfinite(delay_min)
    GROUP BY ALL HAVING trips >= 5)
QUALIFY delay_rank <= 5
"""
