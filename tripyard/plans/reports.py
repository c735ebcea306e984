"""Standard report queries on the stored trips and routes."""

from pyspark.sql import DataFrame, SparkSession

from tripyard import schemas
from tripyard.operators import marts, reports
from tripyard.plans import sql_terms as sql
from tripyard.sources.tables import stored_routes, stored_trips


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip metrics by day, hour and source, and add a creation timestamp."""
    return marts.hourly_summary(stored_trips(spark, data_dir))


HOURLY_FIGURES_SQL = f"""
SELECT operating_day, hour, source, count(*) AS trip_count, {sql.TOTAL_PASSENGERS} AS total_passengers,
    {sql.MEAN_DELAY} AS avg_delay_min, {sql.count_if("is_peak_hour")} AS peak_hour_trip_count,
    {sql.WEATHER_DELAYED_TRIPS} AS weather_delay_trip_count
FROM stored_trips GROUP BY ALL
"""


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip fact table: all stored trips, without the coordinate columns."""
    return marts.fact_trips(stored_trips(spark, data_dir))


FACT_TRIPS_SQL = f"SELECT {', '.join(schemas.FACT_TRIPS)} FROM stored_trips"


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the three warehouse tables and the date range of the trips."""
    return reports.overview(
        stored_trips(spark, data_dir), stored_routes(spark, data_dir)
    )


WAREHOUSE_OVERVIEW_SQL = f"""
SELECT count(*) AS trips_rows, (SELECT count(*) FROM stored_routes) AS routes_rows,
    (SELECT count(*) FROM ({HOURLY_FIGURES_SQL})) AS summary_rows,
    min(operating_day) AS min_day, max(operating_day) AS max_day
FROM stored_trips
"""


def trips_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by source."""
    return reports.trips_by_source(stored_trips(spark, data_dir))


TRIPS_BY_SOURCE_SQL = (
    "SELECT source, count(*) AS trip_count FROM stored_trips GROUP BY ALL"
)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count, with their mean delay."""
    return reports.top_routes(stored_trips(spark, data_dir))


TOP_ROUTES_SQL = f"""
SELECT route_id, count(*) AS trips, {sql.MEAN_DELAY} AS avg_delay_min
FROM stored_trips WHERE route_id IS NOT NULL GROUP BY ALL ORDER BY trips DESC, route_id LIMIT 10
"""


def peak_vs_offpeak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count, passenger load and delay between peak and off-peak hours."""
    return reports.peak_vs_offpeak(stored_trips(spark, data_dir))


PEAK_VS_OFFPEAK_SQL = f"""
SELECT is_peak_hour, count(*) AS trips, {sql.TOTAL_PASSENGERS} AS total_passengers,
    avg(passenger_count) AS avg_passengers, {sql.MEAN_DELAY} AS avg_delay_min
FROM stored_trips GROUP BY ALL
"""


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean delay by weather condition and delay reason."""
    return reports.weather_delay_impact(stored_trips(spark, data_dir))


WEATHER_DELAY_IMPACT_SQL = f"""
SELECT weather_main, delay_reason, count(*) AS trips, {sql.MEAN_DELAY} AS avg_delay_min
FROM stored_trips GROUP BY ALL
"""


def earliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty trips, ordered by day and hour."""
    return reports.earliest_trips(stored_trips(spark, data_dir))


EARLIEST_TRIPS_SQL = f"""
SELECT {", ".join(reports.PREVIEW_COLUMNS)} FROM stored_trips
ORDER BY operating_day, hour, {", ".join(reports.PREVIEW_COLUMNS)} LIMIT 20
"""
