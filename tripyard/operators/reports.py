"""Standard warehouse reports. Rows are not deduplicated, and strings are compared exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import avg_delay, row_count, total_passengers
from tripyard.functions.values import all_not_null
from tripyard.operators.marts import SUMMARY_GRAIN
from tripyard.operators.relational import ascending

PREVIEW_COLUMNS = (
    "trip_id",
    "source",
    "route_id",
    "operating_day",
    "hour",
    "distance_km",
    "duration_min",
    "delay_min",
    "delay_reason",
    "weather_main",
    "is_peak_hour",
)


def overview(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row with the row counts of the three warehouse tables and the trip date range."""
    hourly_counts = trips.groupBy(*SUMMARY_GRAIN).count()
    return hourly_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("trips_rows"),
        routes.agg(F.count("*")).scalar().alias("routes_rows"),
        row_count("summary_rows"),
        F.min("operating_day").alias("min_day"),
        F.max("operating_day").alias("max_day"),
    )


def trips_by_source(trips: DataFrame) -> DataFrame:
    """Count trips per source feed."""
    return trips.groupBy("source").agg(row_count("trip_count"))


def top_routes(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the routes with the most trips and their mean delay, busiest first."""
    trips_by_route = trips.filter(all_not_null("route_id")).groupBy("route_id")
    return (
        trips_by_route.agg(row_count("trips"), avg_delay())
        .orderBy(F.desc("trips"), "route_id")
        .limit(limit)
    )


def peak_vs_offpeak(trips: DataFrame) -> DataFrame:
    """Compare trip counts, passengers and mean delay between peak and off-peak hours."""
    return trips.groupBy("is_peak_hour").agg(
        row_count("trips"),
        total_passengers(),
        F.avg("passenger_count").alias("avg_passengers"),
        avg_delay(),
    )


def weather_delay_impact(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and mean delay by weather condition and delay reason."""
    return trips.groupBy("weather_main", "delay_reason").agg(
        row_count("trips"), avg_delay()
    )


def earliest_trips(trips: DataFrame, limit: int = 20) -> DataFrame:
    """Preview the earliest trips by day and hour, breaking ties on the other columns."""
    sort_cols = dict.fromkeys(("operating_day", "hour", *PREVIEW_COLUMNS))
    return trips.select(*PREVIEW_COLUMNS).orderBy(*ascending(sort_cols)).limit(limit)
