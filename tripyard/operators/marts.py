"""Data marts derived from trips: the route dimension, hourly summaries and the fact table."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.measures import (
    avg_delay,
    row_count,
    total_passengers,
    count_trips_delayed_by,
)
from tripyard.functions.weather import WEATHER_DELAY

SUMMARY_GRAIN = ("operating_day", "hour", "source")


def build_route_dimension(trips: DataFrame) -> DataFrame:
    """Return one row per route in `trips`, with a display name derived from its id."""
    route_ids = trips.select("route_id").dropna().distinct()
    return route_ids.withColumn("route_name", F.format_string("Route %s", "route_id"))


def hourly_summary(trips: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Aggregate trips, passengers, mean delay and peak-hour trips by day, hour and source.

    `created_at` is a naive UTC datetime and defaults to the current time.
    """
    timestamp = created_at or datetime.now(timezone.utc).replace(tzinfo=None)
    return _aggregate_hourly(trips).withColumn(
        "created_at", F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    )


def hourly_metrics(trips: DataFrame) -> DataFrame:
    """Return the `hourly_summary` metrics plus the number of weather-delayed trips."""
    return _aggregate_hourly(
        trips, count_trips_delayed_by(WEATHER_DELAY).alias("weather_delay_trip_count")
    )


def fact_trips(trips: DataFrame) -> DataFrame:
    """Select the columns of the analyst-facing fact table, which excludes coordinates."""
    return trips.select(*schemas.FACT_TRIPS)


def _aggregate_hourly(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    return trips.groupBy(*SUMMARY_GRAIN).agg(
        row_count("trip_count"),
        total_passengers(),
        avg_delay(),
        F.count_if("is_peak_hour").alias("peak_hour_trip_count"),
        *extra_aggs,
    )
