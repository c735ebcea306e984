"""Normalize the three raw feeds to a common trip schema.

Each function maps rows one-to-one without a shuffle and also supports streaming DataFrames.
Unparseable values become null rather than dropping the row or failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions import clock, parsing, travel
from tripyard.functions.values import finite
from tripyard.operators.relational import with_pushdown_barrier

# Values of `source` that identify each feed in stored trips and dashboards.
GPS_SOURCE = "addis_csv"
PASSENGER_SOURCE = "passengers_parquet"

# Undated GPS rows have only a month; they are dated to the first of that month in this year.
PLACEHOLDER_YEAR = 2026

# The natural key column that is hashed into `trip_id`. List it in `keep` to retain it in the output.
TRIP_KEY = "trip_key"

RAW_COORDINATE_COLUMNS = (
    "initial_latitude",
    "initial_longitude",
    "final_latitude",
    "final_longitude",
)


def normalize_dated(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize dated GPS rows to the trip schema, passing through the columns in `keep`."""
    day = F.col("operating_day")
    start = F.col("start_ts")
    end = F.col("end_ts")
    parsed = with_pushdown_barrier(
        raw_df.withColumn("operating_day", parsing.gps_day("trip_date")),
        start_ts=parsing.parse_gps_time("beginning_time", day),
        end_ts=parsing.parse_gps_time("end_time", day),
    ).withColumn("end_ts", clock.roll_past_midnight(start, end))
    trips = _with_derived_gps_columns(
        parsed.withColumn("duration_min", clock.seconds_between(start, end) / 60),
        day_text=F.col("trip_date"),
    ).withColumns(
        {
            "avg_speed_kmh": travel.speed_kmh(
                F.col("distance_km"), F.col("duration_min")
            ),
            "day_of_week": clock.iso_weekday(day),
        }
    )
    return _conform_to_trip_schema(trips, keep)


def normalize_undated(
    raw_df: DataFrame, keep: Sequence[str] = (), year: int = PLACEHOLDER_YEAR
) -> DataFrame:
    """Normalize GPS rows that have only a month. All trips start at midnight on its first day.

    Duration, speed and weekday use the values reported by the GPS logger.
    """
    month = F.col("month")
    hours = F.col("hours")
    day = F.col("operating_day")
    first_of_month = F.make_date(
        F.lit(year), F.when(month.between(1, 12), month), F.lit(1)
    )
    start = day.cast("timestamp_ntz")
    parsed = (
        with_pushdown_barrier(
            raw_df,
            month=parsing.parse_int("trip_month"),
            hours=parsing.number("total_time"),
        )
        .withColumn("operating_day", first_of_month)
        .withColumn(
            "end_ts",
            clock.timestamp_from_day_offset(day, (hours * 3600).try_cast("bigint")),
        )
        .withColumns(
            {
                "start_ts": start,
                "end_ts": clock.roll_past_midnight(start, F.col("end_ts")),
                "duration_min": finite(hours * 60),
                "avg_speed_kmh": parsing.number("avg_speed"),
                "day_of_week": parsing.parse_int("day_of_week"),
            }
        )
    )
    return _conform_to_trip_schema(
        _with_derived_gps_columns(parsed, day_text=day.cast("string")), keep
    )


def normalize_passengers(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize passenger counts to trips. Each row is a stop call: one vehicle run at one stop.

    Delay is measured from the scheduled start of the whole run to the departure from this stop.
    """
    day = F.col("operating_day")
    scheduled_start = _parse_seconds("trip_departure")
    scheduled_end = _parse_seconds("trip_arrival")
    trips = with_service_day(raw_df).withColumns(
        {
            "source": F.lit(PASSENGER_SOURCE),
            TRIP_KEY: call_key(),
            "trip_id": travel.trip_id(call_key()),
            "route_id": F.col("line_id").cast("string"),
            "start_ts": clock.timestamp_from_day_offset(
                day, scheduled_start.try_cast("bigint")
            ),
            "end_ts": clock.timestamp_from_day_offset(
                day, scheduled_end.try_cast("bigint")
            ),
            "duration_min": scheduled_minutes(),
            "passenger_count": F.col("passengers").try_cast("double").try_cast("int"),
            "delay_min": travel.delay_minutes(
                (_parse_seconds("departure") - scheduled_start) / 60
            ),
            "day_of_week": clock.iso_weekday(day),
        }
    )
    return _conform_to_trip_schema(trips, keep)


def with_service_day(counts: DataFrame) -> DataFrame:
    """Parse the passenger feed's `operating_day` into a date from any supported format."""
    parsed = with_pushdown_barrier(
        counts, service_day=parsing.service_day("operating_day")
    )
    return parsed.drop("operating_day").withColumnRenamed(
        "service_day", "operating_day"
    )


def call_key() -> Column:
    """Build the natural key of a stop call. Expects rows from `with_service_day`."""
    key_cols = ("operating_day", "line_id", "trip_departure", "trip_arrival", "stop_id")
    return travel.trip_key(*(F.col(name).cast("string") for name in key_cols))


def scheduled_minutes() -> Column:
    """Return the scheduled run duration in minutes for a passenger count row."""
    return (_parse_seconds("trip_arrival") - _parse_seconds("trip_departure")) / 60


def _parse_seconds(column: str) -> Column:
    """Parse a numeric or string time column of the passenger feed as seconds."""
    return finite(F.col(column).try_cast("double"))


def _with_derived_gps_columns(df: DataFrame, day_text: Column) -> DataFrame:
    """Add the columns common to both GPS feeds. `trip_id` hashes raw strings, not parsed values."""
    key = travel.trip_key(
        day_text, "beginning_time", "end_time", *RAW_COORDINATE_COLUMNS
    )
    excess_minutes = F.col("duration_min") - travel.baseline_minutes(
        F.col("distance_km")
    )
    return df.withColumns(
        {
            "source": F.lit(GPS_SOURCE),
            TRIP_KEY: key,
            "trip_id": travel.trip_id(key),
            "distance_km": travel.miles_to_km(parsing.number("mileage")),
            **dict(
                zip(schemas.COORDINATES, map(parsing.number, RAW_COORDINATE_COLUMNS))
            ),
        }
    ).withColumn("delay_min", travel.delay_minutes(excess_minutes))


def _conform_to_trip_schema(trips: DataFrame, keep: Sequence[str]) -> DataFrame:
    schema = {**schemas.select_fields(dict(trips.dtypes), *keep), **schemas.FEED_TRIPS}
    return schemas.conform(trips.withColumn("hour", F.hour("start_ts")), schema)
