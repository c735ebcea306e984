"""Column names and Spark SQL types of the feeds and tables, in storage order.

Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema with only the named fields, in the order given."""
    return {name: schema[name] for name in names}


def drop_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema without the named fields."""
    return {name: dtype for name, dtype in schema.items() if name not in names}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with typed nulls."""
    quoted = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


# Column name to CSV header mappings for the two GPS file layouts.
DATED_HEADER_MAPPING = {
    "trip_date": "Date",
    "beginning_time": "Beginning Time",
    "end_time": "End Time",
    "mileage": "Mileage",
    "initial_latitude": "Initial latitude",
    "initial_longitude": "Initial longitude",
    "final_latitude": "Final latitude",
    "final_longitude": "Final longitude",
}
UNDATED_HEADER_MAPPING = {
    "day_of_week": "DayofWeek",
    "time_range": "TimeRange",
    "beginning_time": "Beginning Time",
    "end_time": "End Time",
    "mileage": "Mileage",
    "initial_latitude": "Initial latitude",
    "initial_longitude": "Initial longitude",
    "final_latitude": "Final latitude",
    "final_longitude": "Final longitude",
    "total_time": "total_time",
    "avg_speed": "Avg_Speed",
    "trip_month": "Month",
}

GPS_DATED = {
    **dict.fromkeys(DATED_HEADER_MAPPING, "string"),
    "received_at": "timestamp_ntz",
}
GPS_UNDATED = dict.fromkeys(UNDATED_HEADER_MAPPING, "string")

PASSENGER_COUNTS = {
    "operating_day": "string",
    "line_id": "bigint",
    "stop_id": "bigint",
    "trip_departure": "int",
    "trip_arrival": "int",
    "departure": "int",
    "arrival": "int",
    "passengers": "double",
    "vehicle_seats": "int",
    "received_at": "timestamp_ntz",
}

LANDING_LINES = {"file_path": "string", "line_no": "bigint", "line_text": "string"}

WEATHER_BUCKET = {"w_lat": "double", "w_lon": "double", "w_epoch_hour": "bigint"}
WEATHER = {**WEATHER_BUCKET, "weather_main": "string", "weather_description": "string"}
WEATHER_RESPONSES = {
    "response_id": "bigint",
    **WEATHER_BUCKET,
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
}

TRIPS = {
    "source": "string",
    "trip_id": "string",
    "route_id": "string",
    "operating_day": "date",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "start_lat": "double",
    "start_lon": "double",
    "end_lat": "double",
    "end_lon": "double",
    "distance_km": "double",
    "duration_min": "double",
    "avg_speed_kmh": "double",
    "passenger_count": "int",
    "delay_min": "double",
    "delay_reason": "string",
    "weather_main": "string",
    "weather_description": "string",
    "hour": "int",
    "day_of_week": "int",
    "is_peak_hour": "boolean",
}
COORDINATES = ("start_lat", "start_lon", "end_lat", "end_lon")

# Trip columns available from a feed alone, before weather and peak-hour enrichment.
FEED_TRIPS = drop_fields(
    TRIPS, "delay_reason", "weather_main", "weather_description", "is_peak_hour"
)

ROUTES = {"route_id": "string", "route_name": "string"}

HOURLY_AGGREGATES = {
    **select_fields(TRIPS, "operating_day", "hour", "source"),
    "trip_count": "bigint",
    "total_passengers": "bigint",
    "avg_delay_min": "double",
    "peak_hour_trip_count": "bigint",
}
SUMMARY = {**HOURLY_AGGREGATES, "created_at": "timestamp_ntz"}
METRICS = {**HOURLY_AGGREGATES, "weather_delay_trip_count": "bigint"}

FACT_TRIPS = select_fields(
    TRIPS,
    "trip_id",
    "source",
    "route_id",
    "operating_day",
    "hour",
    "day_of_week",
    "start_ts",
    "end_ts",
    "duration_min",
    "distance_km",
    "avg_speed_kmh",
    "passenger_count",
    "delay_min",
    "delay_reason",
    "weather_main",
    "weather_description",
    "is_peak_hour",
)

SHUTTLE_TRIPS = {
    "ride_id": "bigint",
    **select_fields(TRIPS, "start_ts", *COORDINATES, "distance_km"),
}
