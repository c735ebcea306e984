"""Queries that transform the three raw feeds into trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.operators import feeds, marts, trips
from tripyard.plans import sql_terms as sql
from tripyard.sources.tables import read_table

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SHORT_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
_SLASH_DATE_PATTERN = r"\d\d?/\d\d?/\d{4}"
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_ISO_FORMATS = {
    _ISO_DATE_PATTERN: "%Y-%m-%d",
    f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}": "%Y-%m-%d %H:%M:%S",
}
_GPS_DATE_FORMATS = {
    _SLASH_DATE_PATTERN: "%m/%d/%Y",
    f"{_SLASH_DATE_PATTERN} {_TIME_PATTERN}": "%m/%d/%Y %H:%M:%S",
    **_ISO_FORMATS,
}
_GPS_TIME_FORMATS = {
    f"{_SLASH_DATE_PATTERN} {_SHORT_TIME_PATTERN}": "%m/%d/%Y %H:%M:%S",
    f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}": "%Y-%m-%d %H:%M:%S",
}
_END_TS_WITH_ROLLOVER = "CASE WHEN logged_end < start_ts THEN logged_end + INTERVAL 1 DAY ELSE logged_end END"


def _parse_timestamp_sql(text: str, formats: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '{fmt}')"
        for pattern, fmt in formats.items()
    )
    return f"CASE WHEN contains({text}, '0000') THEN NULL {when_clauses} END"


def _parse_number_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN {sql.finite_or_null(f"TRY_CAST({column} AS DOUBLE)")} END"""


def _parse_gps_time_sql(column: str) -> str:
    text = f"trim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({text}, '{_SHORT_TIME_PATTERN}')
        THEN operating_day + TRY_CAST({text} AS TIME) ELSE {_parse_timestamp_sql(text, _GPS_TIME_FORMATS)} END"""


def _gps_trips_sql(source_sql: str, day_text: str, speed: str, weekday: str) -> str:
    return f"""
    SELECT '{feeds.GPS_SOURCE}' AS source,
        sha256(concat_ws('|', {day_text}, beginning_time, end_time,
            initial_latitude, initial_longitude, final_latitude, final_longitude)) AS trip_id,
        NULL::VARCHAR AS route_id, operating_day, start_ts, end_ts,
        {_parse_number_sql("initial_latitude")} AS start_lat, {_parse_number_sql("initial_longitude")} AS start_lon,
        {_parse_number_sql("final_latitude")} AS end_lat, {_parse_number_sql("final_longitude")} AS end_lon,
        distance_km, duration_min, {speed} AS avg_speed_kmh, NULL::INT AS passenger_count,
        greatest(0, coalesce({sql.finite_or_null("duration_min - distance_km / 25 * 60")}, 0)) AS delay_min,
        hour(start_ts)::INT AS hour, {weekday} AS day_of_week
    FROM (
        SELECT *, {_parse_number_sql("mileage")} * 1.60934::DOUBLE AS km, {sql.finite_or_null("km")} AS distance_km
        FROM ({source_sql}))
    """


def normalize_dated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise dated GPS rows into trips with times, distance, speed, delay and a stable id."""
    return feeds.normalize_dated(read_table(spark, data_dir, "gps_dated"))


NORMALIZE_DATED_TRIPS_SQL = _gps_trips_sql(
    f"""
    SELECT *, ({_parse_timestamp_sql("trim(trip_date, ' ')", _GPS_DATE_FORMATS)})::DATE AS operating_day,
        {_parse_gps_time_sql("beginning_time")} AS start_ts, {_parse_gps_time_sql("end_time")} AS logged_end,
        {_END_TS_WITH_ROLLOVER} AS end_ts, date_diff('second', start_ts, end_ts) / 60 AS duration_min
    FROM gps_dated
    """,
    day_text="trip_date",
    speed=f"CASE WHEN duration_min > 0 THEN {sql.finite_or_null('distance_km / (duration_min / 60)')} END",
    weekday="isodow(operating_day)::INT",
)


def normalize_undated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise undated GPS rows into trips with a placeholder operating day."""
    return feeds.normalize_undated(read_table(spark, data_dir, "gps_undated"))


NORMALIZE_UNDATED_TRIPS_SQL = _gps_trips_sql(
    f"""
    SELECT *, trunc({_parse_number_sql("trip_month")}) AS month_no, {_parse_number_sql("total_time")} AS hours_taken,
        CASE WHEN month_no BETWEEN 1 AND 12
            THEN make_date(2026, month_no::INT, 1) END AS operating_day,
        operating_day::TIMESTAMP AS start_ts,
        epoch(start_ts) + trunc(hours_taken * 3600) AS end_second,
        CASE WHEN end_second BETWEEN epoch(TIMESTAMP '0001-01-01')
                AND epoch(TIMESTAMP '9999-12-31 23:59:59')
            THEN make_timestamp(end_second::BIGINT * 1000000) END AS logged_end,
        {_END_TS_WITH_ROLLOVER} AS end_ts, {sql.finite_or_null("hours_taken * 60")} AS duration_min
    FROM gps_undated
    """,
    day_text="operating_day::VARCHAR",
    speed=_parse_number_sql("avg_speed"),
    weekday=f"TRY_CAST(trunc({_parse_number_sql('day_of_week')}) AS INT)",
)


def normalize_passenger_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise passenger counts into trips with times, schedule delay and a stable id."""
    return feeds.normalize_passengers(read_table(spark, data_dir, "passenger_counts"))


_ISO_SERVICE_DAY = (
    r"regexp_replace(trim(operating_day, ' '), '^(..)\.(..)\.(..) ', '20\3-\2-\1 ')"
)
COUNTS_BY_SERVICE_DAY_SQL = f"""
SELECT * REPLACE (({_parse_timestamp_sql(_ISO_SERVICE_DAY, _ISO_FORMATS)})::DATE AS operating_day)
FROM passenger_counts
"""
RECEIVED_PASSENGER_TRIPS_SQL = f"""
SELECT '{feeds.PASSENGER_SOURCE}' AS source,
    sha256(concat_ws('|', operating_day, line_id, trip_departure, trip_arrival, stop_id))
        AS trip_id,
    line_id::VARCHAR AS route_id, operating_day,
    operating_day + to_seconds(trip_departure) AS start_ts,
    operating_day + to_seconds(trip_arrival) AS end_ts,
    NULL::DOUBLE AS start_lat, NULL::DOUBLE AS start_lon,
    NULL::DOUBLE AS end_lat, NULL::DOUBLE AS end_lon, NULL::DOUBLE AS distance_km,
    (trip_arrival::BIGINT - trip_departure) / 60 AS duration_min, NULL::DOUBLE AS avg_speed_kmh,
    TRY_CAST(trunc(passengers) AS INT) AS passenger_count,
    greatest(0, coalesce((departure::BIGINT - trip_departure) / 60, 0)) AS delay_min,
    hour(start_ts)::INT AS hour, isodow(operating_day)::INT AS day_of_week, received_at
FROM ({COUNTS_BY_SERVICE_DAY_SQL})
"""
NORMALIZE_PASSENGER_TRIPS_SQL = f"""
SELECT * EXCLUDE (received_at) FROM ({RECEIVED_PASSENGER_TRIPS_SQL})
"""


def normalized_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all three feeds by name, normalised to the trip schema and including trip keys."""
    extra_columns = [feeds.TRIP_KEY]
    passenger_counts = read_table(spark, data_dir, "passenger_counts")
    return {
        "dated": feeds.normalize_dated(
            read_table(spark, data_dir, "gps_dated"), extra_columns
        ),
        "undated": feeds.normalize_undated(
            read_table(spark, data_dir, "gps_undated"), extra_columns
        ),
        "passenger": feeds.normalize_passengers(passenger_counts, extra_columns),
    }


GPS_FEEDS_SQL = (
    f"({NORMALIZE_DATED_TRIPS_SQL}) UNION ALL ({NORMALIZE_UNDATED_TRIPS_SQL})"
)
ALL_FEEDS_SQL = f"{GPS_FEEDS_SQL} UNION ALL ({NORMALIZE_PASSENGER_TRIPS_SQL})"
VALID_DURATION_PREDICATE = "(duration_min IS NULL OR duration_min >= 0)"
DEDUP_ORDER = ", ".join(f"{name} NULLS LAST" for name in schemas.FEED_TRIPS)


def build_cleaning_sql(source_sql: str) -> str:
    """Wrap `source_sql` in a query that drops negative durations and deduplicates by trip id."""
    return f"""
    SELECT * FROM ({source_sql}) WHERE {VALID_DURATION_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {DEDUP_ORDER}) = 1
    """


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three feeds, drop negative durations and deduplicate by trip id."""
    return trips.clean(*normalized_feeds(spark, data_dir).values())


CLEAN_TRIPS_SQL = build_cleaning_sql(ALL_FEEDS_SQL)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips per hour of day and flag the network's peak hours."""
    trip_starts = trips.clean(
        *normalized_feeds(spark, data_dir).values(), through="start_ts"
    )
    return trips.peak_hours(trip_starts.withColumn("hour", F.hour("start_ts")))


PEAK_HOURS_SQL = f"""
WITH counts AS (
    SELECT hour, count(*) AS trip_count FROM ({CLEAN_TRIPS_SQL}) WHERE hour IS NOT NULL GROUP BY 1)
SELECT *, trip_count >= threshold AS is_peak_hour
FROM (
    SELECT *, (SELECT list(trip_count ORDER BY trip_count)[3 * (count(*) - 1) // 4 + 1]
        FROM counts) AS threshold
    FROM counts)
"""


def unify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip table: cleaned trips with fallback weather, delay reason and peak flag."""
    return trips.enrich_trips(clean_trips(spark, data_dir))


UNIFY_TRIPS_SQL = f"""
SELECT {sql.TRIP_COLUMNS}
FROM (
    SELECT *, {sql.fallback_weather_main("hour")} AS weather_main,
        {sql.fallback_weather_description("hour")} AS weather_description, {sql.DELAY_REASON} AS delay_reason,
        coalesce(hour IN (SELECT hour FROM ({PEAK_HOURS_SQL}) WHERE is_peak_hour), false)
            AS is_peak_hour
    FROM ({CLEAN_TRIPS_SQL}))
"""


def route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route dimension from raw passenger feed rows with a valid scheduled duration."""
    passenger_counts = read_table(spark, data_dir, "passenger_counts")
    route_durations = passenger_counts.select(
        F.col("line_id").cast("string").alias("route_id"),
        feeds.scheduled_minutes().alias("duration_min"),
    )
    return marts.build_route_dimension(
        route_durations.filter(trips.has_valid_duration())
    )


ROUTE_DIMENSION_SQL = """
SELECT DISTINCT line_id::VARCHAR AS route_id, 'Route ' || line_id AS route_name
FROM passenger_counts
WHERE line_id IS NOT NULL AND coalesce(trip_arrival >= trip_departure, true)
"""
