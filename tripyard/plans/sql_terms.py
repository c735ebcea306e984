"""Shared SQL fragments for the DuckDB reference queries that define the expected results."""

from tripyard import schemas

BUCKET = "w_lat, w_lon, w_epoch_hour"
TRIP_COLUMNS = ", ".join(schemas.TRIPS)
BAD_WEATHER = "weather_main IN ('Rain', 'Thunderstorm', 'Snow', 'Drizzle')"
DELAY_REASON = f"""CASE WHEN delay_min > 0 AND NOT isnan(delay_min)
    THEN CASE WHEN {BAD_WEATHER} THEN 'Weather' ELSE 'Traffic' END END"""
TOTAL_PASSENGERS = "coalesce(sum(passenger_count), 0)::BIGINT"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def mean(column: str) -> str:
    """Return SQL that averages a column, ignoring nulls and NaN."""
    return f"avg(CASE WHEN NOT isnan({column}) THEN {column} END)"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinity with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def cell(degrees: str) -> str:
    """Return SQL that rounds a coordinate to two places using its decimal, not binary, value."""
    as_decimal = f"TRY_CAST({degrees}::VARCHAR AS DECIMAL(38, 20))"
    return f"coalesce(round({as_decimal}, 2)::VARCHAR::DOUBLE, {degrees})"


def with_bucket(trips: str) -> str:
    """Return a subquery that adds the weather bucket columns to a trips relation."""
    return f"""(
        SELECT *, {cell("start_lat")} AS w_lat, {cell("start_lon")} AS w_lon,
            floor(epoch(start_ts) / 3600)::BIGINT AS w_epoch_hour
        FROM {trips})"""


def fallback_weather_main(hour: str) -> str:
    """Return SQL for the fallback weather condition at the given hour."""
    return f"""CASE WHEN {hour} BETWEEN 7 AND 9 THEN 'Clouds'
        WHEN {hour} BETWEEN 16 AND 20 THEN 'Rain' ELSE 'Clear' END"""


def fallback_weather_description(hour: str) -> str:
    """Return SQL for the fallback weather description at the given hour."""
    return f"""CASE WHEN {hour} BETWEEN 7 AND 9 THEN 'broken clouds'
        WHEN {hour} BETWEEN 16 AND 20 THEN 'light rain' ELSE 'clear sky' END"""


MEAN_DELAY = mean("delay_min")
WEATHER_DELAYED_TRIPS = count_if("delay_reason = 'Weather'")
