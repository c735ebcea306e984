"""Column expressions for weather buckets, fallbacks, delay reasons and API response parsing."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.clock import epoch_hour
from tripyard.functions.geo import cell
from tripyard.functions.values import nan_to_null


class Condition(NamedTuple):
    """A weather category and its description."""

    weather_main: str
    weather_description: str


BUCKET_COLUMNS = ("w_lat", "w_lon", "w_epoch_hour")
CONDITION_COLUMNS = Condition._fields

# Fallback weather by hour of day (inclusive ranges). These are placeholders, not observations.
DEFAULT_CONDITION = Condition("Clear", "clear sky")
HOUR_BANDS = {
    (7, 9): Condition("Clouds", "broken clouds"),
    (16, 20): Condition("Rain", "light rain"),
}

# Conditions under which a delay is attributed to weather, and the two possible delay reasons.
BAD_WEATHER = ("Rain", "Thunderstorm", "Snow", "Drizzle")
WEATHER_DELAY = "Weather"
TRAFFIC_DELAY = "Traffic"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trip_bucket() -> dict[str, Column]:
    """Return the join key for weather lookups: the grid cell and epoch hour of the trip start."""
    parts = cell("start_lat"), cell("start_lon"), epoch_hour(F.col("start_ts"))
    return dict(zip(BUCKET_COLUMNS, parts))


def fallback_condition(hour: Column) -> dict[str, Column]:
    """Return the fallback condition for an hour of day, or clear weather if the hour is null."""

    def build_fallback_expr(field: str) -> Column:
        band_exprs = (
            F.when(hour.between(*hour_range), getattr(condition, field))
            for hour_range, condition in HOUR_BANDS.items()
        )
        return F.coalesce(*band_exprs, F.lit(getattr(DEFAULT_CONDITION, field)))

    return {field: build_fallback_expr(field) for field in CONDITION_COLUMNS}


def condition_or_fallback(hour: Column) -> dict[str, Column]:
    """Return the condition columns with nulls filled from the fallback condition."""
    return {
        field: F.coalesce(field, expr)
        for field, expr in fallback_condition(hour).items()
    }


def is_bad_weather() -> Column:
    """Return true if `weather_main` exactly matches a value in `BAD_WEATHER`."""
    return F.col("weather_main").isin(*BAD_WEATHER)


def delay_reason() -> Column:
    """Attribute a delay to weather if it is known to be bad, else to traffic; null if on time."""
    reason = F.when(is_bad_weather(), WEATHER_DELAY).otherwise(TRAFFIC_DELAY)
    return F.when(nan_to_null("delay_min") > 0, reason)


def is_json_object(body: Column) -> Column:
    """Return true if the body is exactly one well-formed JSON object.

    Spark's JSON parsers ignore anything after the first value, so the body is wrapped in an array
    that ends with a sentinel. Trailing text prevents the sentinel from being the second element.
    The body's fields are not extracted here, since Spark tolerates errors in extracted fields.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    second_item = F.get(
        F.from_json(wrapped, "array<struct<_seal: string>>", _STRICT_JSON), 1
    )
    return second_item["_seal"].eqNullSafe(sentinel) & body.rlike(r"\A\s*\{")


def first_weather_item(body: Column) -> Column:
    """Parse the first element of a well-formed body's `weather` array; null if there is none."""
    items = F.from_json(body, "weather array<string>")["weather"]
    return F.from_json(F.get(items, 0), "main string, description string")


def extract_condition(item: Column) -> dict[str, Column]:
    """Extract a weather item's condition, using `DEFAULT_CONDITION` for null or empty fields."""
    return {
        field: F.when(item[key] != "", item[key]).otherwise(default)
        for field, key, default in zip(
            CONDITION_COLUMNS, ("main", "description"), DEFAULT_CONDITION
        )
    }
