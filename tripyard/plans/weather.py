"""Queries for weather lookups and trip enrichment."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.weather import BUCKET_COLUMNS, CONDITION_COLUMNS
from tripyard.jobs import weather_cache
from tripyard.operators import trips, weather
from tripyard.plans import feeds
from tripyard.plans import sql_terms as sql
from tripyard.scratch import create_scratch_dir
from tripyard.sources.tables import read_table, stored_trips, get_table_path
from tripyard.sources.warehouse import Warehouse

_BUCKET_HOUR = "(w_epoch_hour % 24 + 24) % 24"
_WEATHER_WITH_FALLBACK = f"""
    coalesce(weather_main, {sql.fallback_weather_main(_BUCKET_HOUR)}) AS weather_main,
    coalesce(weather_description, {sql.fallback_weather_description(_BUCKET_HOUR)}) AS weather_description
"""


def copy_weather_cache(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch copy of the weather cache in `data_dir` for jobs that extend it."""
    seed_path = get_table_path(data_dir, "weather_cache")
    return weather_cache.open_cache(
        spark, create_scratch_dir(spark, "cache"), seed_path
    )


def weather_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather lookup keys (grid cell and hour) of cleaned GPS trips, cached or not."""
    dated = feeds.normalize_dated_trips(spark, data_dir)
    undated = feeds.normalize_undated_trips(spark, data_dir)
    return weather.count_trips_by_bucket(
        trips.clean(dated, undated, through="start_lon")
    )


WEATHER_LOOKUP_KEYS_SQL = f"""
SELECT {sql.BUCKET}, count(*) AS trips
FROM {sql.with_bucket(f"({feeds.build_cleaning_sql(feeds.GPS_FEEDS_SQL)})")}
WHERE w_lat IS NOT NULL AND w_lon IS NOT NULL AND w_epoch_hour IS NOT NULL
GROUP BY ALL
"""


def weather_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPS trip lookup keys that are missing from the weather cache."""
    cache = read_table(spark, data_dir, "weather_cache")
    return weather.find_cache_misses(weather_lookup_keys(spark, data_dir), cache)


WEATHER_CACHE_MISSES_SQL = f"""
SELECT * FROM ({WEATHER_LOOKUP_KEYS_SQL}) ANTI JOIN weather_cache USING ({sql.BUCKET})
"""


def weather_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the uncached buckets with the most trips, up to the per-run request limit."""
    return weather.build_request_batch(weather_cache_misses(spark, data_dir))


WEATHER_REQUEST_BATCH_SQL = f"""
SELECT (row_number() OVER (ORDER BY trips DESC, {sql.BUCKET}))::INT AS request_no, *
FROM ({WEATHER_CACHE_MISSES_SQL})
QUALIFY request_no <= 200
"""


def decode_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response log into one condition per bucket, with a fallback if all calls failed."""
    return weather.decode_responses(read_table(spark, data_dir, "weather_responses"))


USABLE_RESPONSES_SQL = f"""
SELECT response_id, {sql.BUCKET}, fetched_at,
    coalesce(nullif(parsed ->> '$.weather[0].main', ''), 'Clear') AS weather_main,
    coalesce(nullif(parsed ->> '$.weather[0].description', ''), 'clear sky') AS weather_description
FROM (SELECT *, TRY_CAST(body AS JSON) AS parsed FROM weather_responses WHERE status = 200)
WHERE json_type(parsed) = 'OBJECT'
"""
FIRST_USABLE_RESPONSES_SQL = f"""
SELECT * FROM ({USABLE_RESPONSES_SQL})
QUALIFY response_id = min(response_id) OVER (PARTITION BY {sql.BUCKET})
"""
DECODE_WEATHER_RESPONSES_SQL = f"""
SELECT {sql.BUCKET}, attempts, response_id, {_WEATHER_WITH_FALLBACK}
FROM (SELECT {sql.BUCKET}, count(*) AS attempts FROM weather_responses GROUP BY ALL)
LEFT JOIN ({FIRST_USABLE_RESPONSES_SQL}) USING ({sql.BUCKET})
"""


def refresh_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the weather cache with all missing GPS trip buckets added."""
    cache = copy_weather_cache(spark, data_dir)
    responses = read_table(spark, data_dir, "weather_responses")
    weather_cache.extend(cache, weather_lookup_keys(spark, data_dir), responses)
    return cache.read(weather_cache.CACHE.name).drop("response_id")


REFRESH_WEATHER_CACHE_SQL = f"""
SELECT *, 'cache' AS origin FROM weather_cache
UNION ALL
SELECT {sql.BUCKET}, {_WEATHER_WITH_FALLBACK},
    CASE WHEN response_id IS NULL THEN 'rule' ELSE 'response' END
FROM ({WEATHER_CACHE_MISSES_SQL})
LEFT JOIN ({FIRST_USABLE_RESPONSES_SQL}) USING ({sql.BUCKET})
"""


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned trip with the cached weather for its bucket and a delay reason."""
    cache = read_table(spark, data_dir, "weather_cache")
    cleaned = feeds.clean_trips(spark, data_dir).select(
        "trip_id", "source", "start_ts", "start_lat", "start_lon", "delay_min"
    )
    enriched = weather.with_cached_weather(cleaned, cache)
    return enriched.select(
        "trip_id",
        "source",
        *BUCKET_COLUMNS,
        "delay_min",
        *CONDITION_COLUMNS,
        "delay_reason",
    )


ENRICH_WEATHER_SQL = f"""
SELECT trip_id, source, {sql.BUCKET}, delay_min, weather_main, weather_description,
    {sql.DELAY_REASON} AS delay_reason
FROM {sql.with_bucket(f"({feeds.CLEAN_TRIPS_SQL})")} LEFT JOIN weather_cache USING ({sql.BUCKET})
"""


def weather_latest_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join geolocated trips to their cell's latest cached weather, up to three hours old."""
    geolocated = weather.filter_trips_with_bucket(stored_trips(spark, data_dir))
    enriched = weather.with_latest_weather(
        geolocated, read_table(spark, data_dir, "weather_cache")
    )
    return enriched.select(
        "trip_id", "start_ts", *BUCKET_COLUMNS, "age_hours", *CONDITION_COLUMNS
    )


WEATHER_LATEST_KNOWN_SQL = f"""
SELECT trip_id, start_ts, t.w_lat, t.w_lon, t.w_epoch_hour,
    CASE WHEN c.w_epoch_hour >= t.w_epoch_hour - 3
        THEN (t.w_epoch_hour - c.w_epoch_hour)::INT END AS age_hours,
    CASE WHEN age_hours IS NOT NULL THEN c.weather_main END AS weather_main,
    CASE WHEN age_hours IS NOT NULL THEN c.weather_description END AS weather_description
FROM {sql.with_bucket("stored_trips")} t
ASOF LEFT JOIN weather_cache c
    ON t.w_lat = c.w_lat AND t.w_lon = c.w_lon AND t.w_epoch_hour >= c.w_epoch_hour
WHERE start_ts IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
"""
