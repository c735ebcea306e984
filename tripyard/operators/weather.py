"""Weather enrichment: select buckets to request, parse API responses and join weather to trips.

A bucket is a grid cell and an epoch hour. A weather table has one row per bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import weather as rules
from tripyard.functions.measures import row_count
from tripyard.functions.values import is_finite, all_not_null
from tripyard.functions.weather import BUCKET_COLUMNS, CONDITION_COLUMNS
from tripyard.operators.relational import (
    join_lookup,
    first_per_key,
    prefilter_by_broadcast,
)
from tripyard.scratch import materialize

LOOKUP_BUDGET = 200
MAX_AGE_HOURS = 3
HTTP_OK = 200


def with_bucket(trips: DataFrame) -> DataFrame:
    """Add the three bucket columns; each is null when its source column is null."""
    return trips.withColumns(rules.trip_bucket())


def has_bucket() -> Column:
    """Return a predicate for trips with a start timestamp and finite start coordinates."""
    return all_not_null("start_ts") & is_finite("start_lat", "start_lon")


def filter_trips_with_bucket(trips: DataFrame) -> DataFrame:
    """Return the trips that can be assigned to a bucket."""
    return trips.filter(has_bucket())


def count_trips_by_bucket(trips: DataFrame) -> DataFrame:
    """Count the trips that start in each bucket."""
    return (
        with_bucket(filter_trips_with_bucket(trips))
        .groupBy(*BUCKET_COLUMNS)
        .agg(row_count("trips"))
    )


def find_cache_misses(buckets: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the buckets that have no cache entry."""
    return buckets.join(cache, list(BUCKET_COLUMNS), "left_anti")


def top_buckets(buckets: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` buckets by trip count."""
    return buckets.orderBy(F.desc("trips"), *BUCKET_COLUMNS).limit(limit)


def build_request_batch(
    cache_misses: DataFrame, max_requests: int = LOOKUP_BUDGET
) -> DataFrame:
    """Return the top `max_requests` buckets by trip count, numbered from 1 as `request_no`."""
    top_misses = top_buckets(cache_misses, max_requests)
    queue = F.sort_array(
        F.collect_list(F.struct(-F.col("trips"), *BUCKET_COLUMNS, "trips"))
    )
    return (
        top_misses.agg(queue.alias("queue"))
        .select(F.posexplode("queue").alias("position", "request"))
        .select((F.col("position") + 1).alias("request_no"), "request.*")
        .select("request_no", *BUCKET_COLUMNS, "trips")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each logged response's status and body with `usable` and the parsed condition.

    A response is usable if its status is 200 and its body is a single JSON object.
    """
    body = F.col("body")
    is_usable = F.col("status").eqNullSafe(HTTP_OK) & rules.is_json_object(body)
    return (
        responses.withColumn("usable", is_usable)
        .withColumn("item", rules.first_weather_item(body))
        .withColumns(rules.extract_condition(F.col("item")))
        .drop("status", "body", "item")
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """Parse the responses and keep only the usable ones."""
    return parse_responses(responses).filter("usable").drop("usable")


def drop_mismatched_hours(responses: DataFrame) -> DataFrame:
    """Drop responses whose `dt` timestamp falls outside the requested hour.

    An API without historical data returns the current weather for every request.
    """
    reported_hour = F.floor(F.get_json_object("body", "$.dt").try_cast("double") / 3600)
    return responses.filter(
        F.coalesce(reported_hour == F.col("w_epoch_hour"), F.lit(True))
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Return one condition per requested bucket, with the number of `attempts`.

    Selects the usable response with the lowest id. If a bucket has none, its `response_id` is
    null and it gets the fallback weather for its hour; other buckets are unaffected.
    """
    usable_response = F.when(
        F.col("usable"), F.struct("response_id", *CONDITION_COLUMNS)
    )
    first_responses = (
        parse_responses(responses)
        .select(*BUCKET_COLUMNS, usable_response.alias("answer"))
        .groupBy(*BUCKET_COLUMNS)
        .agg(row_count("attempts"), F.min("answer").alias("answer"))
    )
    return _with_fallback(
        first_responses.select(*BUCKET_COLUMNS, "attempts", "answer.*")
    )


def build_cache_entries(buckets: DataFrame, responses: DataFrame) -> DataFrame:
    """Build cache entries for the buckets, with `origin` "response", or "rule" for a fallback."""
    bucket_keys = buckets.select(*BUCKET_COLUMNS)
    usable = usable_responses(prefilter_by_broadcast(responses, bucket_keys))
    first_responses = first_per_key(usable, BUCKET_COLUMNS, ["response_id"])
    origin = F.when(F.isnull("response_id"), "rule").otherwise("response")
    joined = bucket_keys.join(first_responses, list(BUCKET_COLUMNS), "left")
    return _with_fallback(joined).select(
        *BUCKET_COLUMNS, *CONDITION_COLUMNS, origin.alias("origin"), "response_id"
    )


def with_fallback_weather(trips: DataFrame) -> DataFrame:
    """Add the fallback weather for each trip's hour and derive the delay reason from it."""
    return _with_delay_reason(
        trips.withColumns(rules.fallback_condition(F.col("hour")))
    )


def with_cached_weather(
    trips: DataFrame, weather: DataFrame, fall_back: bool = False
) -> DataFrame:
    """Add each trip's bucket, cached weather, `from_cache` flag and delay reason.

    On a cache miss the weather is null, or the fallback for the trip's hour if `fall_back` is set.
    """
    entries = weather.select(*BUCKET_COLUMNS, *CONDITION_COLUMNS)
    joined = join_lookup(
        with_bucket(trips.drop(*CONDITION_COLUMNS)),
        entries,
        BUCKET_COLUMNS,
        costly_facts=True,
    )
    joined = joined.withColumn("from_cache", F.isnotnull("weather_main"))
    if fall_back:
        joined = joined.withColumns(rules.condition_or_fallback(F.col("hour")))
    return _with_delay_reason(joined)


def with_stored_weather(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Apply the `stored` weather for each trip id, if any, and recompute the delay reason."""
    stored_weather = prefilter_by_broadcast(
        stored.filter(all_not_null("weather_main")), trips.select("trip_id")
    )
    stored_weather = stored_weather.groupBy("trip_id").agg(
        F.min(F.struct(*CONDITION_COLUMNS)).alias("stored")
    )
    condition = F.coalesce("stored", F.struct(*CONDITION_COLUMNS))
    joined = join_lookup(trips, materialize(stored_weather), ["trip_id"])
    updated = joined.withColumns({name: condition[name] for name in CONDITION_COLUMNS})
    return _with_delay_reason(updated).select(*trips.columns)


def with_latest_weather(
    trips: DataFrame, cache: DataFrame, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Replace each trip's weather with its cell's latest cache entry within `max_age_hours`.

    Each entry is forward-filled over the hours it is valid for, which turns the as-of join
    into an equi-join. `age_hours` is the age of the matched entry.
    """
    forward_filled = cache.select(
        *BUCKET_COLUMNS,
        *CONDITION_COLUMNS,
        F.explode(F.lit(list(range(max_age_hours + 1)))).alias("age_hours"),
    ).withColumn("w_epoch_hour", F.try_add("w_epoch_hour", "age_hours"))
    latest_entries = materialize(
        first_per_key(forward_filled, BUCKET_COLUMNS, ["age_hours"])
    )
    return join_lookup(
        with_bucket(trips.drop(*CONDITION_COLUMNS)), latest_entries, BUCKET_COLUMNS
    )


def backfill(trips: DataFrame, cache: DataFrame) -> DataFrame:
    """Backfill missing weather from the cache and recompute the delay reason for those trips.

    `backfilled` flags the updated rows; all other rows are unchanged.
    """
    is_missing = F.isnull("weather_main")
    is_backfilled = F.col("backfilled")
    join_keys = {
        name: F.when(is_missing, expr) for name, expr in rules.trip_bucket().items()
    }
    entries = cache.select(
        *BUCKET_COLUMNS,
        *(F.col(name).alias(f"cached_{name}") for name in CONDITION_COLUMNS),
    )
    return (
        join_lookup(trips.withColumns(join_keys), entries, BUCKET_COLUMNS)
        .withColumn("backfilled", F.isnotnull("cached_weather_main"))
        .withColumns(
            {name: F.coalesce(f"cached_{name}", name) for name in CONDITION_COLUMNS}
        )
        .withColumn(
            "delay_reason",
            F.when(is_backfilled, rules.delay_reason()).otherwise(
                F.col("delay_reason")
            ),
        )
        .select(*trips.columns, "backfilled")
    )


def _with_fallback(buckets: DataFrame) -> DataFrame:
    return buckets.withColumns(
        rules.condition_or_fallback(F.pmod("w_epoch_hour", F.lit(24)))
    )


def _with_delay_reason(trips: DataFrame) -> DataFrame:
    return trips.withColumn("delay_reason", rules.delay_reason())
