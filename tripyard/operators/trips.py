"""Build the trip table from normalised feeds: cleaning, deduplication and peak hours."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions import travel
from tripyard.functions.measures import row_count
from tripyard.functions.values import all_not_null
from tripyard.operators.feeds import TRIP_KEY
from tripyard.operators.lots import DayBucketPartitioner
from tripyard.operators.relational import ascending, first_per_key, union_all
from tripyard.operators.weather import with_cached_weather, with_fallback_weather

PEAK_QUANTILE = 0.75


def has_valid_duration() -> Column:
    """Return a predicate that rejects only negative durations; a null duration is valid."""
    return F.coalesce(F.col("duration_min") >= 0, F.lit(True))


def clean(
    *feeds: DataFrame, through: str | None = None, one_day_per_id: bool = False
) -> DataFrame:
    """Union normalised feeds, drop negative durations and deduplicate by trip id.

    Keeps the first row ordered by all other columns, so the result is deterministic. Later
    columns only break ties, so callers can select the columns up to and including `through` and
    avoid parsing and shuffling the rest. See `reduce_by_trip_id` for how rows are partitioned.
    """
    columns = list(schemas.FEED_TRIPS)
    if through is not None:
        columns = columns[: columns.index(through) + 1]
    order = ascending(name for name in columns if name != "trip_id")
    return reduce_by_trip_id(
        feeds, columns, partial(first_per_key, order=order), one_day_per_id
    )


def reduce_by_trip_id(
    feeds: Sequence[DataFrame],
    columns: Sequence[str],
    reducer: Callable[[DataFrame, list[str]], DataFrame],
    one_day_per_id: bool = False,
) -> DataFrame:
    """Reduce the `columns` of rows with a valid duration by trip id, using `DayBucketPartitioner`.

    If every feed has a `TRIP_KEY`, it is shuffled instead of the id and hashed afterwards, since
    keys compress well and hashes do not. The result is then clustered by day. The same applies
    with `one_day_per_id`, where the caller guarantees that each id occurs on only one day.
    """
    if not feeds:
        raise ValueError("At least one feed is needed")
    has_keys = all(TRIP_KEY in feed.columns for feed in feeds)
    trip_id = F.col("trip_id")
    if has_keys:
        feeds = [feed.withColumn("trip_id", F.col(TRIP_KEY)) for feed in feeds]
    all_trips = union_all(feed.drop(TRIP_KEY) for feed in feeds)
    day = F.col("operating_day") if has_keys or one_day_per_id else F.lit(None)
    partitioner = DayBucketPartitioner(
        all_trips, ["trip_id"], day, kin=travel.run_from_trip_key(trip_id)
    )
    valid_trips = all_trips.filter(has_valid_duration()).selectExpr(*columns)
    if not has_keys:
        return partitioner.reduce(valid_trips, reducer, day)
    # Keys omit nulls, so rows from different days can share one. Partition on the key alone.
    reduced = partitioner.reduce(
        valid_trips, reducer, travel.day_from_trip_key(trip_id)
    )
    return reduced.withColumn("trip_id", travel.trip_id(trip_id))


def peak_hours(
    trips: DataFrame, by: Sequence[str] = (), quantile: float = PEAK_QUANTILE
) -> DataFrame:
    """Count trips per hour of day and flag hours at or above `quantile` (lower interpolation).

    Hours without trips are excluded. With `by`, the threshold is computed per group. Groups are
    collected into arrays only after aggregation, so each holds at most one entry per hour.
    """
    counts = (
        trips.filter(all_not_null(*by, "hour"))
        .groupBy(*by, "hour")
        .agg(row_count("trip_count"))
    )
    sorted_hours = F.sort_array(F.collect_list(F.struct("trip_count", "hour"))).alias(
        "hours"
    )
    quantile_index = F.floor(quantile * (F.size("hours") - 1)).cast("int")
    return (
        counts.groupBy(*by)
        .agg(sorted_hours)
        .select(
            *by,
            F.get("hours", quantile_index)["trip_count"].alias("threshold"),
            F.inline("hours")
        )
        .select(*by, "hour", "trip_count", "threshold")
        .withColumn("is_peak_hour", F.col("trip_count") >= F.col("threshold"))
    )


def with_peak_flag(trips: DataFrame, peaks: DataFrame) -> DataFrame:
    """Add `is_peak_hour` with a broadcast join to the network's `peak_hours` (at most 24 rows)."""
    flags = F.broadcast(peaks.select("hour", "is_peak_hour"))
    return trips.join(flags, "hour", "left").fillna({"is_peak_hour": False})


def enrich_trips(cleaned: DataFrame, weather: DataFrame | None = None) -> DataFrame:
    """Enrich cleaned trips with weather, a delay reason and a peak-hour flag.

    Without a `weather` table, each trip gets the fallback weather for its hour. The hourly counts
    reuse the shuffle from `clean`, so the feeds are not scanned again.
    """
    if weather is None:
        enriched = with_fallback_weather(cleaned)
    else:
        enriched = with_cached_weather(cleaned, weather)
    return with_peak_flag(enriched, peak_hours(cleaned)).select(*schemas.TRIPS)
