"""Streaming jobs that populate the weather cache and match weather responses to trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard import schemas
from tripyard.functions.clock import epoch_hour, epoch_second
from tripyard.functions.values import all_not_null
from tripyard.functions.weather import BUCKET_COLUMNS
from tripyard.jobs.weather_cache import CACHE
from tripyard.operators import feeds, weather
from tripyard.operators.relational import (
    join_lookup,
    first_per_key,
    semi_join,
    prefilter_by_broadcast,
)
from tripyard.operators.trips import has_valid_duration
from tripyard.scratch import materialize
from tripyard.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    build_partition_expr,
)
from tripyard.streaming import runner

MATCHES = "weather_matches"
SEEN_JOIN_INPUTS = "seen_trips_and_responses"

MAX_GAP_HOURS = 1

TRIP_SCHEMA = schemas.select_fields(schemas.TRIPS, "trip_id", "start_ts")
RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "weather_main": "string",
}


def fill_cache(
    responses: DataFrame, cache: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert usable responses into a cache opened with `jobs.weather_cache.open_cache`.

    Entries from other origins are never overwritten. Among streamed responses, the lowest ID
    takes precedence, so the result does not depend on arrival order.
    """
    order = [F.col("origin") == "stream", "response_id"]

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        _upsert_top_ranked(txn, CACHE.name, batch, BUCKET_COLUMNS, order)

    entries = weather.usable_responses(responses).withColumn("origin", F.lit("stream"))
    return runner.start(
        entries.select(*CACHE.schema), cache, [CACHE], apply_batch, every
    )


def match_trips(
    gps_dated: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    period: str = runner.DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `weather_matches`: the response fetched nearest each trip's start, within an hour.

    Either side of the join can arrive first, so both are stored. Each batch recomputes matches
    only for the buckets in which it has a trip or a response.
    """
    partition_expr = build_partition_expr(
        "date_from_unix_date(CAST(floor(w_epoch_hour / 24) AS INT))", period
    )
    tables = [
        Table(
            MATCHES,
            {**TRIP_SCHEMA, **RESPONSE_SCHEMA},
            build_partition_expr("start_ts", period),
        ),
        Table(
            SEEN_JOIN_INPUTS,
            {**schemas.WEATHER_BUCKET, **TRIP_SCHEMA, **RESPONSE_SCHEMA},
            partition_expr,
        ),
    ]

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(SEEN_JOIN_INPUTS, batch)
        join_state = txn.read(
            SEEN_JOIN_INPUTS, txn.partitions_of(SEEN_JOIN_INPUTS, batch)
        )
        affected = materialize(
            semi_join(join_state, batch.select(*BUCKET_COLUMNS).distinct())
        )
        matches = join_nearest_responses(
            affected.filter(all_not_null("trip_id")).select(
                *BUCKET_COLUMNS, *TRIP_SCHEMA
            ),
            affected.filter(all_not_null("response_id")),
        )
        _upsert_top_ranked(
            txn, MATCHES, matches, list(TRIP_SCHEMA), _nearest_first_order()
        )

    trips = weather.with_bucket(
        feeds.normalize_dated(gps_dated).filter(has_valid_duration())
    )
    fetch_hour = epoch_hour(F.col("fetched_at"))
    is_fresh = F.col("w_epoch_hour").between(
        fetch_hour - MAX_GAP_HOURS, fetch_hour + MAX_GAP_HOURS
    )
    valid_trips = trips.filter(all_not_null(*BUCKET_COLUMNS)).select(
        *BUCKET_COLUMNS, *TRIP_SCHEMA
    )
    valid_responses = weather.usable_responses(responses.filter(is_fresh)).select(
        *BUCKET_COLUMNS, *RESPONSE_SCHEMA
    )
    join_inputs = valid_trips.unionByName(valid_responses, allowMissingColumns=True)
    return runner.start(join_inputs, warehouse, tables, apply_batch, every)


def join_nearest_responses(trips: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each trip to the response in its bucket that was fetched nearest to its start time.

    Trips with no response within `MAX_GAP_HOURS` are dropped.

    Trips start on whole seconds, so only the first and last response of each second can be
    nearest. One window pass in each direction finds the previous and next response for every
    start time, which avoids a cross join of trips and responses within a bucket.
    """
    response = F.struct(*RESPONSE_SCHEMA)
    responses_by_second = responses.groupBy(
        *BUCKET_COLUMNS, epoch_second(F.col("fetched_at")).alias("second")
    ).agg(
        F.min_by(response, F.struct("fetched_at", "response_id")).alias("earliest"),
        F.max_by(response, F.struct("fetched_at", F.bitwise_not("response_id"))).alias(
            "latest"
        ),
    )
    trip_starts = trips.select(
        *BUCKET_COLUMNS, "start_ts", epoch_second(F.col("start_ts")).alias("second")
    )
    bucket_window = Window.partitionBy(*BUCKET_COLUMNS)
    prev_window = bucket_window.orderBy("second").rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_window = bucket_window.orderBy(F.desc("second")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    neighbours = F.array(
        F.last("latest", ignorenulls=True).over(prev_window),
        F.last("earliest", ignorenulls=True).over(next_window),
    )
    candidates = (
        trip_starts.distinct()
        .join(responses_by_second, [*BUCKET_COLUMNS, "second"], "full")
        .withColumn("neighbours", neighbours)
        .select(*BUCKET_COLUMNS, "start_ts", F.inline("neighbours"))
        .filter(_fetch_time_diff() <= F.expr(f"INTERVAL {MAX_GAP_HOURS} HOURS"))
    )
    nearest = materialize(
        first_per_key(candidates, [*BUCKET_COLUMNS, "start_ts"], _nearest_first_order())
    )
    matched = join_lookup(trips, nearest, [*BUCKET_COLUMNS, "start_ts"]).filter(
        all_not_null("response_id")
    )
    return matched.select(*TRIP_SCHEMA, *RESPONSE_SCHEMA)


def _fetch_time_diff() -> Column:
    return F.abs(F.col("fetched_at") - F.col("start_ts"))


def _nearest_first_order() -> list[Column | str]:
    return [_fetch_time_diff(), "response_id"]


def _upsert_top_ranked(
    txn: Transaction,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> None:
    """Upsert the first row per key by `order`, unless the existing row ranks at least as high.

    New keys are appended. A partition is rewritten only if one of its rows is superseded.
    """
    rank = F.struct(*order)
    affected_partitions = txn.partitions_of(name, df)
    ranks = txn.read(name, affected_partitions).select(*keys, rank.alias("to_beat"))
    existing = prefilter_by_broadcast(ranks, df.select(*keys))
    joined = materialize(
        first_per_key(df, keys, order).join(existing, list(keys), "left")
    )
    updates = joined.filter(rank < F.col("to_beat")).drop("to_beat")
    txn.merge(name, updates, lambda candidates: first_per_key(candidates, keys, order))
    txn.append(name, joined.filter(F.isnull("to_beat")))
