"""Streaming jobs that aggregate route delays into sliding windows and delay episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.measures import delay_totals, row_count, count_trips_delayed_by
from tripyard.functions.values import is_positive, all_not_null, nan_to_null
from tripyard.functions.weather import WEATHER_DELAY
from tripyard.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    build_partition_expr,
)
from tripyard.streaming import runner

DELAY_WINDOWS = "route_delay_windows"
EPISODES = "delay_episodes"

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
EPISODE_GAP = "30 minutes"

WINDOW_SCHEMA = {
    "route_id": "string",
    "window_start": "timestamp_ntz",
    "trips": "bigint",
    "avg_delay_min": "double",
    "max_delay_min": "double",
    "weather_trips": "bigint",
    "delay_sum": "double",
    "delay_count": "bigint",
}
EPISODE_SCHEMA = {
    "route_id": "string",
    "first_start_ts": "timestamp_ntz",
    "last_start_ts": "timestamp_ntz",
    "trips": "bigint",
    "max_delay_min": "double",
    "weather_trips": "bigint",
}


def track_windows(
    trips: DataFrame,
    warehouse: Warehouse,
    period: str = runner.DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `route_delay_windows`: route delays over one-hour windows sliding every 15 minutes.

    Trips are pre-aggregated into 15-minute buckets, so only the partial aggregates are expanded
    into the four overlapping windows.
    """
    table = Table(
        DELAY_WINDOWS, WINDOW_SCHEMA, build_partition_expr("window_start", period)
    )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        bucket_start = F.window("start_ts", WINDOW_SLIDE)["start"]
        increments = (
            batch.withColumn("quarter", bucket_start)
            .groupBy("route_id", "quarter")
            .agg(*_build_trip_agg_exprs(), *delay_totals())
            .withColumn(
                "window_start",
                F.window("quarter", WINDOW_LENGTH, WINDOW_SLIDE)["start"],
            )
        )
        txn.merge(table.name, increments.drop("quarter"), _aggregate_by_window)

    return runner.start(
        _select_route_trips(trips), warehouse, [table], apply_batch, every
    )


def track_episodes(
    trips: DataFrame,
    warehouse: Warehouse,
    period: str = runner.DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each route's delayed trips into `delay_episodes`, with gaps of at most 30 minutes.

    Episodes are partitioned by end time. A batch cannot extend or merge episodes that ended more
    than the gap before its first trip, so older partitions are not read.
    """
    table = Table(
        EPISODES, EPISODE_SCHEMA, build_partition_expr("last_start_ts", period)
    )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        lookback = batch.select(
            (F.col("start_ts") - _episode_gap_interval()).alias("last_start_ts")
        )
        min_partition = min(txn.partitions_of(table.name, lookback), default=None)
        if min_partition is not None:
            affected_partitions = {
                p for p in txn.partitions(table.name) if p >= min_partition
            }
            episodes = txn.read(table.name, affected_partitions).unionByName(
                build_partial_episodes(batch)
            )
            txn.replace(table.name, merge_episodes(episodes), affected_partitions)

    delayed_trips = _select_route_trips(trips).filter(is_positive("delay_min"))
    return runner.start(delayed_trips, warehouse, [table], apply_batch, every)


def build_partial_episodes(delayed_trips: DataFrame) -> DataFrame:
    """Pre-aggregate delayed trips by route and 30-minute tumbling window.

    The window length equals the episode gap, so all trips in a group belong to the same episode.
    """
    return (
        delayed_trips.groupBy("route_id", F.window("start_ts", EPISODE_GAP))
        .agg(
            F.min("start_ts").alias("first_start_ts"),
            F.max("start_ts").alias("last_start_ts"),
            *_build_trip_agg_exprs(),
        )
        .drop("window")
    )


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each route's existing and partial episodes that overlap or are within the episode gap.

    A route has at most 48 of each kind per day, regardless of trip volume.
    """
    route_window = Window.partitionBy("route_id").orderBy("first_start_ts")
    prev_max_end = F.max("last_start_ts").over(
        route_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "after_gap",
            F.col("first_start_ts") > prev_max_end + _episode_gap_interval(),
        )
        .withColumn("episode", F.count_if("after_gap").over(route_window))
        .groupBy("route_id", "episode")
        .agg(
            F.min("first_start_ts").alias("first_start_ts"),
            F.max("last_start_ts").alias("last_start_ts"),
            *_build_merge_agg_exprs(),
        )
        .drop("episode")
    )


def _episode_gap_interval() -> Column:
    return F.expr(f"INTERVAL {EPISODE_GAP}")


def _select_route_trips(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(all_not_null("route_id", "start_ts"))
    return valid_trips.select("route_id", "start_ts", "delay_min", "delay_reason")


def _build_trip_agg_exprs() -> list[Column]:
    return [
        row_count("trips"),
        F.max(nan_to_null("delay_min")).alias("max_delay_min"),
        count_trips_delayed_by(WEATHER_DELAY).alias("weather_trips"),
    ]


def _build_merge_agg_exprs(*extra_sum_columns: str) -> list[Column]:
    sums = (
        F.sum(name).alias(name)
        for name in ("trips", "weather_trips", *extra_sum_columns)
    )
    return [*sums, F.max("max_delay_min").alias("max_delay_min")]


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("route_id", "window_start")
        .agg(*_build_merge_agg_exprs("delay_sum", "delay_count"))
        .withColumn("avg_delay_min", F.try_divide("delay_sum", "delay_count"))
    )
