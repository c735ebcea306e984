"""Streaming jobs for the passenger feed: ingestion, count corrections and hourly aggregation.

A stop event's ID includes its service day, so all rows with the same ID share a partition and a
batch only needs to read the partitions for the days it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard import schemas
from tripyard.operators import feeds
from tripyard.operators.relational import ascending, get_new_records
from tripyard.operators.trips import has_valid_duration, reduce_by_trip_id
from tripyard.scratch import materialize
from tripyard.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    build_partition_expr,
)
from tripyard.streaming import runner

INGESTED_TRIPS = "ingested_trips"
LATEST_COUNTS = "latest_counts"
LIVE_SUMMARY = "live_summary"
LATE_ROWS = "late_rows"
SEEN_DIGESTS = "seen_digests"

LATE_THRESHOLD_HOURS = 24

# The trip columns that are populated for a stop event.
STOP_EVENT_SCHEMA = {
    "trip_id": "string",
    **schemas.drop_fields(
        schemas.FEED_TRIPS, *schemas.COORDINATES, "distance_km", "avg_speed_kmh"
    ),
}
STOP_EVENT_VALUE_COLUMNS = tuple(schemas.drop_fields(STOP_EVENT_SCHEMA, "trip_id"))
RECEIVED_STOP_EVENT_SCHEMA = {**STOP_EVENT_SCHEMA, "received_at": "timestamp_ntz"}

# Select the latest row per trip ID. Ties on `received_at` are broken as in the cleaning step.
LATEST_PER_TRIP_SQL = f"""
SELECT trip_id, {", ".join(f"latest.{name}" for name in STOP_EVENT_VALUE_COLUMNS)},
    latest.received_at, deliveries
FROM (
    SELECT trip_id, sum(deliveries) AS deliveries, min(struct(
        TIMESTAMP_NTZ '1970-01-01 00:00:00' - received_at,
        {", ".join(f"{name} IS NULL, {name}" for name in STOP_EVENT_VALUE_COLUMNS)}, received_at)) AS latest
    FROM {{rows}} GROUP BY trip_id)
"""

SEEN_SCHEMA = {"received_at": "timestamp_ntz", "digest": "binary"}
SUMMARY_SCHEMA = {
    "window_start": "timestamp_ntz",
    "trip_count": "bigint",
    "total_passengers": "bigint",
    "avg_delay_min": "double",
    "late_rows": "bigint",
    "delay_sum": "double",
}


def ingest(
    counts: DataFrame,
    warehouse: Warehouse,
    period: str = runner.DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Append new trips to `ingested_trips`, deduplicating by trip ID across batches."""
    table = Table(
        INGESTED_TRIPS, STOP_EVENT_SCHEMA, build_partition_expr("operating_day", period)
    )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        events = _get_valid_stop_events(batch).drop("received_at")
        existing = txn.read(table.name, txn.partitions_of(table.name, events))
        new_events = get_new_records(
            events,
            existing,
            ["trip_id"],
            ascending(STOP_EVENT_VALUE_COLUMNS),
            day="operating_day",
        )
        txn.append(table.name, new_events, by_day=True)

    return runner.start(counts, warehouse, [table], apply_batch, every)


def keep_latest_counts(
    counts: DataFrame,
    warehouse: Warehouse,
    period: str = runner.DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each trip's most recently received row and `deliveries` count in `latest_counts`.

    The table is merge-on-read: each batch appends one row per trip without reading existing data.
    The table's view selects the latest row, and compaction merges a trip's rows into one.
    """
    schema = {**RECEIVED_STOP_EVENT_SCHEMA, "deliveries": "bigint"}
    table = Table(
        LATEST_COUNTS,
        schema,
        build_partition_expr("operating_day", period),
        LATEST_PER_TRIP_SQL,
    )

    def get_latest_records(rows: DataFrame, keys: list[str]) -> DataFrame:
        query = LATEST_PER_TRIP_SQL.replace(
            "GROUP BY trip_id", f"GROUP BY {', '.join(keys)}"
        )
        return rows.sparkSession.sql(
            query, rows=rows.withColumn("deliveries", F.lit(1))
        )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        events = feeds.normalize_passengers(batch, keep=["received_at", feeds.TRIP_KEY])
        latest = reduce_by_trip_id(
            [events], list(RECEIVED_STOP_EVENT_SCHEMA), get_latest_records
        )
        txn.append(table.name, latest, by_day=True)

    return runner.start(counts, warehouse, [table], apply_batch, every)


def summarize_hourly(
    counts: DataFrame,
    warehouse: Warehouse,
    period: str = runner.DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly trip, passenger and delay aggregates in `live_summary`.

    Rows received more than a day after their trip started go to `late_rows` and contribute only
    to the late row count. Exact duplicates are counted once. Since duplicates also share
    `received_at`, the `seen_digests` lookup is limited to the batch's partitions and time range.
    """
    tables = [
        Table(
            LIVE_SUMMARY, SUMMARY_SCHEMA, build_partition_expr("window_start", "month")
        ),
        Table(LATE_ROWS, RECEIVED_STOP_EVENT_SCHEMA),
        Table(SEEN_DIGESTS, SEEN_SCHEMA, build_partition_expr("received_at", period)),
    ]
    late_cutoff = F.col("start_ts") + F.expr(f"INTERVAL {LATE_THRESHOLD_HOURS} HOURS")
    is_late = F.col("received_at") > late_cutoff

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        seen = txn.read(SEEN_DIGESTS, txn.partitions_of(SEEN_DIGESTS, batch))
        seen = seen.filter(_build_time_range_filter(batch, "received_at"))
        new_records = materialize(
            get_new_records(batch, seen, list(SEEN_SCHEMA), day="received_at")
        )
        txn.append(SEEN_DIGESTS, new_records)
        events = _get_valid_stop_events(new_records).filter(F.isnotnull("start_ts"))
        txn.append(LATE_ROWS, events.filter(is_late))
        increments = events.select(
            F.window("start_ts", "1 hour")["start"].alias("window_start"),
            (~is_late).cast("bigint").alias("trip_count"),
            F.when(~is_late, F.col("passenger_count")).alias("total_passengers"),
            is_late.cast("bigint").alias("late_rows"),
            F.when(~is_late, F.col("delay_min")).alias("delay_sum"),
        )
        txn.merge(LIVE_SUMMARY, increments, _aggregate_by_hour)

    # Adding 0.0 normalizes -0.0 to 0.0, so both produce the same digest.
    raw_rows = counts.withColumn("passengers", F.col("passengers") + 0.0)
    digest = F.unhex(F.md5(F.to_json(F.struct(*schemas.PASSENGER_COUNTS)))).alias(
        "digest"
    )
    raw_rows = raw_rows.select(*schemas.PASSENGER_COUNTS, digest)
    return runner.start(raw_rows, warehouse, tables, apply_batch, every)


def _get_valid_stop_events(counts: DataFrame) -> DataFrame:
    events = feeds.normalize_passengers(counts, keep=["received_at"])
    return events.filter(has_valid_duration()).select(*RECEIVED_STOP_EVENT_SCHEMA)


def _build_time_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a filter for the batch's time range, plus nulls, so Parquet can skip row groups."""
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    min_ts, max_ts = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    return F.col(column).between(min_ts, max_ts) | F.isnull(column)


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    sum_columns = ("trip_count", "total_passengers", "late_rows", "delay_sum")
    return (
        rows.groupBy("window_start")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_columns))
        .withColumn("avg_delay_min", F.try_divide("delay_sum", "trip_count"))
    )
