"""Streaming jobs that ingest landed GPS files and enrich trips with weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard import schemas
from tripyard.functions.clock import epoch_hour
from tripyard.functions.weather import CONDITION_COLUMNS
from tripyard.operators import feeds, weather
from tripyard.operators.trips import has_valid_duration
from tripyard.sources.raw_folder import RawFiles
from tripyard.sources.warehouse import Transaction, Table, Warehouse
from tripyard.streaming import runner

LANDED_TRIPS = Table("landed_trips", {"file_path": "string", **schemas.FEED_TRIPS})
LANDED_FILES = Table(
    "landed_files", {"file_path": "string", "size": "bigint", "layout": "string"}
)
ENRICHED_TRIPS = Table(
    "enriched_trips",
    {
        **schemas.select_fields(
            schemas.TRIPS, "trip_id", "start_ts", "delay_min", *CONDITION_COLUMNS
        ),
        "from_cache": "boolean",
        "delay_reason": "string",
    },
)


def ingest_files(
    listings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append trips from the CSV files found by `file_tree.watch_files` to `landed_trips`.

    Each file is ingested once, using its own header, and recorded in `landed_files` in the same
    transaction. A file must therefore be complete before it gets the ".csv" suffix. Unreadable
    files are logged and retried in the next batch. Malformed lines and trips with invalid
    durations are dropped.
    """

    def apply_batch(txn: Transaction, listing: DataFrame) -> None:
        csv_files = listing.filter(F.col("file_path").endswith(".csv"))
        new_files = RawFiles(
            csv_files.join(txn.read(LANDED_FILES.name), "file_path", "left_anti")
        )
        if not new_files.gps.files.isEmpty():
            txn.append(
                LANDED_TRIPS.name, new_files.gps.trips().filter(has_valid_duration())
            )
            txn.append(LANDED_FILES.name, new_files.gps.files)
            txn.compact(LANDED_FILES.name)

    tables = [LANDED_TRIPS, LANDED_FILES]
    return runner.start(
        listings, warehouse, tables, apply_batch, every, repeatable=True
    )


def enrich_trips(
    gps_dated: DataFrame,
    cache: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append dated GPS trips to `enriched_trips` with their weather and delay reason.

    On a cache miss, a trip gets the fallback weather for its hour.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        hour = epoch_hour(F.col("start_ts"))
        min_hour, max_hour = batch.agg(F.min(hour), F.max(hour)).first()
        filtered_cache = cache.filter(
            F.col("w_epoch_hour").between(F.lit(min_hour), F.lit(max_hour))
        )
        enriched = weather.with_cached_weather(batch, filtered_cache, fall_back=True)
        txn.append(ENRICHED_TRIPS.name, enriched)

    trips = feeds.normalize_dated(gps_dated).filter(has_valid_duration())
    projected = trips.select(
        "trip_id", "start_ts", "start_lat", "start_lon", "hour", "delay_min"
    )
    return runner.start(projected, warehouse, [ENRICHED_TRIPS], apply_batch, every)
