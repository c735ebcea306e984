"""Main ETL job: build and publish the trips, routes and hourly summary from raw files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs import loads
from tripyard.jobs.weather_cache import WeatherLookups
from tripyard.operators import feeds, marts, trips, weather
from tripyard.scratch import materialize, scratch_scope
from tripyard.sources.raw_folder import RawFiles
from tripyard.sources.tables import ROUTES, SUMMARY, TRIPS
from tripyard.sources.warehouse import COMPRESSION, Warehouse, build_partition_expr

logger = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse, period: str | None = None) -> None:
    """Create any missing core tables, as a load also does. Trips are partitioned by day.

    If `period` is given, trips are partitioned by it instead, and rewritten if necessary.
    """
    with warehouse.change() as txn:
        if period:
            txn.redefine(
                TRIPS._replace(
                    partition_by=build_partition_expr("operating_day", period)
                )
            )
        txn.create(TRIPS, ROUTES, SUMMARY)


def log_written(table_name: str) -> None:
    """Log a completed table write. This is the default progress callback for `publish`."""
    logger.info("Wrote %s", table_name)


def publish(
    warehouse: Warehouse,
    new_trips: DataFrame,
    routes: DataFrame | None = None,
    on_written: Callable[[str], None] = log_written,
    by_day: bool = False,
) -> None:
    """Atomically overwrite the trips, routes and summary tables.

    The summary, and the routes unless provided, are derived from the written trips to avoid
    reprocessing the feeds. `on_written` is called after each table write, before the commit.
    Set `by_day` to skip the shuffle for trips already grouped by day, as they are after cleaning.
    """
    with warehouse.change() as txn:
        txn.create(TRIPS, ROUTES, SUMMARY)
        written_trips = txn.replace(TRIPS.name, new_trips, by_day=by_day)
        on_written(TRIPS.name)
        txn.replace(
            ROUTES.name,
            marts.build_route_dimension(written_trips) if routes is None else routes,
        )
        on_written(ROUTES.name)
        txn.replace(SUMMARY.name, marts.hourly_summary(written_trips))
        on_written(SUMMARY.name)


def update_derived_tables(warehouse: Warehouse) -> None:
    """Rebuild the summary and insert new routes after trips have been appended or merged."""
    with warehouse.change() as txn:
        txn.create(ROUTES, SUMMARY)
        trips_df = txn.read(TRIPS.name)
        routes_df = txn.read(ROUTES.name)
        txn.append(
            ROUTES.name,
            marts.build_route_dimension(trips_df).join(
                routes_df, "route_id", "left_anti"
            ),
        )
        txn.replace(SUMMARY.name, marts.hourly_summary(trips_df))


def read_clean_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read and clean the trips in `raw_dir`, which must contain both GPS and passenger files."""
    raw_files = RawFiles.under(spark, raw_dir)
    stop_events = feeds.normalize_passengers(
        raw_files.passenger_counts(), keep=[feeds.TRIP_KEY]
    )
    return trips.clean(
        raw_files.require_gps().trips(keep=[feeds.TRIP_KEY]), stop_events
    )


def read_trips(
    spark: SparkSession, raw_dir: str, lookups: WeatherLookups | None = None
) -> DataFrame:
    """Read, clean and enrich the trips in `raw_dir`.

    With `lookups`, weather is joined by location and hour, and is null for trips without
    coordinates. Without `lookups`, or if no trip has coordinates, all use the hourly fallback.
    """
    cleaned_df = read_clean_trips(spark, raw_dir)
    weather_df = None
    if lookups is not None:
        cleaned_df = materialize(cleaned_df, compression=COMPRESSION)
        if not weather.filter_trips_with_bucket(cleaned_df).isEmpty():
            weather_df = lookups.weather_for(weather.count_trips_by_bucket(cleaned_df))
    return trips.enrich_trips(cleaned_df, weather_df)


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    lookups: WeatherLookups | None = None,
) -> Warehouse:
    """Rebuild the warehouse from all raw files. See `read_trips` for weather enrichment."""
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        # The weather lookup repartitions the trips, so they are no longer grouped by day.
        publish(warehouse, read_trips(spark, raw_dir, lookups), by_day=lookups is None)
    return warehouse


def merge_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    lookups: WeatherLookups | None = None,
) -> DataFrame:
    """Upsert the trips in `raw_dir`. Without `lookups`, existing trips keep their weather."""
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        batch = read_trips(spark, raw_dir, lookups)
        if lookups is None and TRIPS.name in warehouse.snapshot().table_names:
            batch = weather.with_stored_weather(
                materialize(batch), warehouse.read(TRIPS.name)
            )
        return loads.upsert_trips(warehouse, batch)
