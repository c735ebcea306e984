"""Read input tables from a data directory, where each is stored as `<name>.parquet`.

A warehouse root can also be used as the data directory for the stored trips and routes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripyard import files, schemas
from tripyard.operators.marts import hourly_summary
from tripyard.sources.warehouse import Table, Warehouse, build_partition_expr

INPUT_TABLES = {
    "gps_dated": schemas.GPS_DATED,
    "gps_undated": schemas.GPS_UNDATED,
    "passenger_counts": schemas.PASSENGER_COUNTS,
    "landing_lines": schemas.LANDING_LINES,
    "weather_cache": schemas.WEATHER,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "stored_trips": schemas.TRIPS,
    "stored_routes": schemas.ROUTES,
    "shuttle_trips": schemas.SHUTTLE_TRIPS,
}

# The three tables that a load publishes.
TRIPS = Table("trips", schemas.TRIPS, build_partition_expr("operating_day", "day"))
ROUTES = Table("routes", schemas.ROUTES)
SUMMARY = Table("analytics_summary", schemas.SUMMARY)

_WAREHOUSE_TABLE_NAMES = {"stored_trips": TRIPS.name, "stored_routes": ROUTES.name}


class CoreTables(NamedTuple):
    """The three published tables. Field names match the warehouse table names."""

    trips: DataFrame
    routes: DataFrame
    analytics_summary: DataFrame


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise `FileNotFoundError` if it is missing."""
    path = get_table_path(data_dir, name)
    if files.exists(spark, path):
        return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(path)
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.version():
        raise FileNotFoundError(
            f"{data_dir} is no warehouse and holds no {name}.parquet"
        )
    return warehouse.read(_WAREHOUSE_TABLE_NAMES.get(name, name)).select(
        *INPUT_TABLES[name]
    )


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table written by previous loads."""
    return read_table(spark, data_dir, "stored_trips")


def stored_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the routes table written by previous loads."""
    return read_table(spark, data_dir, "stored_routes")


def read_core_tables(spark: SparkSession, source: str) -> CoreTables:
    """Read trips, routes and the summary from a single snapshot.

    For a plain data directory, the summary is computed from the trips.
    """
    warehouse = Warehouse(spark, source)
    if warehouse.version():
        return CoreTables(*map(warehouse.snapshot().read, CoreTables._fields))
    trips = stored_trips(spark, source)
    return CoreTables(trips, stored_routes(spark, source), hourly_summary(trips))
