"""Geospatial queries on the stored GPS trips."""

from pyspark.sql import DataFrame, SparkSession

from tripyard import schemas
from tripyard.operators import dashboard, gps_routes, spatial
from tripyard.plans import sql_terms as sql
from tripyard.sources.tables import read_table, stored_routes, stored_trips


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix by grid cell, with mean duration, distance and delay."""
    return spatial.flow_matrix(stored_trips(spark, data_dir))


ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT {sql.cell("start_lat")} AS from_lat, {sql.cell("start_lon")} AS from_lon,
    {sql.cell("end_lat")} AS to_lat, {sql.cell("end_lon")} AS to_lon, count(*) AS trips,
    {sql.mean("duration_min")} AS avg_duration_min, {sql.mean("distance_km")} AS avg_distance_km,
    {sql.MEAN_DELAY} AS avg_delay_min
FROM stored_trips
WHERE isfinite(start_lat) AND isfinite(start_lon) AND isfinite(end_lat) AND isfinite(end_lon)
GROUP BY ALL
"""


def congestion_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion index by grid cell and hour, relative to the 25 km/h baseline."""
    return spatial.congestion(stored_trips(spark, data_dir))


CONGESTION_BY_CELL_SQL = f"""
SELECT {sql.cell("start_lat")} AS cell_lat, {sql.cell("start_lon")} AS cell_lon, hour,
    count(*) AS trips, sum(distance_km) / (sum(duration_min) / 60) AS speed_kmh,
    25 / speed_kmh AS congestion_index
FROM stored_trips
WHERE hour IS NOT NULL AND isfinite(start_lat) AND isfinite(start_lon)
    AND isfinite(distance_km) AND distance_km > 0 AND isfinite(duration_min) AND duration_min > 0
GROUP BY 1, 2, 3
"""


def delay_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells where many delayed trips start into delay zones."""
    return spatial.delay_zones(stored_trips(spark, data_dir))


def infer_gps_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer recurring routes from GPS trips, with origin, destination, length and delay."""
    return gps_routes.infer_routes(stored_trips(spark, data_dir)).routes


def infer_shuttle_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the recurring routes of shared shuttles, which have no reference table."""
    return gps_routes.shuttle_routes(read_table(spark, data_dir, "shuttle_trips"))


def route_performance_with_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route performance report, including GPS trips matched to an inferred route."""
    inferred = gps_routes.infer_routes(stored_trips(spark, data_dir))
    routes = stored_routes(spark, data_dir).unionByName(
        inferred.routes.select(*schemas.ROUTES)
    )
    return dashboard.route_performance(inferred.trips, routes)
