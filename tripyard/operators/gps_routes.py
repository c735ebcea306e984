"""Infer routes for GPS trips, which have no route id.

Trip endpoints are scattered over the grid cells around a terminal, so each cell is snapped to a
`place`: the busiest cell among itself and its neighbours. A route is a pair of distinct places
with recurring trips between them on several days.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import geo
from tripyard.functions.measures import avg_delay, row_count
from tripyard.functions.values import is_positive, all_not_null
from tripyard.operators.relational import join_lookup
from tripyard.schemas import COORDINATES, TRIPS, conform
from tripyard.scratch import materialize

MIN_TRIPS = 5
MIN_DAYS = 3

# Given enough trips, every origin-destination pair recurs. A route must therefore also have either
# this share of its origin's trips, or this fraction of the share of the origin's median route. The
# second threshold works regardless of the number of destinations.
SUFFICIENT_ORIGIN_SHARE = 0.01
MIN_FRACTION_OF_MEDIAN_ROUTE = 0.25

# Shuttle stop positions vary by tens of metres, so their cells are about 110 m wide. The trip
# threshold is higher because a few trips can connect two such places by chance.
SHUTTLE_CELL_DECIMALS = 3
MIN_SHUTTLE_TRIPS = 8

ENDPOINT_COLUMNS = ("origin", "destination")


class InferredRoutes(NamedTuple):
    """The inferred routes, and all input trips with `route_id` filled in where one matches."""

    routes: DataFrame
    trips: DataFrame


def infer_routes(
    trips: DataFrame,
    min_trips: int = MIN_TRIPS,
    min_days: int = MIN_DAYS,
    decimals: int = geo.CELL_DECIMALS,
    climbs: int = 1,
) -> InferredRoutes:
    """Infer routes for trips that have coordinates but no `route_id`.

    A route's id is derived from its endpoints, so it is stable as long as they are. Length and
    duration are medians, for robustness to bad mileage values. Cells are coordinates rounded to
    `decimals`, and `climbs` is the number of hill-climbing rounds that snap a cell to its place.
    """
    snapped_trips = _with_endpoints(trips, decimals, climbs)

    def positive_median(column: str) -> Column:
        return F.percentile_approx(
            F.when(is_positive(column), F.col(column)), 0.5, 1_000
        )

    coord_cols = ("origin_lat", "origin_lon", "destination_lat", "destination_lon")
    origin_window = Window.partitionBy("origin")
    is_recurring = (F.col("trips") >= min_trips) & (F.col("service_days") >= min_days)
    median_share = F.median(F.when(is_recurring, F.col("share_of_origin"))).over(
        origin_window
    )
    min_share = F.least(
        MIN_FRACTION_OF_MEDIAN_ROUTE * median_share, F.lit(SUFFICIENT_ORIGIN_SHARE)
    )
    routes = (
        snapped_trips.filter(F.col("origin") != F.col("destination"))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            *(
                F.avg(column).alias(name)
                for column, name in zip(COORDINATES, coord_cols)
            ),
            positive_median("distance_km").alias("length_km"),
            positive_median("duration_min").alias("typical_duration_min"),
            row_count("trips"),
            F.size(F.collect_set("operating_day")).alias("service_days"),
            avg_delay(),
        )
        .withColumn(
            "share_of_origin", F.col("trips") / F.sum("trips").over(origin_window)
        )
        .withColumn("matters", F.col("share_of_origin") >= min_share)
        .filter(is_recurring & F.col("matters"))
        .drop("matters")
    )
    route_name = F.format_string("GPS %.3f,%.3f to %.3f,%.3f", *coord_cols)
    route_id = F.format_string("gps-%d-%d", *ENDPOINT_COLUMNS)
    routes = materialize(
        routes.select(route_id.alias("route_id"), route_name.alias("route_name"), "*")
    )
    joined = join_lookup(
        snapped_trips,
        routes.select(*ENDPOINT_COLUMNS, F.col("route_id").alias("inferred")),
        ENDPOINT_COLUMNS,
    )
    return InferredRoutes(
        routes.drop(*ENDPOINT_COLUMNS),
        joined.withColumn("route_id", F.coalesce("route_id", "inferred")).select(
            *trips.columns
        ),
    )


def shuttle_routes(rides: DataFrame) -> DataFrame:
    """Infer the regular routes of shared shuttles, whose endpoints may be only a few streets apart.

    Rides are deduplicated first. One-off hires and rides without a GPS fix are excluded.
    """
    deduplicated = rides.distinct().withColumn(
        "operating_day", F.col("start_ts").cast("date")
    )
    inferred = infer_routes(
        conform(deduplicated, TRIPS),
        MIN_SHUTTLE_TRIPS,
        decimals=SHUTTLE_CELL_DECIMALS,
        climbs=2,
    )
    return inferred.routes.drop("typical_duration_min", "avg_delay_min")


def _with_endpoints(trips: DataFrame, decimals: int, climbs: int) -> DataFrame:
    """Add `origin` and `destination`; both are null if a trip has a route or lacks a GPS fix."""
    start_cols = COORDINATES[:2]
    end_cols = COORDINATES[2:]
    is_eligible = (
        F.isnull("route_id") & geo.has_fix(*start_cols) & geo.has_fix(*end_cols)
    )
    cell_ids = (
        F.when(is_eligible, geo.grid_cell_id(*point, decimals))
        for point in (start_cols, end_cols)
    )
    snapped_trips = trips.withColumns(dict(zip(ENDPOINT_COLUMNS, cell_ids)))
    endpoints = snapped_trips.select(
        F.explode(F.array(*ENDPOINT_COLUMNS)).alias("place")
    ).filter(all_not_null("place"))
    cell_to_place = materialize(
        endpoints.groupBy("place")
        .count()
        .withColumn(
            "cell", F.explode(geo.neighbouring_cell_ids(F.col("place"), decimals))
        )
        .groupBy("cell")
        .agg(F.max_by("place", F.struct("count", "place")).alias("place"))
    )
    for _ in range(climbs - 1):
        two_hop = cell_to_place.toDF("cell", "via").join(
            cell_to_place.toDF("via", "place"), "via"
        )
        cell_to_place = materialize(two_hop.select("cell", "place"))
    for name in ENDPOINT_COLUMNS:
        joined = join_lookup(
            snapped_trips, cell_to_place.withColumnRenamed("cell", name), [name]
        )
        snapped_trips = joined.drop(name).withColumnRenamed("place", name)
    return snapped_trips
