"""K-means clustering of trip start points and of routes' hourly trip profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import geo
from tripyard.functions.measures import row_count
from tripyard.functions.values import all_not_null
from tripyard.models import kmeans
from tripyard.operators.relational import literal_table
from tripyard.scratch import materialize

# Centres are initialized on a grid of about 100 m cells, whose size does not grow with trip count.
GRID_STEPS_PER_DEGREE = 1_000

CENTRE_SCHEMA = {
    "cluster_id": "int",
    "centre_lat": "double",
    "centre_lon": "double",
    "trips": "bigint",
    "squared_error": "double",
}


def demand_centres(trips: DataFrame, k: int = 8, tolerance: float = 0.002) -> DataFrame:
    """Cluster trip start points and return `k` centres with trip counts, ordered south to north.

    Distances are in degrees. Counts and errors are computed from the exact points, not the grid.
    """
    start_cols = ("start_lat", "start_lon")
    valid_trips = trips.filter(geo.is_valid_coordinate(*start_cols))
    grid = valid_trips.groupBy(
        *(F.floor(F.col(name) * GRID_STEPS_PER_DEGREE) for name in start_cols)
    ).agg(F.array(*map(F.avg, start_cols)).alias("point"), row_count("weight"))
    initial_centres = kmeans.initialize_centres(
        materialize(grid.select("point", "weight")), k
    )
    points = valid_trips.select(
        F.array(*start_cols).alias("point"), F.lit(1).alias("weight")
    )
    rows = [
        (cluster_id, *cluster.centre, cluster.weight, cluster.squared_error)
        for cluster_id, cluster in enumerate(
            kmeans.refine_centres(points, initial_centres, k, tolerance)
        )
    ]
    return literal_table(trips.sparkSession, rows, CENTRE_SCHEMA)


def route_types(trips: DataFrame, k: int = 4) -> DataFrame:
    """Group routes into `k` clusters by the share of their trips in each hour of the day.

    Routes are weighted equally regardless of trip count. Clusters are numbered by their lowest
    route id, and `centre_distance` is the distance from a route to its cluster's mean profile.
    """
    hourly_shares = (
        F.count_if(F.col("hour") == hour) / F.count("*") for hour in range(24)
    )
    profiles = materialize(
        trips.filter(all_not_null("route_id") & F.col("hour").between(0, 23))
        .groupBy("route_id")
        .agg(
            row_count("trips"),
            F.array(*hourly_shares).alias("point"),
            F.lit(1).alias("weight"),
        )
    )
    # A single initialization may use up its centres on a few low-volume outlier routes.
    initial_centres = kmeans.initialize_centres(profiles, k, starts=4)
    clusters = kmeans.refine_centres(profiles, initial_centres, k, tolerance=1e-20)
    assigned = kmeans.assign_clusters(
        profiles, [cluster.centre for cluster in clusters]
    )
    first_routes = (
        assigned.groupBy("cluster").agg(F.min("route_id").alias("route_id")).collect()
    )
    cluster_order = [
        row.cluster for row in sorted(first_routes, key=lambda row: row.route_id)
    ]
    cluster_id = (
        F.array_position(F.lit(cluster_order).cast("array<bigint>"), F.col("cluster"))
        - 1
    )
    return assigned.select(
        "route_id",
        "trips",
        cluster_id.cast("int").alias("cluster_id"),
        F.sqrt("squared_error").alias("centre_distance"),
    )
