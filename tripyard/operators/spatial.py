"""Spatial aggregations of GPS trips: origin-destination flows, congestion and delay zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import geo
from tripyard.functions.measures import avg_delay, mean, row_count
from tripyard.functions.travel import BASELINE_KMH
from tripyard.functions.values import is_finite, is_positive, all_not_null
from tripyard.operators import graph
from tripyard.operators.relational import join_lookup
from tripyard.schemas import COORDINATES
from tripyard.scratch import materialize

FLOW_KEY = ("from_lat", "from_lon", "to_lat", "to_lon")
CELL_KEY = ("cell_lat", "cell_lon")


def with_flow(trips: DataFrame) -> DataFrame:
    """Filter to trips with finite coordinates and add their origin and destination grid cells."""
    geolocated_trips = trips.filter(is_finite(*COORDINATES))
    return geolocated_trips.withColumns(dict(zip(FLOW_KEY, map(geo.cell, COORDINATES))))


def flow_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean duration, distance and delay per origin-destination pair."""
    return (
        with_flow(trips)
        .groupBy(*FLOW_KEY)
        .agg(
            row_count("trips"),
            mean("duration_min").alias("avg_duration_min"),
            mean("distance_km").alias("avg_distance_km"),
            avg_delay(),
        )
    )


def congestion(trips: DataFrame) -> DataFrame:
    """Compute overall speed per start cell and hour. An index above 1 is slower than baseline."""
    valid_trips = trips.filter(
        all_not_null("hour")
        & is_finite("start_lat", "start_lon")
        & is_positive("distance_km", "duration_min")
    )
    speed = F.try_divide(F.sum("distance_km"), F.sum("duration_min") / 60)
    return (
        _with_start_cell(valid_trips)
        .groupBy(*CELL_KEY, "hour")
        .agg(row_count("trips"), speed.alias("speed_kmh"))
        .withColumn("congestion_index", F.try_divide(F.lit(BASELINE_KMH), "speed_kmh"))
    )


def delay_zones(trips: DataFrame) -> DataFrame:
    """Group adjacent delay hotspots into zones using connected components.

    A hotspot is a start cell with at least the average number of delayed trips. Returns one row
    per hotspot with its zone, identified by the cell with the lowest id, and the zone's size.
    """
    delayed = trips.filter(
        is_positive("delay_min") & geo.is_valid_coordinate("start_lat", "start_lon")
    )
    cells = materialize(
        _with_start_cell(delayed).groupBy(*CELL_KEY).agg(row_count("delayed_trips"))
    )
    avg_delayed_trips = cells.agg(F.avg("delayed_trips")).first()[0]
    hotspots = cells.filter(
        F.col("delayed_trips") >= F.lit(avg_delayed_trips)
    ).withColumn("node", geo.grid_cell_id(*CELL_KEY))
    edges = hotspots.select(
        F.col("node").alias("tail"),
        F.explode(geo.neighbouring_cell_ids(F.col("node"))).alias("head"),
    ).join(hotspots.select(F.col("node").alias("head")), "head", "left_semi")
    labelled_cells = materialize(
        hotspots.join(graph.connected_components(edges), "node", "left").withColumn(
            "group", F.coalesce("group", "node")
        )
    )
    zones = labelled_cells.groupBy("group").agg(
        F.min_by("cell_lat", "node").alias("zone_lat"),
        F.min_by("cell_lon", "node").alias("zone_lon"),
        row_count("zone_cells"),
        F.sum("delayed_trips").alias("zone_trips"),
    )
    return join_lookup(labelled_cells, zones, ["group"]).drop("node", "group")


def _with_start_cell(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"cell_lat": geo.cell("start_lat"), "cell_lon": geo.cell("start_lon")}
    )
