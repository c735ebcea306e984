"""Graph analysis of the stops in the passenger feed: connectivity and distance from the hub.

The feed is first reduced to distinct edges, so the iterative algorithms scale with the size of
the network rather than with the years of passenger counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.values import all_not_null
from tripyard.operators import graph
from tripyard.operators.relational import join_lookup
from tripyard.operators.service import SEGMENT_KEY
from tripyard.scratch import materialize


def served_stops(counts: DataFrame) -> DataFrame:
    """Return the distinct non-null (line, stop) pairs in the passenger counts."""
    return (
        counts.filter(all_not_null("line_id", "stop_id"))
        .select("line_id", "stop_id")
        .distinct()
    )


def stop_components(counts: DataFrame) -> DataFrame:
    """Return each stop with the id (minimum stop id) and size of its connected component.

    Lines that share a stop are linked through that stop's minimum line id rather than pairwise.
    """
    line_stops = materialize(served_stops(counts))
    min_lines = line_stops.groupBy("stop_id").agg(F.min("line_id").alias("head"))
    edges = join_lookup(line_stops, min_lines, ["stop_id"]).withColumnRenamed(
        "line_id", "tail"
    )
    line_components = materialize(
        graph.connected_components(edges).withColumnRenamed("node", "tail")
    )
    labeled_edges = join_lookup(edges, line_components, ["tail"]).withColumn(
        "group", F.coalesce("group", "tail")
    )
    is_min_line = F.col("tail") == F.col("head")
    component_sizes = labeled_edges.groupBy("group").agg(
        F.min("stop_id").alias("component_id"),
        F.count_if(is_min_line).alias("component_stops"),
        F.count_distinct("tail").alias("component_lines"),
    )
    stops = labeled_edges.filter(is_min_line).select("stop_id", "group")
    return join_lookup(stops, component_sizes, ["group"]).drop("group")


def rides_from_hub(counts: DataFrame) -> DataFrame:
    """Compute the minimum number of `rides` from the hub to each stop, or null if unreachable.

    The hub is the stop with the most lines. Lines are also nodes: boarding costs 1, alighting 0.
    """
    line_stops = materialize(served_stops(counts))
    stops = line_stops.groupBy("stop_id").agg(F.count("*").alias("weight"))
    hub = _find_hub_stop(stops)

    def make_node(kind: str, node_id: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), node_id.alias("number"))

    stop = make_node("stop", F.col("stop_id"))
    line = make_node("line", F.col("line_id"))
    boarding_edges = line_stops.select(
        stop.alias("tail"), line.alias("head"), F.lit(1).alias("cost")
    )
    alighting_edges = line_stops.select(
        line.alias("tail"), stop.alias("head"), F.lit(0).alias("cost")
    )
    nodes = stops.withColumn("node", stop)
    rides = graph.shortest_paths(
        boarding_edges.unionByName(alighting_edges),
        nodes.filter(F.col("stop_id") == hub),
    )
    return nodes.join(rides, "node", "left").select(
        "stop_id", hub.alias("hub_stop_id"), F.col("cost").cast("int").alias("rides")
    )


def times_from_hub(segments: DataFrame) -> DataFrame:
    """Compute the shortest travel time to each stop from the stop with the most departures.

    `segments` comes from `service.segment_times`; each is weighted by its median time. Waiting time
    is excluded, and `travel_sec` is null for unreachable stops.
    """
    edges = materialize(
        segments.select(*SEGMENT_KEY, "median_sec", "traversals").toDF(
            "tail", "head", "cost", "weight"
        )
    )
    hub = _find_hub_stop(
        edges.groupBy(F.col("tail").alias("stop_id")).agg(
            F.sum("weight").alias("weight")
        )
    )
    nodes = edges.select(F.explode(F.array("tail", "head")).alias("node")).distinct()
    travel_times = graph.shortest_paths(edges, nodes.filter(F.col("node") == hub))
    return nodes.join(travel_times, "node", "left").select(
        F.col("node").alias("stop_id"),
        hub.alias("hub_stop_id"),
        F.col("cost").alias("travel_sec"),
    )


def _find_hub_stop(stops: DataFrame) -> Column:
    hub_row = stops.orderBy(F.desc("weight"), "stop_id").first()
    return F.lit(hub_row.stop_id if hub_row else None).cast("bigint")
