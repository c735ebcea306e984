"""Connected components and shortest paths over a table of edges from `tail` to `head`.

Both iterate to convergence, regardless of path length. Each iteration is materialized to the
shared scratch directory, which truncates lineage and limits an executor loss to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.relational import join_aggregate
from tripyard.scratch import materialize, materialize_large

HOPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a `group`: a representative node of its component.

    Edges are undirected. Each iteration contracts every node into a nearby one with a low hash.
    This shrinks any graph by a constant factor on average, so the iteration count is logarithmic in
    its size (after Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    remaining_edges = materialize_large(_deduplicate_edges(edges))
    while not mappings or not remaining_edges.isEmpty():
        mapping = materialize_large(_merge_targets(remaining_edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("tail", "head"):
            joined = remaining_edges.join(
                mapping.withColumnRenamed("node", endpoint), endpoint
            )
            remaining_edges = joined.drop(endpoint).withColumnRenamed("group", endpoint)
        remaining_edges = materialize_large(_deduplicate_edges(remaining_edges))

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = previous_mapping.join(
            components.toDF("group", "final"), "group", "left"
        ).select("node", F.coalesce("final", "group").alias("group"))
    return components


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum total `cost` from any `node` in `origins` to each reachable node.

    Costs must be non-negative. Each iteration expands only the nodes improved by the previous one
    and takes several hops before materializing, since an extra job costs more than an extra hop.
    """
    self_loops = edges.select(
        F.col("head").alias("tail"), "head", F.lit(0).alias("cost")
    ).distinct()
    edges_with_loops = materialize(
        edges.select("tail", "head", "cost").unionByName(self_loops)
    )
    best_costs = materialize(
        origins.select(
            "node", F.lit(0).cast("bigint").alias("total"), F.lit(True).alias("is_new")
        )
    )
    while not (frontier := best_costs.filter("is_new")).isEmpty():
        for _ in range(HOPS_PER_PASS):
            frontier = (
                frontier.join(
                    edges_with_loops.withColumnRenamed("tail", "node"), "node"
                )
                .groupBy(F.col("head").alias("node"))
                .agg(F.min(F.col("total") + F.col("cost")).alias("total"))
            )
        joined = best_costs.join(frontier.toDF("node", "offer"), "node", "full")
        min_cost = F.least("total", "offer")
        is_new = ~min_cost.eqNullSafe(F.col("total"))
        best_costs = materialize(
            joined.select("node", min_cost.alias("total"), is_new.alias("is_new"))
        )
    return best_costs.select("node", F.col("total").alias("cost"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("tail", "head").alias("tail"), F.greatest("tail", "head").alias(
        "head"
    )
    return edges.filter(F.col("tail") != F.col("head")).select(*endpoints).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's own, whichever hashes lower.

    Looking two hops ahead contracts a star subgraph in a single iteration.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    both_directions = F.explode(F.create_map("tail", "head", "head", "tail")).alias(
        "node", "near"
    )
    min_neighbours = (
        edges.select(both_directions)
        .groupBy("node")
        .agg(F.min_by("near", hash_node("near")))
    )
    merge_target = F.when(
        hash_node("near") < hash_node("far"), F.col("near")
    ).otherwise(F.col("far"))
    two_hop = join_aggregate(
        min_neighbours.toDF("node", "near"), min_neighbours.toDF("near", "far"), "near"
    )
    return two_hop.select("node", merge_target.alias("group"))
