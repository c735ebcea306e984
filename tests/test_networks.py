"""Test graph queries against single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise

from tests.support import assert_same_rows, make_df, collect_sorted_rows, sql_rows
from tripyard import schemas
from tripyard.operators import graph
from tripyard.operators.spatial import delay_zones
from tripyard.plans import service, spatial
from tripyard.plans.sql_terms import cell

EDGE_SCHEMA = {"tail": "bigint", "head": "bigint", "cost": "bigint"}


def dijkstra_costs(edges, source):
    """Return the shortest-path cost from the source to each reachable node, using Dijkstra."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    costs, queue = {}, [(0, source)]
    while queue:
        path_cost, node = heapq.heappop(queue)
        if node not in costs:
            costs[node] = path_cost
            for dst, cost in adjacency[node]:
                heapq.heappush(queue, (path_cost + cost, dst))
    return costs


def reference_components(nodes, edges):
    """Yield the node set of each connected component. Edges must be given in both directions."""
    unvisited = set(nodes)
    while unvisited:
        component = set(dijkstra_costs(edges, unvisited.pop()))
        unvisited -= component
        yield component


def make_edges_df(spark, edges):
    return make_df(spark, EDGE_SCHEMA, [dict(zip(EDGE_SCHEMA, edge)) for edge in edges])


def build_stop_network(data_dir):
    """Return each line's stops and unit-cost edges between all stops that share a line."""
    line_stops_sql = """SELECT line_id, list(DISTINCT stop_id) FROM passenger_counts
    WHERE line_id IS NOT NULL AND stop_id IS NOT NULL GROUP BY 1"""
    lines = [set(stops) for _, stops in sql_rows(data_dir, line_stops_sql)]
    return lines, [(src, dst, 1) for stops in lines for src in stops for dst in stops]


def max_weight_stop(weights):
    return min(weights, key=lambda stop: (-weights[stop], stop), default=None)


def test_network_components(spark, data_dir):
    lines, edges = build_stop_network(data_dir)
    expected = [
        (
            stop,
            min(component),
            len(component),
            sum(stops <= component for stops in lines),
        )
        for component in reference_components(set().union(*lines), edges)
        for stop in component
    ]
    assert_same_rows(service.stop_network_components(spark, data_dir), expected)


def test_fewest_rides(spark, data_dir):
    lines, edges = build_stop_network(data_dir)
    lines_per_stop = Counter(stop for stops in lines for stop in stops)
    hub = max_weight_stop(lines_per_stop)
    min_rides = dijkstra_costs(edges, hub)
    expected = [(stop, hub, min_rides.get(stop)) for stop in lines_per_stop]
    assert_same_rows(service.fewest_rides_from_hub(spark, data_dir), expected)


def test_fastest_times(spark, data_dir):
    departure_counts, edges = Counter(), []
    for src, dst, traversals, _, median, *_ in sql_rows(
        data_dir, service.SEGMENT_RUN_TIMES_SQL
    ):
        departure_counts.update({src: traversals, dst: 0})
        edges.append((src, dst, median))
    hub = max_weight_stop(departure_counts)
    travel_times = dijkstra_costs(edges, hub)
    expected = [(stop, hub, travel_times.get(stop)) for stop in departure_counts]
    assert_same_rows(service.fastest_times_from_hub(spark, data_dir), expected)


def test_delay_zones(spark, data_dir):
    hotspots_sql = f"""
    SELECT {cell("start_lat")}, {cell("start_lon")}, count(*) FROM stored_trips
    WHERE isfinite(delay_min) AND delay_min > 0 AND abs(start_lat) <= 90 AND abs(start_lon) <= 180
    GROUP BY 1, 2 QUALIFY count(*) >= avg(count(*)) OVER ()"""
    hotspots = {
        (lat, lon): trip_count
        for lat, lon, trip_count in sql_rows(data_dir, hotspots_sql)
    }
    neighbor_edges = [
        (src, dst, 0)
        for src in hotspots
        for dst in hotspots
        if abs(src[0] - dst[0]) < 0.015 and abs(src[1] - dst[1]) < 0.015
    ]
    expected = [
        (
            *grid_cell,
            hotspots[grid_cell],
            *min(zone),
            len(zone),
            sum(map(hotspots.get, zone)),
        )
        for zone in reference_components(hotspots, neighbor_edges)
        for grid_cell in zone
    ]
    assert_same_rows(spatial.delay_zones(spark, data_dir), expected)


def test_zones_connect_diagonally_but_not_across_antimeridian(spark):
    start_coords = [(0.0, 180.0), (0.01, -180.0), (0.0, -180.0), (0.01, 179.99)]
    rows = [
        {"start_lat": lat, "start_lon": lon, "delay_min": 1.0}
        for lat, lon in start_coords
    ]
    zones_df = delay_zones(make_df(spark, schemas.TRIPS, rows))
    assert set(collect_sorted_rows(zones_df, "zone_lat", "zone_lon", "zone_cells")) == {
        (0, -180, 2),
        (0, 180, 2),
    }


def test_long_chain_and_star_each_form_one_component(spark):
    nodes = random.Random(1).sample(range(-(10**6), 10**6), 3_000)
    chain, star = nodes[:1_500], nodes[1_500:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (7 * 10**6, 7 * 10**6),
    ]
    components = defaultdict(set)
    for node, component_id in collect_sorted_rows(
        graph.connected_components(make_edges_df(spark, edges))
    ):
        components[component_id].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        [sorted(chain), sorted(star)]
    )


def test_shortest_paths_minimize_cost_not_hop_count(spark):
    edges = [(src, dst, src % 2) for src, dst in pairwise(range(40))]
    edges += [(0, 39, 1_000), (39, 40, 5), (40, 41, 0), (41, 40, 0), (99, 0, 1)]
    source_df = make_df(spark, {"node": "bigint"}, [{"node": 0}])
    costs_df = graph.shortest_paths(make_edges_df(spark, edges), source_df)
    assert dict(collect_sorted_rows(costs_df)) == dijkstra_costs(edges, 0)
