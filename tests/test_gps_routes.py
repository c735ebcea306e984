"""Tests that route inference recovers known routes from noisy GPS trips."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.support import make_df, collect_sorted_rows
from tripyard import schemas
from tripyard.operators.gps_routes import infer_routes, shuttle_routes
from tripyard.plans import dashboard, spatial
from tripyard.sources.tables import read_table

# STATION lies on the corner shared by four grid cells.
STATION = (9.005, 38.755)
AIRPORT = (9.1, 38.9)
MARKET = (8.9, 38.6)


def generate_trips_between(origin, destination, days):
    rng = random.Random(len(days))
    for day in days:
        coordinates = (
            degrees + rng.uniform(-0.003, 0.003) for degrees in (*origin, *destination)
        )
        attributes = {
            "operating_day": date(2024, 1, day),
            "distance_km": 20.0,
            "duration_min": 50.0,
        }
        yield dict(zip(schemas.COORDINATES, coordinates)) | attributes


def test_recurring_trips_produce_one_route_per_direction(spark):
    outbound = list(generate_trips_between(STATION, AIRPORT, range(1, 31)))
    outbound[0]["distance_km"] = 9_999.0
    inbound = list(generate_trips_between(AIRPORT, STATION, range(1, 11)))
    unmatched = [
        *generate_trips_between(STATION, MARKET, [1] * 20),
        *generate_trips_between(MARKET, AIRPORT, range(1, 4)),
        *generate_trips_between(STATION, STATION, range(1, 21)),
        *(trip | {"start_lat": 0.0, "start_lon": 0.0} for trip in inbound),
        {"start_lat": float("nan")},
    ]
    preassigned = [trip | {"route_id": "7"} for trip in inbound]
    inferred = infer_routes(
        make_df(spark, schemas.TRIPS, outbound + inbound + unmatched + preassigned)
    )

    first, second = inferred.routes.orderBy("trips", ascending=False).collect()
    assert (first.trips, first.service_days, first.length_km, second.trips) == (
        30,
        30,
        20.0,
        10,
    )
    assert (first.origin_lat, first.origin_lon) == pytest.approx(STATION, abs=0.002)
    assert (first.destination_lat, first.destination_lon) == pytest.approx(
        AIRPORT, abs=0.002
    )
    assert dict(collect_sorted_rows(inferred.trips.groupBy("route_id").count())) == {
        first.route_id: 30,
        second.route_id: 10,
        "7": 10,
        None: len(unmatched),
    }


def test_infrequent_trips_from_busy_origin_do_not_form_route(spark):
    frequent_trips = generate_trips_between(STATION, AIRPORT, [*range(1, 31)] * 20)
    infrequent_trips = generate_trips_between(STATION, MARKET, range(1, 6))
    routes_df = infer_routes(
        make_df(spark, schemas.TRIPS, [*frequent_trips, *infrequent_trips])
    ).routes
    assert collect_sorted_rows(routes_df, "trips") == [(600,)]


def test_terminal_with_many_destinations_keeps_all_routes(spark):
    destinations = [(10 + n // 15 / 10, 39 + n % 15 / 10) for n in range(150)]
    trips = [
        trip
        for dest in destinations
        for trip in generate_trips_between(STATION, dest, range(1, 13))
    ]
    trips += generate_trips_between(STATION, AIRPORT, [*range(1, 31)] * 30)
    routes_df = infer_routes(make_df(spark, schemas.TRIPS, trips)).routes
    assert collect_sorted_rows(routes_df, "trips") == [(12,)] * 150 + [(900,)]


def test_nearby_shuttle_routes_are_not_merged(spark):
    rng, origin = random.Random(0), (9.0005, 38.7005)

    def generate_trips(destination, count):
        for day in range(count):
            coordinates = (
                degrees + rng.gauss(0, 0.0003) for degrees in (*origin, *destination)
            )
            attributes = {
                "start_ts": datetime(2024, 1, 1) + timedelta(days=day),
                "distance_km": 7.0,
            }
            yield dict(zip(schemas.COORDINATES, coordinates)) | attributes

    rare_trips = list(generate_trips((9.2, 38.9), 5))
    rows = [
        *generate_trips((9.1005, 38.8005), 200),
        *generate_trips((9.1045, 38.8005), 12),
        *rare_trips,
        *rare_trips,
        {},
    ]
    routes_df = shuttle_routes(make_df(spark, schemas.SHUTTLE_TRIPS, rows))
    assert collect_sorted_rows(routes_df, "trips", "length_km") == [
        (12, 7.0),
        (200, 7.0),
    ]


def test_most_shuttle_trips_match_a_route_and_many_routes_share_an_origin(
    spark, sample_dir
):
    routes = spatial.infer_shuttle_routes(spark, sample_dir).collect()
    trip_count = read_table(spark, sample_dir, "shuttle_trips").count()
    assert 0.75 < sum(route.trips for route in routes) / trip_count < 0.86
    assert (
        max(Counter(route.route_id.split("-")[1] for route in routes).values()) >= 150
    )


def test_route_report_with_gps_is_union_of_existing_and_inferred_routes(
    spark, data_dir
):
    def collect_routes(query):
        return set(
            collect_sorted_rows(
                query(spark, data_dir), "route_id", "route_name", "trips"
            )
        )

    expected = collect_routes(dashboard.route_performance) | collect_routes(
        spatial.infer_gps_routes
    )
    assert collect_routes(spatial.route_performance_with_gps) == expected
