"""Test reports, dashboard metrics and audits on synthetic trips against hand-computed values."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tripyard import schemas
from tripyard.operators import (
    dashboard,
    delays,
    quality,
    reports,
    sampling,
    spatial,
    weather,
)

NAN, INFINITY = float("nan"), float("inf")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

COLUMNS = (
    "trip_id",
    "source",
    "route_id",
    "operating_day",
    "hour",
    "passenger_count",
    "delay_min",
    "delay_reason",
    "weather_main",
    "is_peak_hour",
)
TRIPS = [
    ("a", "bus", "7", MONDAY, 8, 10, 6.0, "Weather", "Rain", True),
    ("b", "bus", "7", MONDAY, 8, None, 2.0, "Traffic", "Clear", True),
    ("c", "bus", "7", MONDAY, 7, 20, NAN, None, "Rain", False),
    ("c", "bus", "07", MONDAY, 7, 3, 0.0, None, "Clear", False),
    ("d", "bus", "9", TUESDAY, None, None, None, None, None, None),
    (None, "gps", None, None, 8, None, 4.0, "Traffic", "rain", False),
]
ROUTES = [("7", "Ring"), ("7", "Loop"), ("9", None), ("5", "Idle"), (None, "Lost")]

EXPECTED = {
    reports.trips_by_source: [("bus", 5), ("gps", 1)],
    reports.peak_vs_offpeak: [
        (True, 2, 10, 10.0, 4.0),
        (False, 3, 23, 11.5, 2.0),
        (None, 1, 0, None, None),
    ],
    reports.weather_delay_impact: [
        ("Rain", "Weather", 1, 6.0),
        ("Rain", None, 1, None),
        ("rain", "Traffic", 1, 4.0),
        ("Clear", "Traffic", 1, 2.0),
        ("Clear", None, 1, 0.0),
        (None, None, 1, None),
    ],
    dashboard.headline_figures: [(6, 33)],
    dashboard.daily_demand: [(MONDAY, 4, 33), (TUESDAY, 1, 0), (None, 1, 0)],
    dashboard.hourly_demand: [
        (7, False, 2, 23, 11.5),
        (8, True, 2, 10, 10.0),
        (8, False, 1, 0, None),
        (None, None, 1, 0, None),
    ],
    dashboard.daily_summary: [
        (MONDAY, 4, 33, 7, 8 / 3, "Clear"),
        (TUESDAY, 1, 0, None, None, None),
        (None, 1, 0, 8, 4.0, "rain"),
    ],
    delays.by_dimension: [
        ("route", "7", 3, 4.0),
        ("route", "07", 1, 0.0),
        ("route", "9", 1, None),
        ("route", None, 1, 4.0),
        ("hour", "7", 2, 0.0),
        ("hour", "8", 3, 4.0),
        ("hour", None, 1, None),
        ("weather", "Rain", 2, 6.0),
        ("weather", "rain", 1, 4.0),
        ("weather", "Clear", 2, 1.0),
        ("weather", None, 1, None),
    ],
    delays.route_causes: [
        ("7", 3, 4.0, 1, 1),
        ("07", 1, 0.0, 0, 0),
        ("9", 1, None, 0, 0),
    ],
    delays.on_time_by_weather: [
        ("Rain", 2, 0, 0.0),
        ("rain", 1, 0, 0.0),
        ("Clear", 2, 1, 0.5),
        (None, 1, 0, 0.0),
    ],
    delays.weather_lift: [
        ("bus", 8, 1, 1, 6.0, 2.0, 4.0),
        ("bus", 7, 0, 1, None, 0.0, None),
        ("gps", 8, 0, 1, None, 4.0, None),
    ],
}


def make_trips_df(spark, columns, rows, schema=schemas.TRIPS):
    return make_df(spark, schema, [dict(zip(columns, row)) for row in rows])


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


@pytest.fixture(scope="module")
def trips(spark):
    return make_trips_df(spark, COLUMNS, TRIPS)


@pytest.fixture(scope="module")
def routes(spark):
    return make_trips_df(spark, schemas.ROUTES, ROUTES, schemas.ROUTES)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(trips, report):
    assert_same_rows(report(trips), EXPECTED[report])


def test_overview_and_top_n_tie_breaking(trips, routes):
    assert collect_sorted_rows(reports.overview(trips, routes)) == [
        (6, 5, 4, MONDAY, TUESDAY)
    ]
    assert reports.top_routes(trips, 2).collect() == [("7", 3, 4.0), ("07", 1, 0.0)]
    earliest = [
        (row.trip_id, row.route_id)
        for row in reports.earliest_trips(trips, 5).collect()
    ]
    assert earliest == [("c", "07"), ("c", "7"), ("a", "7"), ("b", "7"), ("d", "9")]


def test_joins_do_not_drop_or_duplicate_trips(trips, routes):
    joined_df = dashboard.with_route(trips, routes)
    assert collect_sorted_rows(joined_df, "route_id", "route_known", "route_name") == [
        ("07", False, None),
        *[("7", True, "Loop")] * 3,
        ("9", True, None),
        (None, False, None),
    ]
    assert collect_sorted_rows(dashboard.route_performance(trips, routes)) == [
        ("07", None, 1, 3, 0.0),
        ("7", "Loop", 3, 30, 4.0),
        ("9", None, 1, 0, None),
    ]
    daily_trip_counts = collect_sorted_rows(
        dashboard.with_daily_metrics(trips), "day_trips"
    )
    assert daily_trip_counts == [(1,), (4,), (4,), (4,), (4,), (None,)]


def test_rollup_distinguishes_null_keys_from_totals(trips):
    rollup_df = dashboard.demand_rollup(trips).filter("NOT (by_weekday OR by_hour)")
    totals = collect_sorted_rows(
        rollup_df.filter("route_id IS NULL"), "by_route", "trips", "avg_delay_min"
    )
    assert totals == [(False, 6, 3.0), (True, 1, 4.0)]


def test_route_trend_uses_trip_weighted_seven_day_window(spark):
    rows = [
        ("7", day(0), 9.0),
        ("7", day(0), 3.0),
        ("7", day(6), 0.0),
        ("7", day(7), NAN),
    ]
    trend_df = delays.route_trend(
        make_trips_df(spark, ("route_id", "operating_day", "delay_min"), rows)
    )
    assert collect_sorted_rows(trend_df) == [
        ("7", day(0), 2, 6.0, 2, 6.0, None),
        ("7", day(6), 1, 0.0, 3, 4.0, None),
        ("7", day(7), 1, None, 2, 0.0, 6.0),
    ]


def test_worst_routes_require_five_trips_per_week(spark):
    rows = [
        (route, day(n), 2.0, "Weather" if n == 2 else None)
        for route in "ba"
        for n in range(5)
    ]
    rows += [("c", day(n), 50.0) for n in range(3, 8)] + [("c", day(3), INFINITY)]
    columns = ("route_id", "operating_day", "delay_min", "delay_reason")
    assert collect_sorted_rows(
        delays.worst_routes_per_week(make_trips_df(spark, columns, rows))
    ) == [
        (MONDAY, 1, "a", 5, 2.0, 0.2),
        (MONDAY, 2, "b", 5, 2.0, 0.2),
    ]


def test_duplicate_key_orphan_route_and_row_count_checks(trips, routes):
    assert collect_sorted_rows(quality.duplicate_keys(trips, "trip_id", "trips")) == [
        ("trips", "c", 2)
    ]
    assert collect_sorted_rows(quality.find_orphan_routes(trips, routes)) == [
        ("07", "unknown", 1, 0),
        ("5", "unused", 0, 1),
    ]
    row_counts_df = quality.check_row_counts(
        {"trips": trips, "routes": routes}, {"trips": 6, "routes": 6}
    )
    assert collect_sorted_rows(row_counts_df) == [
        ("routes", 5, 6, False),
        ("trips", 6, 6, True),
    ]


def test_flags_daily_volume_beyond_five_deviations_from_weekday_median(spark):
    monday_counts = [10, 10, 10, 15, 16]
    rows = [
        (day(7 * week),)
        for week, count in enumerate(monday_counts)
        for _ in range(count)
    ]
    volumes_df = quality.detect_volume_anomalies(
        make_trips_df(spark, ["operating_day"], [*rows, (TUESDAY,)])
    )
    assert collect_sorted_rows(
        volumes_df, "trip_count", "typical_count", "is_anomaly"
    ) == [
        (1, 1.0, False),
        *[(10, 10.0, False)] * 3,
        (15, 10.0, False),
        (16, 10.0, True),
    ]


def test_reconciles_feed_and_finds_id_conflicts(spark):
    rows = [
        ("a", 5.0, 1),
        ("a", 5.0, 1),
        ("a", 5.0, 4),
        ("b", 0.0, 1),
        ("b", -1.0, 9),
        ("c", None),
    ]
    columns = ("trip_id", "duration_min", "passenger_count")
    feed_df = make_trips_df(spark, columns, rows, schemas.FEED_TRIPS)
    assert collect_sorted_rows(quality.reconcile({"feed": feed_df})) == [
        ("feed", 6, 1, 2, 3, 6, 6, 1)
    ]
    assert collect_sorted_rows(quality.find_id_conflicts(feed_df)) == [
        ("a", 3, 2, 1, 4, None, None, None, None)
    ]


def test_implausible_trips_report_first_failed_check(spark):
    rows = [
        ("null", None, 1.0, 2.0, 1.0, 1.0, 999.0),
        ("zero", 0.0, 0.0, 91.0, 1.0, 1.0, 999.0),
        ("off", 91.0, 1.0, 2.0, 1.0, 1.0, 999.0),
        ("short", 1.0, 1.0, 2.0, 1.0, 1.0, 999.0),
        ("fast", 1.0, 1.0, 2.0, 1.0, 120.0, 999.0),
        ("fine", 1.0, 1.0, 2.0, 1.0, 120.0, 60.0),
    ]
    columns = ("trip_id", *schemas.COORDINATES, "distance_km", "avg_speed_kmh")
    flagged_df = quality.find_implausible_trips(make_trips_df(spark, columns, rows))
    assert collect_sorted_rows(
        flagged_df.selectExpr("trip_id", "problem", "round(straight_km, 1)")
    ) == [
        ("fast", "too_fast", 111.2),
        ("null", "no_fix", None),
        ("off", "out_of_range", None),
        ("short", "short_mileage", 111.2),
        ("zero", "no_fix", None),
    ]


def test_flows_and_congestion_by_cell(spark):
    rows = [
        (9.004, 38.0, 9.1, 38.1, 8, 10.0, 60.0, NAN),
        (8.996, 38.0, 9.1, 38.1, 8, 15.0, 60.0, 2.0),
        (9.006, 38.0, 9.1, 38.1, 8, 0.0, 30.0, None),
        (NAN, 38.0, 9.1, 38.1, 8, 5.0, 30.0, 1.0),
    ]
    columns = (*schemas.COORDINATES, "hour", "distance_km", "duration_min", "delay_min")
    trips_df = make_trips_df(spark, columns, rows)
    assert collect_sorted_rows(spatial.flow_matrix(trips_df)) == [
        (9.0, 38.0, 9.1, 38.1, 2, 60.0, 12.5, 2.0),
        (9.01, 38.0, 9.1, 38.1, 1, 30.0, 0.0, None),
    ]
    assert collect_sorted_rows(spatial.congestion(trips_df)) == [
        (9.0, 38.0, 8, 2, 12.5, 2.0)
    ]


def test_stratified_sample_rounds_sizes_up_and_selects_lowest_ids(spark):
    rows = [(f"{n:04x}", "bus", "7") for n in range(101)] * 2 + [
        ("z", "bus", None),
        (None, "gps"),
    ]
    sample_df = sampling.stratified_sample(make_trips_df(spark, COLUMNS, rows))
    assert collect_sorted_rows(sample_df) == [
        ("bus", "7", "0000", 101, 50.5),
        ("bus", "7", "0001", 101, 50.5),
        ("bus", None, "z", 1, 1.0),
    ]


def test_latest_weather_looks_back_at_most_three_hours(spark):
    rows = [
        (str(hour), 9.0, 38.0, datetime(1970, 1, 1, hour, 59))
        for hour in (0, 1, 2, 5, 6)
    ]
    trips_df = make_trips_df(
        spark, ("trip_id", "start_lat", "start_lon", "start_ts"), rows
    )
    entries = [(9.0, 38.0, 1, "Rain"), (9.0, 38.0, 2, "Snow"), (9.01, 38.0, 6, "Mist")]
    weather_df = make_trips_df(spark, schemas.WEATHER, entries, schemas.WEATHER)
    enriched_df = weather.with_latest_weather(trips_df, weather_df)
    assert collect_sorted_rows(enriched_df, "trip_id", "weather_main", "age_hours") == [
        ("0", None, None),
        ("1", "Rain", 0),
        ("2", "Snow", 0),
        ("5", "Snow", 3),
        ("6", None, None),
    ]
