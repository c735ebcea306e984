"""Tests for feed normalization and cleaning, with hand-computed expected results."""

import hashlib
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tripyard import schemas
from tripyard.operators import feeds, marts, trips
from tripyard.plans.feeds import normalized_feeds, unify_trips

DATED_ROW = {
    "trip_date": "03/04/2021",
    "beginning_time": "07:00:00",
    "end_time": "08:00:00",
    "mileage": "10",
    "initial_latitude": " 9.01",
    "initial_longitude": "38.76",
    "final_longitude": "38.8",
}
COUNT_ROW = {
    "operating_day": "13.02.22 00:00:00",
    "line_id": 12,
    "stop_id": 3,
    "trip_departure": 61200,
    "trip_arrival": 63000,
    "departure": 61320,
    "passengers": 17.9,
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def dated(spark, **overrides):
    return feeds.normalize_dated(
        make_df(spark, schemas.GPS_DATED, [DATED_ROW | overrides])
    ).first()


def undated(spark, **row):
    return feeds.normalize_undated(make_df(spark, schemas.GPS_UNDATED, [row])).first()


def calls(spark, *overrides):
    rows = [COUNT_ROW | override for override in overrides]
    return feeds.normalize_passengers(make_df(spark, schemas.PASSENGER_COUNTS, rows))


def test_normalizes_dated_trip(spark):
    trip = dated(spark)
    assert trip.trip_id == sha256("03/04/2021|07:00:00|08:00:00| 9.01|38.76|38.8")
    assert (trip.start_ts, trip.hour, trip.day_of_week) == (
        datetime(2021, 3, 4, 7),
        7,
        4,
    )
    metrics = trip.distance_km, trip.duration_min, trip.avg_speed_kmh, trip.delay_min
    assert metrics == pytest.approx((16.0934, 60, 16.0934, 21.37584))


def test_trip_across_midnight_ends_next_day(spark):
    trip = dated(spark, beginning_time="23:50:00", end_time="0:10:00")
    assert (trip.end_ts, trip.duration_min) == (datetime(2021, 3, 5, 0, 10), 20)


def test_zero_duration_trip_has_null_speed_and_zero_delay(spark):
    trip = dated(spark, end_time="7:00:00")
    assert (trip.duration_min, trip.avg_speed_kmh, trip.delay_min) == (0, None, 0)


def test_time_without_date_does_not_default_to_current_date(spark):
    trip = dated(spark, trip_date="n/a", end_time="3/4/2021 8:00:00")
    assert (trip.start_ts, trip.end_ts, trip.delay_min) == (
        None,
        datetime(2021, 3, 4, 8),
        0,
    )


def test_normalizes_undated_trip(spark):
    trip = undated(
        spark, trip_month="4.0", day_of_week="6", total_time="0.5", mileage="5"
    )
    assert (trip.start_ts, trip.end_ts) == (
        datetime(2026, 4, 1),
        datetime(2026, 4, 1, 0, 30),
    )
    assert (trip.trip_id, trip.hour, trip.day_of_week) == (sha256("2026-04-01"), 0, 6)
    assert trip.delay_min == pytest.approx(10.68792)


def test_invalid_month_yields_null_date_but_preserves_duration(spark):
    trip = undated(spark, trip_month="13", total_time="0.5")
    assert (trip.operating_day, trip.hour, trip.duration_min) == (None, None, 30)


def test_normalizes_and_enriches_stop_event(spark):
    trip = trips.enrich_trips(calls(spark, {})).first()
    assert (trip.trip_id, trip.route_id) == (
        sha256("2022-02-13|12|61200|63000|3"),
        "12",
    )
    assert (trip.start_ts, trip.day_of_week) == (datetime(2022, 2, 13, 17), 7)
    assert (trip.duration_min, trip.delay_min, trip.passenger_count) == (30, 2, 17)
    assert (trip.weather_main, trip.delay_reason, trip.is_peak_hour) == (
        "Rain",
        "Weather",
        True,
    )


def test_departure_after_midnight_keeps_operating_day(spark):
    trip = calls(
        spark, {"operating_day": "2021-01-02", "trip_departure": 90000}
    ).first()
    assert (trip.operating_day, trip.start_ts) == (
        date(2021, 1, 2),
        datetime(2021, 1, 3, 1),
    )


def test_passenger_feed_accepts_alternative_column_types(spark):
    schema = {**dict.fromkeys(COUNT_ROW, "string"), "operating_day": "date"}
    row = {name: str(value) for name, value in COUNT_ROW.items()}
    counts_df = make_df(spark, schema, [row | {"operating_day": date(2022, 2, 13)}])
    assert feeds.normalize_passengers(counts_df).first() == calls(spark, {}).first()


def test_cleaning_keeps_lowest_non_null_passenger_count_among_valid_rows(spark):
    duplicates = [{"passengers": count} for count in (None, 9.0, 4.0)]
    other_events = [{"stop_id": 4}, {"trip_arrival": 1}]
    cleaned_df = trips.clean(calls(spark, *duplicates, *other_events))
    assert collect_sorted_rows(cleaned_df, "passenger_count") == [(4,), (17,)]


def test_cleaning_requires_at_least_one_feed():
    with pytest.raises(ValueError):
        trips.clean()


def test_trips_are_unaffected_by_input_order_duplicates_and_session_config(
    spark, awkward_dir
):
    expected = collect_sorted_rows(unify_trips(spark, awkward_dir))
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kabul",
    }
    with support.settings(spark, conf_overrides):
        normalized_dfs = list(normalized_feeds(spark, awkward_dir).values())
        repartitioned_dfs = [feed.repartition(3) for feed in reversed(normalized_dfs)]
        assert_same_rows(
            trips.enrich_trips(trips.clean(*repartitioned_dfs, *normalized_dfs)),
            expected,
        )


def test_trip_table_invariants(spark, awkward_dir):
    trips_df = unify_trips(spark, awkward_dir)
    rows = trips_df.collect()
    assert len({trip.trip_id for trip in rows}) == len(rows)
    assert all(trip.delay_min >= 0 for trip in rows)
    assert all((trip.delay_reason is None) == (trip.delay_min == 0) for trip in rows)
    assert sum(
        summary.trip_count for summary in marts.hourly_summary(trips_df).collect()
    ) == len(rows)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(counts=st.lists(st.integers(1, 6), max_size=24))
def test_peak_hour_threshold_is_75th_percentile_with_lower_interpolation(spark, counts):
    rows = [{"hour": hour} for hour, count in enumerate(counts) for _ in range(count)]
    peak_hours_df = trips.peak_hours(
        make_df(spark, {"hour": "int"}, [*rows, {"hour": None}])
    )
    threshold = sorted(counts)[3 * (len(counts) - 1) // 4] if counts else None
    expected = [
        (hour, count, threshold, count >= threshold)
        for hour, count in enumerate(counts)
    ]
    assert collect_sorted_rows(peak_hours_df) == expected
