"""Test run and stop metrics on synthetic stop events against hand-computed values."""

from datetime import date

from tests.support import make_df, collect_sorted_rows
from tripyard import schemas
from tripyard.operators import service

NAN = float("nan")


def run(
    line_id: int, start: int, departures: list, day: int = 1, **stop_columns: list
) -> list[dict]:
    """Build the stop events of one run scheduled for 1,000 seconds, numbering stops from 1."""
    columns = {"departure": departures, **stop_columns}
    schedule = {
        "line_id": line_id,
        "trip_departure": start,
        "trip_arrival": start + 1_000,
    }
    schedule["operating_day"] = f"2024-01-{day:02}"
    return [
        {"stop_id": stop_id, **schedule, **dict(zip(columns, values))}
        for stop_id, values in enumerate(zip(*columns.values()), 1)
    ]


def feed(spark, *runs):
    return make_df(
        spark, schemas.PASSENGER_COUNTS, [event for events in runs for event in events]
    )


def test_punctuality_flags_consistently_late_lines_and_leaves_single_observations_unrated(
    spark,
):
    def make_daily_runs(line_id, *delays):
        return [
            run(line_id, 0, [delay, delay + 900], day)
            for day, delay in enumerate(delays, 1)
        ]

    runs = [
        *make_daily_runs(1, 7_200, 7_200, 7_200),
        *make_daily_runs(2, 0, 0, 0),
        *make_daily_runs(3, -61, -60, 300, 301),
    ]
    assert collect_sorted_rows(
        service.punctuality(feed(spark, *runs, *make_daily_runs(4, 0)))
    ) == [
        (1, 6, 0, 6, 0, 0.0),
        (2, 6, 0, 0, 0, 1.0),
        (3, 8, 2, 2, 0, 0.5),
        (4, 2, 0, 0, 2, None),
    ]


def test_run_summary_and_load_factors_use_minimum_of_duplicate_counts(spark):
    load_columns = {"passengers": [30, 50, NAN], "vehicle_seats": [40] * 3}
    events = run(1, 90_000, [90_120, 90_060, None], **load_columns)
    conflicting_events = [events[0] | {"passengers": 10}]
    counts_df = feed(spark, events, events, conflicting_events)
    assert collect_sorted_rows(service.run_summary(counts_df)) == [
        (date(2024, 1, 1), 1, 90_000, 91_000, 3, 2, 1, 1.0, 50.0, 30.0)
    ]
    assert collect_sorted_rows(service.load_factors(counts_df)) == [(1, 1, 2, 0.75, 1)]


def test_headways_do_not_span_days_and_two_minute_gap_is_not_bunching(spark):
    runs = [
        run(1, start, [departure])
        for start, departure in enumerate([0, 0, 119, 239, 1_000])
    ]
    counts_df = feed(spark, *runs, run(1, 0, [5], day=2))
    assert collect_sorted_rows(service.headways(counts_df)) == [
        (1, 1, 4, 250.0, 119, 2)
    ]


def test_segment_and_dwell_times(spark):
    counts_df = feed(
        spark,
        run(1, 0, [10, 110], arrival=[0, 120]),
        run(2, 0, [30, 330], arrival=[0, 330]),
        run(3, 0, [0, None, 50]),
    )
    assert collect_sorted_rows(service.segment_times(counts_df)) == [
        (1, 2, 2, 100, 100, 200.0, 300),
        (1, 3, 1, 50, 50, 50.0, 50),
    ]
    assert collect_sorted_rows(service.dwell_times(counts_df)) == [
        (1, 2, 20.0, 10, 30),
        (2, 1, 0.0, 0, 0),
    ]


def test_peak_vehicles_treats_run_end_as_exclusive(spark):
    counts_df = feed(
        spark, *(run(1, start, [0, 1]) for start in (0, 999, 1_000, 5_000))
    )
    assert collect_sorted_rows(service.peak_vehicles(counts_df)) == [
        (date(2024, 1, 1), 1, 4, 2, 999)
    ]


def test_ridership_derives_boardings_and_alightings_from_load_changes(spark):
    outbound_run = run(1, 0, [10, 20, 30, 40], passengers=[5, -1, 12.5, 4])
    inbound_run = run(1, 100, [300, None, 200], passengers=[2, 99, 8])
    assert collect_sorted_rows(
        service.ridership(feed(spark, outbound_run, outbound_run, inbound_run))
    ) == [
        (1, 1, 2, 5.0, 8.0, 3.5),
        (1, 3, 2, 15.5, 0.0, 10.25),
        (1, 4, 1, 0.0, 12.5, 4.0),
    ]


def test_transfer_uses_first_departure_within_one_hour_including_across_midnight(spark):
    arrivals = [
        run(1, n, [None], arrival=[time_s])
        for n, time_s in enumerate([0, 3_599, 7_200, 86_300])
    ]
    departures = [
        run(2, n, [time_s])
        for n, time_s in enumerate([3_600, 3_600, 3_700, 7_199, 10_801])
    ]
    counts_df = feed(
        spark, *arrivals, *departures, run(2, 0, [99], day=2), run(3, 0, [7_200])
    )
    assert collect_sorted_rows(service.transfer_waits(counts_df)) == [
        (1, 1, 2, 4, 3, (3_600 + 1 + 199) / 3),
        (1, 1, 3, 4, 1, 0.0),
    ]
