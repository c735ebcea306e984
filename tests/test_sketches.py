"""Test that sketch estimates stay within their error bounds of the exact results."""

import math

from tests.support import make_df, collect_sorted_rows, sql_rows
from tripyard import schemas
from tripyard.operators import sketches
from tripyard.plans import estimates
from tripyard.plans.feeds import NORMALIZE_PASSENGER_TRIPS_SQL


def test_approx_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT source, route_id, list(delay_min ORDER BY delay_min) FROM stored_trips
        WHERE isfinite(delay_min) GROUP BY ALL""",
    )
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_delay_quantiles(spark, data_dir)
        )
    }
    assert len(approx) == len(exact)
    for source, route_id, delays in exact:
        trip_count, *quantiles = approx[source, route_id]
        assert trip_count == len(delays)
        assert quantiles == sorted(quantiles)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((prob - 0.005) * trip_count)
            max_rank = math.ceil((prob + 0.005) * trip_count)
            assert value in delays[max(min_rank, 1) - 1 : max_rank]


def test_approx_distinct_trips_are_within_five_percent(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""
        WITH dated AS (FROM ({NORMALIZE_PASSENGER_TRIPS_SQL}) WHERE operating_day IS NOT NULL)
        SELECT 'day', operating_day, count(*), count(DISTINCT trip_id) FROM dated GROUP BY 2
        UNION ALL SELECT 'month', date_trunc('month', operating_day)::DATE, count(*),
            count(DISTINCT trip_id) FROM dated GROUP BY 2
        UNION ALL SELECT 'all', NULL, count(*), count(DISTINCT trip_id) FROM dated""",
    )
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_distinct_trips(spark, data_dir))
    }
    assert len(approx) == len(exact)
    for grain, period_start, expected_row_count, exact_distinct in exact:
        row_count, approx_distinct = approx[grain, period_start]
        assert row_count == expected_row_count
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_busiest_flows_finds_flow_at_support_threshold_among_rare_flows(spark):
    coords = [1.0] * 10 + [2.0] * 9 + [10 + n / 100 for n in range(1981)]
    rows = [dict.fromkeys(schemas.COORDINATES, coord) for coord in coords]
    trips_df = make_df(spark, schemas.TRIPS, rows).repartition(3)
    assert collect_sorted_rows(sketches.busiest_flows(trips_df)) == [
        (1.0, 1.0, 1.0, 1.0, 10, 2000)
    ]
