"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.small_raw_folder import make_raw_folder
from tests.support import executed_plan, settings
from tripyard.jobs.etl import read_clean_trips
from tripyard.plans import catalog

QUERIES = catalog()


def get_scanned_columns(plan):
    schemas = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    return [set(re.findall(r"(\w+)#", schema)) for schema in schemas]


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name: executed_plan(QUERIES[name].run(spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "unify_trips",
        "enrich_weather",
        "decode_weather_responses",
        "weather_latest_known",
        "warehouse_overview",
        "stratified_trip_sample",
        "approx_busiest_flows",
        "forecast_hourly_demand",
        "stop_headways",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, name):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan_of(name)
    )


def test_unify_trips_scans_each_feed_once_and_shuffles_trips_once(plan_of):
    plan = plan_of("unify_trips")
    assert len(get_scanned_columns(plan)) == 3
    assert len(re.findall(r"- Exchange hashpartitioning\(trip_id", plan)) == 1
    assert "ReusedExchange" in plan and "BroadcastHashJoin" in plan


def test_etl_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    """The JVM does not JIT-compile methods over 8,000 bytes, so they run many times slower."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        read_clean_trips(spark, make_raw_folder(tmp_path)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_clean_trips_parses_each_time_value_once(plan_of):
    assert (
        plan_of("clean_trips").count("try_cast(CASE WHEN RLIKE(trim(beginning_time")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_routes", {"route_id", "delay_min"}),
        ("route_dimension", {"line_id", "trip_departure", "trip_arrival"}),
        ("delay_by_dimension", {"route_id", "hour", "weather_main", "delay_min"}),
        (
            "approx_distinct_trips",
            {"operating_day", "line_id", "stop_id", "trip_departure", "trip_arrival"},
        ),
    ],
)
def test_query_scans_once_with_column_pruning(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == [columns]


def test_stratified_sample_applies_cutoff_filter_before_shuffle(plan_of):
    plan = plan_of("stratified_trip_sample")
    trip_scans = [
        columns for columns in get_scanned_columns(plan) if "trip_id" in columns
    ]
    assert trip_scans == [{"source", "route_id", "trip_id"}]
    assert "<= cut_slice" in plan.split("Exchange hashpartitioning")[-1]


def test_top_n_queries_push_down_filters_and_avoid_full_sort(plan_of):
    assert "PushedFilters: [IsNotNull(route_id)]" in plan_of("top_routes")
    plan = plan_of("earliest_trips")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
