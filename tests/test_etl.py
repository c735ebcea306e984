"""Tests for the main ETL job and the daily pipeline that orchestrates it."""

import json
import threading
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest

from tests.small_raw_folder import GPS_LINES, make_raw_folder
from tests.support import executed_plan, collect_sorted_rows, write_files
from tripyard import time_limit
from tripyard.jobs import daily, etl, exports, loads
from tripyard.jobs.weather_cache import WeatherLookups
from tripyard.sources.tables import read_core_tables
from tripyard.sources.warehouse import Warehouse
from tripyard.sources.weather_service import WeatherService

RELAXED_MIN_ROWS = dict.fromkeys(daily.MIN_ROWS, 1)


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return make_raw_folder(tmp_path_factory.mktemp("raw"))


@pytest.fixture
def run_daily(spark, raw, tmp_path):
    def run(**options):
        folders = str(tmp_path / "warehouse"), str(tmp_path / "export")
        return daily.run_daily(
            spark, raw, *folders, run_id="test", retry_delay_sec=0, **options
        )

    return run


def sizes(spark, folder):
    return [table.count() for table in read_core_tables(spark, str(folder))]


def make_snow_service():
    # The URL, API key and response are dummy test values.
    snow_response = '{"weather":[{"main":"Snow"}]}'
    return WeatherService(
        "https://weather.invalid", "made-up", get=lambda *_: (200, snow_response)
    )


def read_gps_weather(warehouse):
    return collect_sorted_rows(
        warehouse.read("trips").filter("route_id IS NULL"), "hour", "weather_main"
    )


def test_full_refresh_publishes_three_tables_and_is_idempotent(spark, raw, tmp_path):
    first_run_rows = collect_sorted_rows(
        etl.full_refresh(spark, raw, str(tmp_path)).read("trips")
    )
    warehouse = etl.full_refresh(spark, raw, str(tmp_path))
    assert collect_sorted_rows(warehouse.read("trips")) == first_run_rows
    assert collect_sorted_rows(warehouse.read("routes")) == [("7", "Route 7")]
    assert sizes(spark, tmp_path) == [5, 1, 3]


def test_failed_refresh_preserves_existing_tables(spark, raw, tmp_path):
    warehouse = etl.full_refresh(spark, raw, str(tmp_path / "warehouse"))
    stop_events_df = warehouse.read("trips").filter("route_id = '7'")
    with pytest.raises(FileNotFoundError):
        etl.full_refresh(
            spark, write_files(tmp_path / "raw", {"a.csv": "Date"}), warehouse.root
        )
    with pytest.raises(OSError):
        etl.publish(warehouse, stop_events_df, on_written=Mock(side_effect=OSError))
    assert sizes(spark, warehouse.root) == [5, 1, 3]
    etl.publish(warehouse, stop_events_df)
    assert sizes(spark, warehouse.root) == [3, 1, 1]


def test_weather_lookups_over_budget_are_deferred_to_later_run(spark, raw, tmp_path):
    def refresh():
        lookups = WeatherLookups(
            str(tmp_path / "cache"), service=make_snow_service(), budget=1
        )
        return etl.full_refresh(spark, raw, str(tmp_path / "warehouse"), lookups)

    assert read_gps_weather(refresh()) == [(12, None), (17, "Snow")]
    warehouse = refresh()
    assert read_gps_weather(warehouse) == [(12, "Snow"), (17, "Snow")]
    stop_events_df = warehouse.read("trips").filter("route_id = '7'")
    assert set(collect_sorted_rows(stop_events_df, "weather_main", "delay_reason")) == {
        (None, "Traffic")
    }


def test_all_trips_use_fallback_weather_when_none_have_coordinates(spark, tmp_path):
    raw = make_raw_folder(tmp_path / "raw", ["1/2/2024,17:00:00,18:00:00,10,no fix,,,"])
    lookups = WeatherLookups(str(tmp_path / "cache"))
    trips_df = etl.full_refresh(spark, raw, str(tmp_path / "warehouse"), lookups).read(
        "trips"
    )
    assert collect_sorted_rows(trips_df, "weather_main") == [("Rain",)] * 4


def test_load_below_min_rows_fails_run_and_skips_export(run_daily, tmp_path):
    run = run_daily()
    assert not run.succeeded
    assert collect_sorted_rows(run.report) == [
        ("analytics_summary", 3, 1, True, 0),
        ("routes", 1, 1, True, 0),
        ("trips", 5, 1_000, False, 0),
    ]
    assert not (tmp_path / "export").exists()
    outcome = Path(tmp_path, "warehouse/_runs/test/outcome.json").read_text()
    assert json.loads(outcome) == {"succeeded": False, "too_small": ["trips"]}


def test_run_retries_twice_and_resumes_without_reloading(run_daily, monkeypatch):
    publish_mock = Mock(wraps=etl.publish)
    export_mock = Mock(
        wraps=exports.export_and_count, side_effect=[OSError] * 5 + [DEFAULT]
    )
    monkeypatch.setattr(etl, "publish", publish_mock)
    monkeypatch.setattr(exports, "export_and_count", export_mock)

    with pytest.raises(OSError):
        run_daily(min_rows=RELAXED_MIN_ROWS)
    assert export_mock.call_count == 3

    resumed = run_daily(min_rows=RELAXED_MIN_ROWS)
    assert resumed.succeeded
    assert collect_sorted_rows(resumed.report, "row_count", "exported_rows") == [
        (1, 1),
        (3, 3),
        (5, 5),
    ]
    assert collect_sorted_rows(
        run_daily(min_rows=RELAXED_MIN_ROWS).report
    ) == collect_sorted_rows(resumed.report)
    assert (publish_mock.call_count, export_mock.call_count) == (1, 6)


def test_load_fetches_weather_for_every_bucket_by_default(spark, tmp_path):
    lines = [
        f"1/2/2024,12:00:00,13:00:00,10,{9 + n / 100},38.75,9.1,38.8"
        for n in range(450)
    ]
    raw = make_raw_folder(tmp_path / "raw", lines)
    lookups = WeatherLookups(str(tmp_path / "cache"), service=make_snow_service())
    warehouse = etl.full_refresh(spark, raw, str(tmp_path / "warehouse"), lookups)
    assert read_gps_weather(warehouse) == [(12, "Snow")] * 450


def test_upsert_preserves_fetched_weather(spark, raw, tmp_path):
    lookups = WeatherLookups(str(tmp_path / "cache"), service=make_snow_service())
    warehouse = etl.full_refresh(spark, raw, str(tmp_path / "warehouse"), lookups)
    updates_dir = make_raw_folder(
        tmp_path / "more", [*GPS_LINES, "1/2/2024,8:00:00,9:00:00,1,9,38,9,38"]
    )
    etl.merge_raw_folder(spark, updates_dir, warehouse.root)
    assert read_gps_weather(warehouse) == [(8, "Clouds"), (12, "Snow"), (17, "Snow")]
    assert collect_sorted_rows(
        warehouse.read("trips").filter("hour = 12"), "delay_reason"
    ) == [("Weather",)]


def test_default_load_supports_partition_pruning_and_single_day_rewrite(
    spark, tmp_path
):
    lines = [f"1/{day}/2024,12:00:00,13:00:00,10,9,38,9,38" for day in (1, 3, 4, 99)]
    warehouse = etl.full_refresh(
        spark, make_raw_folder(tmp_path / "raw", lines), f"{tmp_path}/w"
    )
    warehouse.register_views()
    single_day_df = spark.sql(
        "SELECT * FROM trips WHERE operating_day = DATE '2024-01-03'"
    )
    assert "PartitionFilters: [isnotnull(operating_day" in executed_plan(single_day_df)

    folders_before = set(warehouse.snapshot().folders("trips"))
    rows_before = collect_sorted_rows(warehouse.read("trips"))
    loads.upsert_trips(warehouse, single_day_df)
    [rewritten_folder] = folders_before - set(warehouse.snapshot().folders("trips"))
    assert len(folders_before) == 5 and rewritten_folder.endswith(
        "operating_day=2024-01-03"
    )

    etl.create_tables(warehouse, period="month")
    assert warehouse.snapshot().partitions("trips") == {"2024-01-01", "none"}
    assert collect_sorted_rows(warehouse.read("trips")) == rows_before


def test_rerun_after_failed_verification_reloads_data(run_daily, tmp_path):
    assert not run_daily().succeeded
    assert run_daily(min_rows=RELAXED_MIN_ROWS).succeeded
    assert len(list(tmp_path.glob("warehouse/_runs/*/load.json"))) == 2


class HangingTripsStub(daily.Observer):
    """Observer that simulates a hang by adding a sleep to the trips query on the given attempts."""

    def __init__(self, *attempts):
        self.attempts, self.outcomes = attempts, []

    def trips(self, attempt, df):
        sleep_predicate = "java_method('java.lang.Thread', 'sleep', 600000L) = 'null'"
        return df.filter(sleep_predicate) if attempt in self.attempts else df

    def ended(self, attempt, outcome):
        self.outcomes.append(outcome)


def test_repeated_stage_timeouts_abort_run_and_clean_up(spark, run_daily, tmp_path):
    observer = HangingTripsStub(
        *(("export", attempt_number) for attempt_number in (1, 2, 3))
    )
    options = {"min_rows": RELAXED_MIN_ROWS, "trips_limit": None}
    with pytest.raises(time_limit.TimeLimitExceeded):
        run_daily(time_limits_sec={"export": 1}, observer=observer, **options)
    assert observer.outcomes == ["done", "done", "timed_out", "timed_out", "timed_out"]
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()
    assert not list(tmp_path.glob("export/*"))

    observer = HangingTripsStub()
    assert run_daily(observer=observer, **options).succeeded
    assert observer.outcomes == ["done"]


def test_work_blocked_outside_spark_cannot_commit_after_timeout(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    released = threading.Event()
    finished = threading.Event()

    def wait_then_create_tables():
        try:
            released.wait()
            etl.create_tables(warehouse)
        finally:
            finished.set()

    monkeypatch.setattr(time_limit, "GRACE_SEC", 0.1)
    with pytest.raises(time_limit.TimeLimitExceeded):
        time_limit.run_with_timeout(spark, 0.1, "stuck", wait_then_create_tables)
    released.set()
    assert finished.wait(60) and warehouse.version() == 0
