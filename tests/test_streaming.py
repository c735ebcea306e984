"""Tests for streaming jobs across micro-batches and restarts, using synthetic data."""

from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.small_raw_folder import EDGE_CASE_PATHS, VEHICLE_RUN
from tests.support import make_df, collect_sorted_rows, write_parquet
from tripyard import files, schemas
from tripyard.jobs import weather_cache
from tripyard.sources.warehouse import MAX_FOLDERS, Snapshot, Table, Warehouse
from tripyard.streaming import delays, gps, passengers, runner, weather

START = datetime(2024, 1, 2, 17)
START_HOUR = (START - datetime(1970, 1, 1)) // timedelta(hours=1)
BUCKET = {"w_lat": 9.01, "w_lon": 38.75, "w_epoch_hour": START_HOUR}
GPS_ROW = {
    "trip_date": "1/2/2024",
    "beginning_time": "17:00:00",
    "end_time": "18:00:00",
    "mileage": "1",
    "initial_latitude": "9.01",
    "initial_longitude": "38.75",
}


class FileStreamSource:
    """A streaming source that reads one Parquet file per micro-batch from a directory."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.paths = (input_dir / f"{index}.parquet" for index in count())
        self.schema = schema
        self.stream = runner.read_parquet_stream(
            spark, str(input_dir), schema, files_per_batch=1
        )

    def land(self, *rows):
        path = next(self.paths)
        staging_path = path.with_name(f"_{path.name}")
        write_parquet(staging_path, self.schema, rows)
        staging_path.rename(path)


@pytest.fixture
def inbox(spark, tmp_path):
    counter = count()
    return lambda schema: FileStreamSource(
        spark, tmp_path / f"inbox{next(counter)}", schema
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feed(inbox, warehouse):
    """Return a helper that runs a job once per batch, restarting it between batches."""

    def run_batches(job, schema, *batches):
        source = inbox(schema)
        for rows in batches:
            source.land(*rows)
            job(source.stream, warehouse).awaitTermination()

    return run_batches


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


def make_stop_event(stop_id, passenger_count, minutes_later=5):
    return VEHICLE_RUN | {
        "stop_id": stop_id,
        "passengers": passenger_count,
        "received_at": minutes_after_start(minutes_later),
    }


def response(response_id, weather_main, minutes=0.0, **overrides):
    body = f'{{"weather":[{{"main":"{weather_main}"}}]}}'
    record = {
        "response_id": response_id,
        "fetched_at": minutes_after_start(minutes),
        "status": 200,
        "body": body,
    }
    return BUCKET | record | overrides


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_written_exactly_once_after_crash(
    inbox, warehouse, monkeypatch, published
):
    table = Table("numbers", {"number": "int"})
    source = inbox(table.schema)
    original_create_text = files.create_text

    def run_job():
        def append(txn, batch_df):
            txn.append(table.name, batch_df)

        runner.start(source.stream, warehouse, [table], append).awaitTermination()

    def crash_on_commit(*args):
        if published:
            original_create_text(*args)
        raise OSError("power cut")

    source.land({"number": 1})
    run_job()
    source.land({"number": 2})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "create_text", crash_on_commit)
        run_job()
    source.land({"number": 3})
    run_job()
    assert collect_sorted_rows(warehouse.read(table.name)) == [(1,), (2,), (3,)]


def test_restart_fails_when_checkpoint_is_missing(inbox, warehouse):
    with warehouse.change() as txn:
        txn.marks[passengers.LATEST_COUNTS] = 5
    with pytest.raises(FileNotFoundError, match="_streams"):
        passengers.keep_latest_counts(inbox(schemas.PASSENGER_COUNTS).stream, warehouse)


def test_stream_auto_compacts_appends(inbox, warehouse):
    table = Table("numbers", {"number": "int"}, partition_by="number")
    source = inbox(table.schema)
    source.land({"number": 1})

    def append_repeatedly(txn, batch_df):
        for _ in range(MAX_FOLDERS + 1):
            txn.append(table.name, batch_df)

    runner.start(
        source.stream, warehouse, [table], append_repeatedly
    ).awaitTermination()
    assert len(warehouse.snapshot().folders(table.name)) == 1
    assert warehouse.read(table.name).count() == MAX_FOLDERS + 1


def test_job_with_trigger_interval_keeps_running(inbox, warehouse):
    source = inbox(schemas.PASSENGER_COUNTS)
    query = passengers.ingest(source.stream, warehouse, every="100 milliseconds")
    try:
        for stop_id in (1, 2):
            source.land(make_stop_event(stop_id, 9.0))
            query.processAllAvailable()
            assert warehouse.read(passengers.INGESTED_TRIPS).count() == stop_id
    finally:
        query.stop()


def test_weather_fallback_applies_per_trip(spark, feed, warehouse):
    entry = BUCKET | {"weather_main": "Mist", "weather_description": "valley mist"}
    cache_df = make_df(spark, schemas.WEATHER, [entry])
    feed(
        lambda stream_df, target: gps.enrich_trips(stream_df, cache_df, target),
        schemas.GPS_DATED,
        [GPS_ROW, GPS_ROW | {"initial_latitude": "9.02"}],
        [{"trip_date": "n/a"}],
    )
    enriched_df = warehouse.read(gps.ENRICHED_TRIPS.name)
    assert collect_sorted_rows(
        enriched_df, "weather_main", "from_cache", "delay_reason"
    ) == [
        ("Clear", False, None),
        ("Mist", True, "Traffic"),
        ("Rain", False, "Weather"),
    ]


def test_ingest_deduplicates_ids_across_batches(feed, warehouse):
    second_batch = [
        make_stop_event(1, 4.0, minutes_later=99_999),
        make_stop_event(2, 5.0),
        make_stop_event(2, 6.0),
    ]
    feed(
        passengers.ingest,
        schemas.PASSENGER_COUNTS,
        [make_stop_event(1, 9.0)],
        second_batch,
    )
    assert collect_sorted_rows(
        warehouse.read(passengers.INGESTED_TRIPS), "passenger_count"
    ) == [(5,), (9,)]


def test_older_count_does_not_overwrite_newer_count(feed, warehouse):
    first_batch = [make_stop_event(1, None, 60), make_stop_event(2, None)]
    second_batch = [
        make_stop_event(1, 9.0),
        make_stop_event(1, 9.0),
        make_stop_event(2, 7.0),
    ]
    feed(
        passengers.keep_latest_counts,
        schemas.PASSENGER_COUNTS,
        first_batch,
        second_batch,
    )
    latest_df = warehouse.read(passengers.LATEST_COUNTS)
    assert collect_sorted_rows(latest_df, "passenger_count", "deliveries") == [
        (7, 2),
        (None, 3),
    ]


def test_summary_ignores_duplicates_and_quarantines_late_rows(feed, warehouse):
    first_batch = [
        make_stop_event(1, 9.0),
        make_stop_event(2, float("nan")),
        make_stop_event(3, 5.0, 24 * 60 + 1),
    ]
    second_batch = [*first_batch, make_stop_event(1, 4.0, 24 * 60)]
    feed(
        passengers.summarize_hourly, schemas.PASSENGER_COUNTS, first_batch, second_batch
    )
    summary_df = warehouse.read(passengers.LIVE_SUMMARY).drop("delay_sum")
    assert collect_sorted_rows(summary_df) == [(START, 3, 13, 1.0, 1)]
    assert collect_sorted_rows(
        warehouse.read(passengers.LATE_ROWS), "passenger_count"
    ) == [(5,)]


@pytest.mark.parametrize(
    "job",
    [passengers.ingest, passengers.keep_latest_counts, passengers.summarize_hourly],
)
def test_small_batch_avoids_full_table_scan_and_rewrite(
    inbox, warehouse, tmp_path, monkeypatch, job
):
    def generate_stop_events(stop_ids, days):
        for stop_id in stop_ids:
            day = (START + timedelta(days=stop_id % days)).date().isoformat()
            yield make_stop_event(stop_id, 9.0, stop_id % days * 24 * 60) | {
                "operating_day": day
            }

    def list_data_files():
        return set(tmp_path.glob("warehouse/data/**/*.parquet"))

    def count_rows(paths):
        return sum(pq.read_metadata(path).num_rows for path in paths)

    source = inbox(schemas.PASSENGER_COUNTS)
    source.land(*generate_stop_events(range(100_000), days=20))
    job(source.stream, warehouse).awaitTermination()

    existing_files = list_data_files()
    scanned_files = []
    original_read = Snapshot.read

    def read_and_track_files(*args):
        df = original_read(*args)
        scanned_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Snapshot, "read", read_and_track_files)
    source.land(*generate_stop_events(range(100), days=1))
    job(source.stream, warehouse).awaitTermination()
    assert 95 <= count_rows(list_data_files() - existing_files) <= 120
    assert count_rows(scanned_files) <= 5_020


def test_compaction_merges_count_updates_without_changing_results(
    spark, feed, warehouse
):
    batches = [make_stop_event(1, 9.0)], [
        make_stop_event(1, 4.0, 60),
        make_stop_event(2, 5.0),
    ]
    feed(passengers.keep_latest_counts, schemas.PASSENGER_COUNTS, *batches)
    rows_before = collect_sorted_rows(warehouse.read(passengers.LATEST_COUNTS))
    with warehouse.change() as txn:
        txn.compact(passengers.LATEST_COUNTS, max_folders=1)
    compacted_df = warehouse.read(passengers.LATEST_COUNTS)
    assert collect_sorted_rows(compacted_df) == rows_before
    assert spark.read.parquet(*compacted_df.inputFiles()).count() == 2


def test_cache_keeps_seed_entries_and_picks_lowest_valid_response_id(
    spark, feed, warehouse, tmp_path
):
    entry = BUCKET | {"weather_main": "Mist", "weather_description": "valley mist"}
    seed_path = write_parquet(tmp_path / "seed.parquet", schemas.WEATHER, [entry])
    weather_cache.open_cache(spark, warehouse.root, seed_path)
    feed(
        weather.fill_cache,
        schemas.WEATHER_RESPONSES,
        [response(1, "Rain"), response(9, "Rain", w_lat=1.0)],
        [response(2, "Haze", w_lat=1.0, status=500), response(3, "Snow", w_lat=1.0)],
    )
    cache_df = warehouse.read(weather_cache.CACHE.name)
    assert collect_sorted_rows(cache_df, "weather_main", "response_id") == [
        ("Mist", None),
        ("Snow", 3),
    ]


def test_trips_and_responses_match_in_either_arrival_order(inbox, warehouse):
    trip_source = inbox(schemas.GPS_DATED)
    response_source = inbox(schemas.WEATHER_RESPONSES)

    def run_and_collect_matches():
        weather.match_trips(
            trip_source.stream, response_source.stream, warehouse
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(weather.MATCHES), "start_ts", "response_id"
        )

    response_source.land(response(5, "Rain", minutes=-60))
    assert run_and_collect_matches() == []
    trip_source.land(GPS_ROW, GPS_ROW, GPS_ROW | {"beginning_time": "17:30:00"})
    assert run_and_collect_matches() == [(START, 5)]
    response_source.land(
        response(7, "Snow", -0.001), response(6, "Mist", 0.001), response(8, "Haze", 40)
    )
    assert run_and_collect_matches() == [(START, 6), (minutes_after_start(30), 8)]


def test_trip_counts_in_four_sliding_windows_even_when_late(feed, warehouse):
    batches = (
        [
            {
                "route_id": "7",
                "start_ts": minutes_after_start(minutes),
                "delay_min": delay,
            }
        ]
        for minutes, delay in ((15, 4.0), (14.9, 2.0))
    )
    feed(delays.track_windows, schemas.TRIPS, *batches)
    assert collect_sorted_rows(
        warehouse.read(delays.DELAY_WINDOWS), "window_start", "avg_delay_min"
    ) == [
        (minutes_after_start(minutes), delay)
        for minutes, delay in zip(range(-45, 30, 15), (2, 3, 3, 3, 4))
    ]


def test_late_arriving_trip_merges_episodes_across_partitions(feed, warehouse):
    monday = datetime(2024, 1, 8)

    def timestamp_at(minutes):
        return monday + timedelta(minutes=minutes)

    def make_delayed_trips(*minutes):
        return [
            {"route_id": "7", "start_ts": timestamp_at(minute), "delay_min": 1.0}
            for minute in minutes
        ]

    feed(
        delays.track_episodes,
        schemas.TRIPS,
        make_delayed_trips(-50, -20, 40, 70.1),
        make_delayed_trips(10),
    )
    episodes_df = warehouse.read(delays.EPISODES)
    assert collect_sorted_rows(
        episodes_df, "first_start_ts", "last_start_ts", "trips"
    ) == [
        (timestamp_at(-50), timestamp_at(40), 4),
        (timestamp_at(70.1), timestamp_at(70.1), 1),
    ]


def test_ingest_shuffles_once_without_caching(feed, warehouse, writes):
    feed(
        passengers.ingest,
        schemas.PASSENGER_COUNTS,
        [make_stop_event(1, 5.0)],
        [make_stop_event(1, 2.0), make_stop_event(2, 3.0)],
    )
    *_, plan = writes.values()
    assert (
        "InMemoryTableScan" not in plan and plan.count("Exchange hashpartitioning") == 1
    )
    assert collect_sorted_rows(
        warehouse.read(passengers.INGESTED_TRIPS), "passenger_count"
    ) == [(3,), (5,)]


def test_latest_counts_shuffle_once_without_upstream_cache_sort_or_sha2(
    feed, warehouse, writes
):
    feed(
        passengers.keep_latest_counts,
        schemas.PASSENGER_COUNTS,
        [make_stop_event(1, 5.0), make_stop_event(1, 7.0, 9)],
    )
    *_, plan = writes.values()
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert not any(
        operation in pre_shuffle_plan
        for operation in ("InMemoryTableScan", "Sort", "sha2")
    )
    latest_df = warehouse.read(passengers.LATEST_COUNTS)
    assert collect_sorted_rows(latest_df, "passenger_count", "deliveries") == [(7, 2)]


def test_summary_deduplicates_without_caching_or_sort_aggregate(
    feed, warehouse, writes
):
    feed(
        passengers.summarize_hourly,
        schemas.PASSENGER_COUNTS,
        [make_stop_event(1, 5.0), make_stop_event(1, 5.0)],
    )
    plans = "".join(writes.values())
    assert "InMemoryTableScan" not in plans and "SortAggregate" not in plans
    assert collect_sorted_rows(
        warehouse.read(passengers.LIVE_SUMMARY), "trip_count"
    ) == [(1,)]
