"""Appends, upserts, backfills and deliveries can be rerun and leave other partitions unchanged."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.small_raw_folder import VEHICLE_RUN
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    write_data_folder,
    write_parquet,
)
from tripyard import schemas
from tripyard.jobs import etl, loads, marts
from tripyard.sources.tables import TRIPS
from tripyard.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
TRIP_START = {
    "start_lat": 9.005,
    "start_lon": 38.75,
    "start_ts": datetime(1970, 1, 1, 5, 59),
}


def make_trip(trip_id, day, **values):
    return {"trip_id": trip_id, "operating_day": day, "delay_min": 2.0, **values}


def get_partition_folders(warehouse, table_name, day):
    return warehouse.snapshot().folders(table_name, [day.isoformat()])


@pytest.fixture(params=["month", None])
def warehouse(request, spark, tmp_path):
    seed_rows = [
        make_trip("a", JANUARY),
        make_trip(None, JANUARY),
        make_trip("b", FEBRUARY),
        make_trip("b", FEBRUARY),
    ]
    seed_rows += [
        make_trip("c", FEBRUARY, **TRIP_START),
        make_trip("d", FEBRUARY, weather_main="Mist", **TRIP_START),
    ]
    seeded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    etl.create_tables(seeded_warehouse, request.param)
    etl.publish(seeded_warehouse, make_df(spark, schemas.TRIPS, seed_rows))
    return seeded_warehouse


def test_upsert_replaces_matching_ids_when_operating_day_changes(spark, warehouse):
    january_folders = get_partition_folders(warehouse, TRIPS.name, JANUARY)
    batch_df = make_df(
        spark, schemas.TRIPS, [make_trip("b", MARCH), make_trip("e", FEBRUARY)]
    )
    merged_df = loads.upsert_trips(warehouse, batch_df)
    assert collect_sorted_rows(
        merged_df.filter("merge_action <> 'kept'"), "trip_id", "merge_action"
    ) == [
        ("b", "updated"),
        ("e", "inserted"),
    ]
    assert collect_sorted_rows(merged_df, "trip_id") == [
        (trip_id,) for trip_id in [*"abcde", None]
    ]
    loads.upsert_trips(warehouse, batch_df)
    assert_same_rows(
        warehouse.read(TRIPS.name), collect_sorted_rows(merged_df.drop("merge_action"))
    )
    assert get_partition_folders(warehouse, TRIPS.name, JANUARY) == january_folders


def test_upsert_writes_batch_once_without_staging(spark, warehouse, writes):
    rows = [
        make_trip("c", None),
        make_trip("ab" * 32, None),
        make_trip("AB" * 32, FEBRUARY),
    ]
    merged_df = loads.upsert_trips(warehouse, make_df(spark, schemas.TRIPS, rows[:2]))
    written_dfs = [
        spark.read.parquet(path) for path in writes if "/data/trips/" in path
    ]
    assert sorted(df.count() for df in written_dfs) == [2, 3]
    assert collect_sorted_rows(
        merged_df.filter("merge_action = 'updated'"), "trip_id"
    ) == [("c",)]
    merged_df = loads.upsert_trips(warehouse, make_df(spark, schemas.TRIPS, rows[1:]))
    assert collect_sorted_rows(
        merged_df.filter("merge_action <> 'kept'"), "trip_id", "merge_action"
    ) == [
        ("AB" * 32, "inserted"),
        ("ab" * 32, "updated"),
    ]


def test_upsert_encodes_and_aggregates_ids_once(spark, warehouse, writes):
    loads.upsert_trips(
        warehouse, make_df(spark, schemas.TRIPS, [make_trip("b", MARCH)])
    )
    _, match_plan, rewrite_plan = writes.values()
    sort_nodes = [line for line in match_plan.splitlines() if "Sort" in line]
    assert sort_nodes and not any("RLIKE" in line for line in sort_nodes)
    assert "Aggregate" not in rewrite_plan


def test_upsert_matches_malformed_and_duplicate_ids_exactly(spark, tmp_path):
    hashed_id = "ab" * 32
    unchanged = [
        (None, JANUARY),
        (None, JANUARY),
        (hashed_id.upper(), None),
        (hashed_id + "\n", MARCH),
    ]
    replaced = [
        (hashed_id, JANUARY),
        (hashed_id, JANUARY),
        (hashed_id, FEBRUARY),
        (hashed_id, None),
        ("", MARCH),
    ]
    updated = [(hashed_id, MARCH), (hashed_id, None), ("", JANUARY), ("", JANUARY)]
    inserted = [(None, JANUARY), (" ", MARCH), ("cd" * 32, None), ("é", FEBRUARY)]

    def make_trips_df(pairs):
        return make_df(spark, schemas.TRIPS, [make_trip(*pair) for pair in pairs])

    def assert_upsert_result(batch, **expected_by_action):
        merged_df = loads.upsert_trips(warehouse, make_trips_df(batch))
        expected = [
            (*pair, action)
            for action, pairs in expected_by_action.items()
            for pair in pairs
        ]
        assert_same_rows(
            merged_df.select("trip_id", "operating_day", "merge_action"), expected
        )
        published_df = warehouse.read(TRIPS.name).select("trip_id", "operating_day")
        assert_same_rows(published_df, [row[:2] for row in expected])

    warehouse = Warehouse(spark, str(tmp_path))
    assert_upsert_result(unchanged + replaced, inserted=unchanged + replaced)
    assert_upsert_result([], kept=unchanged + replaced)
    assert_upsert_result(
        updated + inserted, kept=unchanged, updated=updated, inserted=inserted
    )


def test_derived_tables_reflect_upsert_and_preserve_existing_route_names(
    spark, warehouse
):
    routes_df = make_df(
        spark, schemas.ROUTES, [{"route_id": "7", "route_name": "Ring"}]
    )
    with warehouse.change() as transaction:
        transaction.append("routes", routes_df)
    batch = [make_trip("x", MARCH, route_id="7"), make_trip("y", MARCH, route_id="8")]
    loads.upsert_trips(warehouse, make_df(spark, schemas.TRIPS, batch))
    etl.update_derived_tables(warehouse)
    assert collect_sorted_rows(warehouse.read("routes")) == [
        ("7", "Ring"),
        ("8", "Route 8"),
    ]
    assert (MARCH, 2) in collect_sorted_rows(
        warehouse.read("analytics_summary"), "operating_day", "trip_count"
    )


def test_failed_upsert_preserves_existing_rows(warehouse):
    original_df = warehouse.read(TRIPS.name)
    with pytest.raises(Exception, match="broken batch"):
        failing_col = F.raise_error("broken batch").cast("string")
        loads.upsert_trips(warehouse, original_df.withColumn("source", failing_col))
    assert collect_sorted_rows(warehouse.read(TRIPS.name)) == collect_sorted_rows(
        original_df
    )


def test_backfill_fills_only_missing_weather_and_is_idempotent(spark, warehouse):
    entry = dict(zip(schemas.WEATHER, (9.01, 38.75, 5, "Snow", "wet snow")))
    weather_df = make_df(spark, schemas.WEATHER, [entry])
    january_folders = get_partition_folders(warehouse, TRIPS.name, JANUARY)
    backfilled_df = loads.backfill_weather(warehouse, weather_df).filter("backfilled")
    assert collect_sorted_rows(
        backfilled_df, "trip_id", "weather_main", "delay_reason"
    ) == [("c", "Snow", "Weather")]
    version = warehouse.version()
    assert loads.backfill_weather(warehouse, weather_df).filter("backfilled").isEmpty()
    assert (
        warehouse.version(),
        get_partition_folders(warehouse, TRIPS.name, JANUARY),
    ) == (version, january_folders)


def test_ids_are_shuffled_as_binary_and_stored_unchanged(spark, tmp_path, writes):
    ids = ["0123456789abcdef" * 4, "AB" * 32, "ab" * 32 + "\n", "abc", "", "é", None]
    batch_path = write_parquet(
        tmp_path / "batch.parquet", schemas.TRIPS, [make_trip(i, MARCH) for i in ids]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    loads.append_parquet(warehouse, TRIPS, batch_path)
    [plan] = writes.values()
    assert "unhex(trip_id" in plan.split("Exchange")[-1]
    assert collect_sorted_rows(warehouse.read(TRIPS.name)) == collect_sorted_rows(
        spark.read.parquet(batch_path)
    )


@pytest.mark.parametrize("days", [0, 3, 2 * loads.OPEN_FILES_PER_TASK])
def test_append_by_day_preserves_all_rows_with_interleaved_days(
    spark, tmp_path, warehouse, days
):
    dates = [JANUARY + timedelta(n) if n else None for n in range(days)]
    rows = [
        make_trip(trip_id, day)
        for trip_id in ("b", "b", "ab" * 32, "", None)
        for day in dates
    ]
    batch_path = write_parquet(tmp_path / "batch.parquet", schemas.TRIPS, rows)
    existing_rows = collect_sorted_rows(warehouse.read(TRIPS.name))
    original_conf = spark.conf.getAll
    loads.append_parquet(warehouse, TRIPS, batch_path, by_day=True)
    assert_same_rows(
        warehouse.read(TRIPS.name),
        existing_rows + collect_sorted_rows(spark.read.parquet(batch_path)),
    )
    assert spark.conf.getAll == original_conf


def test_append_rejects_schema_mismatch(spark, tmp_path):
    routes_path = write_parquet(
        tmp_path / "routes.parquet", schemas.ROUTES, [{"route_id": "1"}]
    )
    with pytest.raises(ValueError, match="trip_id"):
        loads.append_parquet(Warehouse(spark, str(tmp_path)), TRIPS, routes_path)


def test_passenger_delivery_recomputes_only_affected_days(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def apply_delivery(*daily_counts):
        rows = [
            VEHICLE_RUN | {"operating_day": str(day), "passengers": count}
            for day, count in daily_counts
        ]
        counts_df = make_df(spark, schemas.PASSENGER_COUNTS, rows)
        summary_df = loads.apply_passenger_delivery(warehouse, counts_df)
        return collect_sorted_rows(
            summary_df, "operating_day", "trip_count", "total_passengers", "refreshed"
        )

    def get_january_folders():
        tables = loads.COUNTED_TRIPS, loads.COUNTED_SUMMARY
        return [
            get_partition_folders(warehouse, table.name, JANUARY) for table in tables
        ]

    apply_delivery((JANUARY, 9.0), (FEBRUARY, 9.0))
    january_folders = get_january_folders()
    for _ in range(2):
        assert apply_delivery((FEBRUARY, 4.0), (MARCH, 5.0)) == [
            (JANUARY, 1, 9, False),
            (FEBRUARY, 1, 4, True),
            (MARCH, 1, 5, True),
        ]
    assert get_january_folders() == january_folders


def test_rebuild_overwrites_marts_and_data_tests_detect_duplicate_ids(spark, warehouse):
    for _ in range(2):
        marts.build_marts(spark, warehouse.root, warehouse.root)
    facts_df = warehouse.read(marts.FACT_TRIPS.name)
    assert (dict(facts_df.dtypes), facts_df.count()) == (schemas.FACT_TRIPS, 6)
    assert spark.table("stg_trips").count() == 6
    result = marts.run_data_tests(spark, warehouse.root, marts_dir=warehouse.root)
    assert not result.passed
    assert (
        result.verdicts.count(),
        result.verdicts.filter("should_error").count(),
    ) == (9, 5)


def test_valid_tables_pass_all_data_tests(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, stored_trips=[make_trip("a", JANUARY), make_trip("A", JANUARY)]
    )
    assert marts.run_data_tests(spark, folder).passed
