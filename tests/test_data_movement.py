"""Tests for the sorts, shuffles and writes in loads and streams. All data is synthetic."""

import re

from pyspark.sql import functions as F

from tests.small_raw_folder import VEHICLE_RUN, make_raw_folder
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
    write_data_folder,
    write_parquet,
)
from tripyard import schemas
from tripyard.jobs import daily, etl
from tripyard.operators import feeds, trips
from tripyard.plans import catalog
from tripyard.sources.csv_files import read_csv
from tripyard.sources.warehouse import Warehouse

QUERIES = catalog()


def shuffles(plan):
    return len(
        set(
            re.findall(r"- Exchange hashpartitioning\((trip_id\w*|operating_day)", plan)
        )
    )


def plan_before_shuffle(plan):
    return plan.split("Exchange hashpartitioning")[-1]


def count_shuffled_rows(df):
    def sum_shuffle_records(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_write_plans(writes, table):
    return [plan for path, plan in writes.items() if f"/data/{table}/" in path]


def make_keyed_stop_events(spark, stops):
    rows = [
        VEHICLE_RUN | {"stop_id": stop, "passengers": float(n)}
        for n, stop in enumerate(stops)
    ]
    counts_df = make_df(spark, schemas.PASSENGER_COUNTS, rows)
    return feeds.normalize_passengers(counts_df, keep=[feeds.TRIP_KEY])


def test_publishing_cleaned_trips_adds_no_shuffle(spark, awkward_dir, tmp_path, writes):
    warehouse = Warehouse(spark, str(tmp_path))
    unified_df = QUERIES["unify_trips"].run(spark, awkward_dir)
    etl.publish(warehouse, unified_df, by_day=True)
    assert list(map(shuffles, get_write_plans(writes, "trips"))) == [1]
    assert_same_rows(warehouse.read("trips"), collect_sorted_rows(unified_df))


def test_appending_materialized_trips_adds_no_shuffle(spark, awkward_dir, writes):
    QUERIES["append_load"].run(spark, awkward_dir)
    initial_plan, append_plan = get_write_plans(writes, "trips")
    assert shuffles(initial_plan) == 1 and "Exchange" not in append_plan


def test_large_day_is_split_across_partitions(spark):
    stop_events_df = make_keyed_stop_events(spark, [*range(400)] * 2)
    with settings(spark, {"spark.tripyard.lotRows": "50"}):
        cleaned_df = trips.clean(stop_events_df)
    assert collect_sorted_rows(cleaned_df, "passenger_count") == [
        (n,) for n in range(400)
    ]
    assert (
        len(set(collect_sorted_rows(cleaned_df.selectExpr("spark_partition_id()")))) > 1
    )


def test_hot_key_is_deduplicated_before_shuffle(spark):
    with settings(spark, {"spark.tripyard.lotRows": "50"}):
        cleaned_df = trips.clean(make_keyed_stop_events(spark, [1] * 200 + [2]))
    assert "WindowGroupLimit" in plan_before_shuffle(executed_plan(cleaned_df))
    assert collect_sorted_rows(cleaned_df, "passenger_count") == [(0,), (200,)]


def test_cleaning_with_hot_key_shuffles_other_trips_once(spark):
    with settings(spark, {"spark.tripyard.lotRows": "50"}):
        cleaned_df = trips.clean(
            make_keyed_stop_events(spark, [*range(400)] + [1] * 200).coalesce(2)
        )
    assert 400 <= count_shuffled_rows(cleaned_df) < 410
    assert collect_sorted_rows(cleaned_df, "passenger_count") == [
        (n,) for n in range(400)
    ]


def test_skewed_vehicle_run_keeps_all_stop_events_and_is_split_across_partitions(spark):
    long_run = [
        VEHICLE_RUN | {"trip_arrival": 62000, "stop_id": stop} for stop in range(400)
    ]
    counts_df = make_df(
        spark, schemas.PASSENGER_COUNTS, [*long_run, VEHICLE_RUN | {"line_id": 8}] * 2
    )
    with settings(spark, {"spark.tripyard.lotRows": "50"}):
        cleaned_df = trips.clean(
            feeds.normalize_passengers(counts_df, keep=[feeds.TRIP_KEY])
        )
    route_partitions = collect_sorted_rows(
        cleaned_df.selectExpr("route_id", "spark_partition_id()")
    )
    assert sorted(route for route, _ in route_partitions) == ["7"] * 400 + ["8"]
    assert (
        len({partition_id for route, partition_id in route_partitions if route == "7"})
        > 1
    )


def test_rows_with_same_key_are_deduplicated_across_days(spark):
    timestamp = "2024-01-02 07:00:00"
    gps_df = make_df(
        spark,
        schemas.GPS_DATED,
        [{"trip_date": timestamp}, {"beginning_time": timestamp}],
    )
    keyed_df = trips.clean(feeds.normalize_dated(gps_df, keep=[feeds.TRIP_KEY]))
    [expected_row] = collect_sorted_rows(trips.clean(feeds.normalize_dated(gps_df)))
    assert collect_sorted_rows(keyed_df) == [expected_row]


def test_raw_trips_are_hashed_after_shuffle(spark, tmp_path):
    plan = executed_plan(etl.read_clean_trips(spark, make_raw_folder(tmp_path)))
    assert "sha2" in plan and "sha2" not in plan_before_shuffle(plan)


def test_large_weather_cache_reuses_exchange_without_materializing_trips(
    spark, awkward_dir, writes
):
    expected = collect_sorted_rows(QUERIES["enrich_weather"].run(spark, awkward_dir))
    with settings(spark, {"spark.tripyard.broadcastBytes": "0"}):
        enriched_df = QUERIES["enrich_weather"].run(spark, awkward_dir)
    assert not writes and "ReusedExchange" in executed_plan(enriched_df)
    assert_same_rows(enriched_df, expected)


def test_full_refresh_shuffles_trips_once(spark, tmp_path, writes):
    etl.full_refresh(
        spark, make_raw_folder(tmp_path / "raw"), str(tmp_path / "warehouse")
    )
    assert list(map(shuffles, get_write_plans(writes, "trips"))) == [1]


def test_daily_load_shuffles_trips_once(spark, tmp_path, writes):
    folders = str(tmp_path / "warehouse"), str(tmp_path / "export")
    daily.run_daily(
        spark, make_raw_folder(tmp_path / "raw"), *folders, retry_delay_sec=0
    )
    assert list(map(shuffles, get_write_plans(writes, "trips"))) == [1]


def test_load_retried_after_timeout_shuffles_trips_once(spark, tmp_path, writes):
    folders = str(tmp_path / "warehouse"), str(tmp_path / "export")
    options = {"time_limits_sec": {"load": [0.01, None]}, "retry_delay_sec": 0}
    daily.run_daily(spark, make_raw_folder(tmp_path / "raw"), *folders, **options)
    assert list(map(shuffles, get_write_plans(writes, "trips"))) == [1]


def test_daily_load_with_hot_key_shuffles_other_trips_once(spark, tmp_path):
    shuffled_row_counts = []

    class ShuffleCountObserver(daily.Observer):
        def trips(self, attempt, df):
            if attempt.stage == "load":
                shuffled_row_counts.append(count_shuffled_rows(df))
            return df

    raw_dir = make_raw_folder(tmp_path / "raw")
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    stop_events = [
        VEHICLE_RUN | {"stop_id": stop} for stop in [*range(400)] + [1] * 200
    ]
    write_parquet(
        tmp_path / "raw" / "public_transport.parquet",
        schemas.PASSENGER_COUNTS,
        stop_events,
    )
    options = {"retry_delay_sec": 0, "observer": ShuffleCountObserver()}
    with settings(spark, {"spark.tripyard.lotRows": "50"}):
        daily.run_daily(spark, raw_dir, warehouse.root, f"{tmp_path}/export", **options)
    assert len(shuffled_row_counts) == 1 and 402 <= shuffled_row_counts[0] < 450
    assert warehouse.read("trips").count() == 402


def test_daily_export_scans_trips_once_for_cutoff_and_once_to_write(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    class ReadCountObserver(daily.Observer):
        def trips(self, attempt, df):
            return (
                df.filter(count_row.asNondeterministic()())
                if attempt.stage == "export"
                else df
            )

    raw_dir = make_raw_folder(tmp_path / "raw")
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    stop_events = [VEHICLE_RUN | {"stop_id": stop} for stop in range(400)]
    write_parquet(
        tmp_path / "raw" / "public_transport.parquet",
        schemas.PASSENGER_COUNTS,
        stop_events,
    )
    options = {
        "min_rows": {"trips": 1},
        "retry_delay_sec": 0,
        "observer": ReadCountObserver(),
    }
    daily.run_daily(
        spark, raw_dir, warehouse.root, f"{tmp_path}/export", trips_limit=99, **options
    )
    assert rows_read.value == 2 * 402
    exported_df = read_csv(
        spark, f"{tmp_path}/export/trips_sample_limit_99", schemas.TRIPS
    )
    assert_same_rows(exported_df, warehouse.read("trips").orderBy("trip_id").take(99))


def test_conflict_detection_shuffles_once_without_map_side_aggregation(
    spark, awkward_dir
):
    plan = executed_plan(QUERIES["trip_id_conflicts"].run(spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Aggregate|sha2", plan_before_shuffle(plan))


def test_cleaning_does_not_sort_before_shuffle(spark, awkward_dir):
    plan = executed_plan(QUERIES["clean_trips"].run(spark, awkward_dir))
    assert "Sort" not in plan_before_shuffle(plan)


def test_unify_trips_hashes_ids_once_after_shuffle(spark, awkward_dir):
    plan = executed_plan(QUERIES["unify_trips"].run(spark, awkward_dir))
    assert plan.count("sha2") == 1 and plan.index("sha2") < plan.index("Exchange")


def test_unify_trips_with_hot_key_shuffles_other_trips_once(spark, tmp_path):
    stops = [*range(400)] + [1] * 200
    stop_events = [
        VEHICLE_RUN | {"stop_id": stop, "passengers": float(n)}
        for n, stop in enumerate(stops)
    ]
    data_dir = write_data_folder(tmp_path, passenger_counts=stop_events)
    with settings(spark, {"spark.tripyard.lotRows": "50"}):
        unified_df = QUERIES["unify_trips"].run(spark, data_dir)
    assert 400 <= count_shuffled_rows(unified_df) < 450
    assert collect_sorted_rows(unified_df, "passenger_count", "is_peak_hour") == [
        (n, True) for n in range(400)
    ]


def test_incremental_batch_is_sorted_only_after_single_shuffle(
    spark, awkward_dir, writes
):
    QUERIES["late_rows_summary_refresh"].run(spark, awkward_dir)
    plans = get_write_plans(writes, "counted_trips")
    assert list(map(shuffles, plans)) == [1, 1]
    assert not any("Sort" in plan_before_shuffle(plan) for plan in plans)
