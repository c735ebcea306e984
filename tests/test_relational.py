"""Test that skew-resistant operators return the same rows above and below their size thresholds."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    make_df,
    collect_sorted_rows,
)
from tripyard.operators import relational, sampling
from tripyard.plans import catalog
from tripyard.sources.tables import stored_trips

NO_BROADCAST_CONF = {relational.BROADCAST_BYTES_SETTING: "0"}
KEYED_SCHEMA = {"key": "int", "label": "string"}


@pytest.fixture
def large_lookups(spark, monkeypatch):
    """Treat every lookup as too large to broadcast and limit the number of hot keys to two."""
    monkeypatch.setattr(relational, "HOT_KEYS", 2)
    with support.settings(spark, NO_BROADCAST_CONF):
        yield


def make_skewed_facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN INT(id) END AS key"
    return spark.range(900, numPartitions=6).selectExpr("id", key_expr)


@pytest.mark.usefixtures("large_lookups")
def test_large_lookup_join_does_not_shuffle_hot_or_null_keys(spark):
    facts_df = make_skewed_facts(spark)
    lookup_df = make_df(
        spark,
        KEYED_SCHEMA,
        [{"key": key, "label": str(key)} for key in [*range(500), None]],
    )
    joined_df = relational.join_lookup(facts_df, lookup_df, ["key"])
    assert_same_rows(
        joined_df,
        collect_sorted_rows(
            facts_df.join(lookup_df, "key", "left"), "id", "key", "label"
        ),
    )

    skewed_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 0 OR key IS NULL"
    )
    assert skewed_df.groupBy("task").count().agg(F.max("count")).first()[0] == 100


@pytest.mark.usefixtures("large_lookups")
@pytest.mark.parametrize(
    "name",
    [
        "enrich_weather",
        "weather_latest_known",
        "backfill_trip_weather",
        "upsert_trips",
        "trips_with_routes",
        "trips_with_daily_summary",
        "quarantine_csv_lines",
    ],
)
def test_queries_match_sql_with_large_lookups(spark, awkward_dir, name):
    query = catalog()[name]
    assert_matches_sql(query.run(spark, awkward_dir), awkward_dir, query.sql)


def test_join_aggregate_splits_skewed_partition(spark):
    facts_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with support.settings(spark, skew_join_conf):
        joined_df = relational.join_aggregate(
            facts_df, facts_df.groupBy("key").count(), "key"
        )
        assert "skew=true" in executed_plan(joined_df)


def test_fits_broadcast_accounts_for_string_length(spark):
    lookup_df = make_df(spark, KEYED_SCHEMA, [{"key": 1, "label": "x" * 1_000}])
    with support.settings(spark, {relational.BROADCAST_BYTES_SETTING: "500"}):
        assert relational.fits_broadcast(lookup_df.select("key"))
        assert not relational.fits_broadcast(lookup_df)


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF])
def test_get_new_records_uses_null_safe_equality(spark, limits):
    existing_df = make_df(spark, KEYED_SCHEMA, [{"key": 1}, {"key": 2, "label": "a"}])
    incoming_df = make_df(
        spark, KEYED_SCHEMA, [{"key": 1}, {"key": 2}, {"key": 2, "label": "a"}] * 2
    )
    with support.settings(spark, limits):
        assert collect_sorted_rows(
            relational.get_new_records(incoming_df, existing_df, list(KEYED_SCHEMA))
        ) == [(2, None)]


def test_first_per_key_deduplicates_hot_keys_before_shuffle(spark):
    plan = executed_plan(
        relational.first_per_key(make_skewed_facts(spark), ["key"], ["id"])
    )
    assert "row_number(), 1, Partial" in plan.split("Exchange")[-1]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.integers(-3, 3), min_size=1, max_size=12))
def test_lower_median(spark, values):
    df = make_df(
        spark, KEYED_SCHEMA, [{"key": value, "label": "a"} for value in values]
    )
    medians_df = relational.with_lower_median(
        df.groupBy(*KEYED_SCHEMA).count(), ["label"], "key"
    )
    assert set(collect_sorted_rows(medians_df, "median")) == {
        (sorted(values)[(len(values) - 1) // 2],)
    }


@pytest.mark.parametrize("limit", [0, 1, 30, 500, 1_110, 1_120, 5_000])
def test_take_first_trips_matches_full_sort(spark, awkward_dir, limit):
    trips_df = stored_trips(spark, awkward_dir)
    sorted_df = trips_df.orderBy(*relational.ascending(["trip_id", *trips_df.columns]))
    assert_same_rows(sampling.take_first_trips(trips_df, limit), sorted_df.take(limit))


@pytest.mark.parametrize(
    ("limit", "expected_rows"),
    [
        (1, 2_008),
        (500, 2_008),
        (500, 600),
        (500, 10**9),
        (2_007, 2_008),
        (3_000, 4_000),
        (9, 5),
    ],
)
def test_take_first_trips_is_independent_of_row_count_estimate(
    spark, limit, expected_rows
):
    ids = [sha256(str(n % 1_500).encode()).hexdigest() for n in range(2_000)]
    ids += ["", "", "4", "3F", "é", None, None, None]
    rows = [{"trip_id": trip_id, "hour": n} for n, trip_id in enumerate(ids)]
    trips_df = make_df(spark, {"trip_id": "string", "hour": "int"}, rows)
    sorted_df = trips_df.orderBy(*relational.ascending(trips_df.columns))
    assert_same_rows(
        sampling.take_first_trips(trips_df, limit, expected_rows), sorted_df.take(limit)
    )
    assert sampling.take_first_trips(trips_df.limit(0), limit, expected_rows).isEmpty()


def test_take_first_trips_preserves_order_across_fine_and_coarse_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "CUT_MARGIN", 1)
    trips_df = spark.range(0x10000, 0x10200).selectExpr(
        "format_string('%x', id) AS trip_id"
    )
    # These estimates put the fine-grained buckets just before, around and just after the 100th ID.
    for expected_rows in (1_758, 1_600, 1_436):
        first_trips_df = sampling.take_first_trips(trips_df, 100, expected_rows)
        assert (
            collect_sorted_rows(first_trips_df) == collect_sorted_rows(trips_df)[:100]
        )
