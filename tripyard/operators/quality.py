"""Data quality checks for the warehouse tables and audits of their source feeds."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions import geo
from tripyard.functions.measures import row_count
from tripyard.functions.values import all_not_null
from tripyard.operators.relational import union_all, with_pushdown_barrier
from tripyard.operators.trips import has_valid_duration, reduce_by_trip_id

MIN_STRAIGHT_LINE_RATIO = 0.9
MAX_SPEED_KMH = 120.0


class DataTest(NamedTuple):
    """A data quality rule for one column of a model.

    `not_null` counts null rows and `unique` counts non-null values that occur more than once.
    `duplicate_keys` is like `unique`, but also treats null as a value.
    """

    kind: Literal["not_null", "unique", "duplicate_keys"]
    model: str
    column: str


def verdicts(models: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Evaluate the data tests and return one row per test with its number of `failures`.

    Tests on the same key start with the same aggregation, so models that read the same files share
    a single shuffle.
    """

    def evaluate_test(test: DataTest) -> DataFrame:
        df = models[test.model].select(test.column)
        value_counts = df.groupBy(test.column).count()
        is_duplicate = F.col("count") > 1
        test_df, is_failure = {
            "not_null": (df, F.isnull(test.column)),
            "unique": (value_counts, is_duplicate & all_not_null(test.column)),
            "duplicate_keys": (value_counts, is_duplicate),
        }[test.kind]
        return test_df.agg(
            F.lit(test.kind).alias("test_kind"),
            F.lit(test.model).alias("model"),
            F.lit(test.column).alias("column_name"),
            F.count_if(is_failure).alias("failures"),
        )

    has_failures = F.col("failures") != 0
    return union_all(map(evaluate_test, tests)).withColumns(
        {"should_warn": has_failures, "should_error": has_failures}
    )


def check_row_counts(
    tables: Mapping[str, DataFrame], min_rows: Mapping[str, int]
) -> DataFrame:
    """Return the row count, required minimum and `passed` flag for each table in `min_rows`."""
    row_counts = union_all(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            row_count("row_count"),
            F.lit(minimum).cast("bigint").alias("min_rows"),
        )
        for name, minimum in min_rows.items()
    )
    return row_counts.withColumn("passed", F.col("row_count") >= F.col("min_rows"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Return the duplicated values of `key`, including null, with their row counts."""
    key_counts = df.groupBy(F.col(key).alias("key_value")).agg(row_count("row_count"))
    return key_counts.filter("row_count > 1").select(
        F.lit(table_name).alias("table_name"), "*"
    )


def find_orphan_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return route ids found only in `trips` ("unknown") or only in `routes` ("unused")."""

    def count_by_route(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter(all_not_null("route_id"))
            .groupBy("route_id")
            .agg(row_count(alias))
        )

    problem = F.when(F.isnull("route_rows"), "unknown").when(
        F.isnull("trip_rows"), "unused"
    )
    return (
        count_by_route(trips, "trip_rows")
        .join(count_by_route(routes, "route_rows"), "route_id", "full")
        .select("route_id", problem.alias("problem"), "trip_rows", "route_rows")
        .filter(all_not_null("problem"))
        .fillna(0)
    )


def detect_volume_anomalies(trips: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Flag daily trip counts that are outliers for their source and weekday.

    The baseline uses the median and median absolute deviation (MAD), so it is robust to outliers.
    Each window partition holds daily counts: one row per week.
    """
    daily_counts = (
        trips.filter(all_not_null("operating_day"))
        .groupBy("source", "operating_day")
        .agg(row_count("trip_count"))
    )
    weekday_window = Window.partitionBy("source", "weekday")
    deviation = F.abs(F.col("trip_count") - F.col("typical_count"))
    return (
        daily_counts.withColumn("weekday", F.weekday("operating_day"))
        .withColumn("typical_count", F.median("trip_count").over(weekday_window))
        .withColumn("spread", F.median(deviation).over(weekday_window))
        .withColumn(
            "is_anomaly", deviation > tolerance * F.greatest("spread", F.lit(1.0))
        )
        .drop("weekday")
    )


def reconcile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Break down each normalised feed's row count into dropped, duplicate and retained rows."""
    is_valid = has_valid_duration()
    retained_count = F.count_distinct(F.when(is_valid, F.col("trip_id")))
    return union_all(
        df.agg(
            F.lit(name).alias("feed"),
            row_count("rows_in"),
            F.count_if(~is_valid).alias("negative_rows"),
            (F.count_if(is_valid) - retained_count).alias("duplicate_rows"),
            retained_count.alias("kept_rows"),
            F.count_if(F.isnull("operating_day")).alias("no_day_rows"),
            F.count_if(F.isnull("start_ts")).alias("no_start_rows"),
            F.count_if(F.isnull("duration_min")).alias("no_duration_rows"),
        )
        for name, df in feeds.items()
    )


def find_id_conflicts(*feeds: DataFrame) -> DataFrame:
    """Return trip ids with conflicting rows, and the range of metrics that cleaning picks from."""
    range_aggs = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in ("passenger_count", "distance_km", "delay_min")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]

    def aggregate_conflicts(df: DataFrame, keys: list[str]) -> DataFrame:
        versions = df.groupBy(
            *keys, *schemas.drop_fields(schemas.FEED_TRIPS, "trip_id")
        ).count()
        return (
            versions.groupBy(*keys)
            .agg(F.sum("count").alias("row_count"), row_count("versions"), *range_aggs)
            .filter("versions > 1")
        )

    return reduce_by_trip_id(feeds, list(schemas.FEED_TRIPS), aggregate_conflicts)


def find_implausible_trips(gps_trips: DataFrame) -> DataFrame:
    """Return GPS trips with implausible coordinates, distance or speed, and the first `problem`."""
    start = schemas.COORDINATES[:2]
    end = schemas.COORDINATES[2:]
    is_missing_fix = (
        ~all_not_null(*start, *end)
        | geo.is_null_island(*start)
        | geo.is_null_island(*end)
    )
    has_valid_coords = geo.has_fix(*start) & geo.has_fix(*end)
    is_too_short = F.col("distance_km") < MIN_STRAIGHT_LINE_RATIO * F.col("straight_km")
    problem = (
        F.when(is_missing_fix, "no_fix")
        .when(~has_valid_coords, "out_of_range")
        .when(is_too_short, "short_mileage")
        .when(F.col("avg_speed_kmh") > MAX_SPEED_KMH, "too_fast")
    )
    straight_km = F.when(has_valid_coords, geo.great_circle_km(*start, *end))
    return (
        with_pushdown_barrier(
            gps_trips.withColumn("straight_km", straight_km), problem=problem
        )
        .filter(all_not_null("problem"))
        .select("trip_id", "problem", "distance_km", "straight_km", "avg_speed_kmh")
    )
