"""Jobs that build the analytics marts and run data quality tests on their keys."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripyard import schemas
from tripyard.operators import marts, quality
from tripyard.operators.quality import DataTest
from tripyard.operators.relational import literal_table
from tripyard.sources.tables import CoreTables, read_core_tables
from tripyard.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

FACT_TRIPS = Table("fact_trips", schemas.FACT_TRIPS)
DIM_ROUTES = Table("dim_routes", schemas.ROUTES)
METRICS = Table("aggregated_metrics", schemas.METRICS)

DATA_TESTS = (
    DataTest("not_null", "stg_trips", "trip_id"),
    DataTest("not_null", "stg_trips", "operating_day"),
    DataTest("not_null", "fact_trips", "trip_id"),
    DataTest("unique", "stg_trips", "trip_id"),
    DataTest("unique", "fact_trips", "trip_id"),
    DataTest("unique", "stg_routes", "route_id"),
    DataTest("unique", "dim_routes", "route_id"),
    DataTest("duplicate_keys", "trips", "trip_id"),
    DataTest("duplicate_keys", "routes", "route_id"),
)


class DataTestRun(NamedTuple):
    """One result row per test, and whether all tests passed."""

    verdicts: DataFrame
    passed: bool


def build_marts(spark: SparkSession, source: str, marts_dir: str) -> Warehouse:
    """Create staging views over `source` and atomically overwrite the three marts in `marts_dir`.

    `marts_dir` may be the source warehouse itself.
    """
    views = _staging_views(read_core_tables(spark, source))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    warehouse = Warehouse(spark, marts_dir)
    with warehouse.change() as txn:
        txn.create(FACT_TRIPS, DIM_ROUTES, METRICS)
        facts = txn.replace(FACT_TRIPS.name, marts.fact_trips(views["stg_trips"]))
        txn.replace(DIM_ROUTES.name, views["stg_routes"])
        txn.replace(METRICS.name, marts.hourly_metrics(facts))
    return warehouse


def run_data_tests(
    spark: SparkSession,
    source: str,
    marts_dir: str | None = None,
    tests: Sequence[DataTest] = DATA_TESTS,
) -> DataTestRun:
    """Run all data tests without stopping on failures.

    Marts are read from `marts_dir` if given, and otherwise derived from `source` on the fly.
    """
    tables = read_core_tables(spark, source)
    if marts_dir is None:
        mart_dfs = {
            FACT_TRIPS.name: marts.fact_trips(tables.trips),
            DIM_ROUTES.name: tables.routes,
        }
    else:
        snapshot = Warehouse(spark, marts_dir).snapshot()
        mart_dfs = {
            table.name: snapshot.read(table.name) for table in (FACT_TRIPS, DIM_ROUTES)
        }
    results_df = quality.verdicts(
        {**tables._asdict(), **_staging_views(tables), **mart_dfs}, tests
    )
    results = results_df.collect()
    failed_tests = [result for result in results if result.should_error]
    for test_type, model, column, failure_count, *_ in failed_tests:
        logger.warning(
            "Test %s of %s.%s has %d failures", test_type, model, column, failure_count
        )
    return DataTestRun(
        literal_table(spark, results, dict(results_df.dtypes)), passed=not failed_tests
    )


def _staging_views(tables: CoreTables) -> Mapping[str, DataFrame]:
    return {"stg_trips": tables.trips, "stg_routes": tables.routes}
