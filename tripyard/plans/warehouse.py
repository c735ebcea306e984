"""Run warehouse jobs on a scratch copy to preview results without modifying the data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs import etl, exports, loads, marts
from tripyard.plans import feeds, reports
from tripyard.plans import sql_terms as sql
from tripyard.scratch import create_scratch_dir, scratch_scope
from tripyard.sources.tables import TRIPS, read_table, stored_trips, get_table_path
from tripyard.sources.warehouse import COMPRESSION, Warehouse

SECOND_BATCH_TIME = datetime(2024, 4, 1)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def _copy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_empty_warehouse(spark)
    etl.create_tables(warehouse)
    with warehouse.change() as transaction:
        transaction.append(TRIPS.name, stored_trips(spark, data_dir))
    return warehouse


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored trips and then the feed trips to a new table, and return it."""
    warehouse = _create_empty_warehouse(spark)
    with scratch_scope():
        batch_path = f"{create_scratch_dir(spark, 'batch')}/trips"
        feeds.unify_trips(spark, data_dir).write.parquet(
            batch_path, compression=COMPRESSION
        )
        for path in (get_table_path(data_dir, "stored_trips"), batch_path):
            loads.append_parquet(warehouse, TRIPS, path, by_day=path == batch_path)
    return warehouse.read(TRIPS.name)


APPEND_LOAD_SQL = f"SELECT * FROM stored_trips UNION ALL ({feeds.UNIFY_TRIPS_SQL})"


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed trips into the stored trips by ID and return each row with its merge action."""
    batch = feeds.unify_trips(spark, data_dir)
    return loads.upsert_trips(_copy_warehouse(spark, data_dir), batch, by_day=True)


UPSERT_TRIPS_SQL = f"""
WITH batch AS ({feeds.UNIFY_TRIPS_SQL})
SELECT *, 'kept' AS merge_action FROM stored_trips ANTI JOIN batch USING (trip_id)
UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN stored_trips USING (trip_id)
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN stored_trips USING (trip_id)
"""


def backfill_trip_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips with missing weather backfilled from the cache."""
    cache = read_table(spark, data_dir, "weather_cache")
    return loads.backfill_weather(_copy_warehouse(spark, data_dir), cache)


BACKFILL_TRIP_WEATHER_SQL = f"""
SELECT * REPLACE (
    CASE WHEN backfilled THEN {sql.DELAY_REASON} ELSE delay_reason END AS delay_reason)
FROM (
    SELECT t.* EXCLUDE ({sql.BUCKET}) REPLACE (
            coalesce(c.weather_main, t.weather_main) AS weather_main,
            coalesce(c.weather_description, t.weather_description) AS weather_description),
        c.w_lat IS NOT NULL AS backfilled
    FROM {sql.with_bucket("stored_trips")} t
    LEFT JOIN weather_cache c ON t.w_lat = c.w_lat AND t.w_lon = c.w_lon
        AND CASE WHEN t.weather_main IS NULL THEN t.w_epoch_hour END = c.w_epoch_hour)
"""


def late_rows_summary_refresh(
    spark: SparkSession, data_dir: str, second_batch_time: datetime = SECOND_BATCH_TIME
) -> DataFrame:
    """Build the hourly passenger summary, then refresh it incrementally with late-arriving rows."""
    counts = read_table(spark, data_dir, "passenger_counts")
    is_late = F.col("received_at") >= F.lit(second_batch_time.isoformat()).cast(
        "timestamp_ntz"
    )
    warehouse = _create_empty_warehouse(spark)
    loads.apply_passenger_delivery(warehouse, counts.filter(~is_late))
    return loads.apply_passenger_delivery(warehouse, counts.filter(is_late))


LATE_ROWS_SUMMARY_REFRESH_SQL = f"""
SELECT operating_day, hour, count(*) AS trip_count, {sql.TOTAL_PASSENGERS} AS total_passengers,
    avg(delay_min) AS avg_delay_min,
    EXISTS (
        FROM ({feeds.COUNTS_BY_SERVICE_DAY_SQL}) delivered
        WHERE received_at >= TIMESTAMP '{SECOND_BATCH_TIME}'
            AND delivered.operating_day IS NOT DISTINCT FROM t.operating_day) AS refreshed
FROM ({feeds.build_cleaning_sql(feeds.NORMALIZE_PASSENGER_TRIPS_SQL)}) t
GROUP BY operating_day, hour
"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging views and the three marts, and return the hourly metrics mart."""
    warehouse = marts.build_marts(spark, data_dir, create_scratch_dir(spark, "marts"))
    return warehouse.read(marts.METRICS.name)


BUILD_MARTS_SQL = reports.HOURLY_FIGURES_SQL


def export_bi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three dashboard datasets to CSV and read back the exported trips."""
    return exports.export_for_dashboard(
        spark, data_dir, create_scratch_dir(spark, "export")
    ).trips


EXPORT_BI_CSV_SQL = (
    f"SELECT * FROM stored_trips ORDER BY trip_id, {sql.TRIP_COLUMNS} LIMIT 1000000"
)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the standard reports and extracts to a timestamped directory and return a manifest."""
    return exports.save_report_bundle(
        spark, data_dir, create_scratch_dir(spark, "bundles")
    ).contents


REPORT_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT '{item}' AS item, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for item, kind, query in (
        ("warehouse_overview", "report", reports.WAREHOUSE_OVERVIEW_SQL),
        ("trips_by_source", "report", reports.TRIPS_BY_SOURCE_SQL),
        ("top_routes", "report", reports.TOP_ROUTES_SQL),
        ("peak_vs_offpeak", "report", reports.PEAK_VS_OFFPEAK_SQL),
        ("weather_delay_impact", "report", reports.WEATHER_DELAY_IMPACT_SQL),
        ("earliest_trips", "report", reports.EARLIEST_TRIPS_SQL),
        ("sample_trips", "extract", "FROM stored_trips LIMIT 500"),
        ("analytics_summary", "extract", reports.HOURLY_FIGURES_SQL),
        ("routes", "extract", "FROM stored_routes"),
    )
)
