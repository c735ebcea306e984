"""Data quality queries for the warehouse tables and source feeds."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs import daily, exports, marts
from tripyard.operators import quality
from tripyard.plans import feeds
from tripyard.plans import sql_terms as sql
from tripyard.plans.reports import HOURLY_FIGURES_SQL
from tripyard.scratch import create_scratch_dir
from tripyard.sources.tables import (
    read_core_tables,
    read_table,
    stored_routes,
    stored_trips,
)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the nine not-null and uniqueness tests on the tables and models."""
    return marts.run_data_tests(spark, data_dir).verdicts


def _data_test_sql(test: quality.DataTest) -> str:
    kind, model, column = test
    table = "stored_trips" if model.endswith("trips") else "stored_routes"
    failures_sql = {
        "not_null": f"{table} WHERE {column} IS NULL",
        "unique": f"{table} GROUP BY {column} HAVING count({column}) > 1",
        "duplicate_keys": f"{table} GROUP BY {column} HAVING count(*) > 1",
    }[kind]
    return f"""
    SELECT '{kind}' AS test_kind, '{model}' AS model, '{column}' AS column_name,
        count(*) AS failures, failures > 0 AS should_warn, failures > 0 AS should_error
    FROM (SELECT 1 FROM {failures_sql})
    """


RUN_DATA_TESTS_SQL = " UNION ALL ".join(map(_data_test_sql, marts.DATA_TESTS))


def check_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each warehouse table meets the minimum row count for export."""
    return quality.check_row_counts(
        read_core_tables(spark, data_dir)._asdict(), daily.MIN_ROWS
    )


CHECK_MIN_ROWS_SQL = f"""
SELECT *, row_count >= min_rows AS passed
FROM (
    SELECT 'trips' AS table_name, count(*) AS row_count, 1000::BIGINT AS min_rows FROM stored_trips
    UNION ALL SELECT 'routes', count(*), 1 FROM stored_routes
    UNION ALL SELECT 'analytics_summary', count(*), 1 FROM ({HOURLY_FIGURES_SQL}))
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs and route IDs in the warehouse."""
    trip_ids = quality.duplicate_keys(stored_trips(spark, data_dir), "trip_id", "trips")
    route_ids = quality.duplicate_keys(
        stored_routes(spark, data_dir), "route_id", "routes"
    )
    return trip_ids.unionByName(route_ids)


DUPLICATE_KEYS_SQL = """
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'trips' AS table_name, trip_id AS key_value FROM stored_trips
    UNION ALL SELECT 'routes', route_id FROM stored_routes)
GROUP BY ALL HAVING row_count > 1
"""


def orphan_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes referenced by trips but missing from the routes table, and unused routes."""
    return quality.find_orphan_routes(
        stored_trips(spark, data_dir), stored_routes(spark, data_dir)
    )


ORPHAN_ROUTES_SQL = f"""
SELECT route_id, CASE WHEN bool_and(is_trip) THEN 'unknown' ELSE 'unused' END AS problem,
    {sql.count_if("is_trip")} AS trip_rows, {sql.count_if("NOT is_trip")} AS route_rows
FROM (
    SELECT route_id, true AS is_trip FROM stored_trips
    UNION ALL SELECT route_id, false FROM stored_routes)
WHERE route_id IS NOT NULL GROUP BY route_id HAVING trip_rows = 0 OR route_rows = 0
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily trip counts that are outliers for their source and day of week."""
    return quality.detect_volume_anomalies(stored_trips(spark, data_dir))


VOLUME_ANOMALIES_SQL = """
WITH daily AS (
    SELECT source, operating_day, count(*) AS trip_count FROM stored_trips
    WHERE operating_day IS NOT NULL GROUP BY ALL),
typical AS (
    SELECT *, median(trip_count) OVER (PARTITION BY source, isodow(operating_day)) AS typical_count
    FROM daily)
SELECT *, abs(trip_count - typical_count) > 5 * greatest(spread, 1) AS is_anomaly
FROM (
    SELECT *, median(abs(trip_count - typical_count))
        OVER (PARTITION BY source, isodow(operating_day)) AS spread
    FROM typical)
"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per feed and count rows missing a day, start time or duration."""
    return quality.reconcile(feeds.normalized_feeds(spark, data_dir))


FEED_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed_name}' AS feed, count(*) AS rows_in,
        {sql.count_if("duration_min < 0")} AS negative_rows,
        count(kept_id) - count(DISTINCT kept_id) AS duplicate_rows,
        count(DISTINCT kept_id) AS kept_rows, count(*) - count(operating_day) AS no_day_rows,
        count(*) - count(start_ts) AS no_start_rows,
        count(*) - count(duration_min) AS no_duration_rows
    FROM (SELECT *, CASE WHEN {feeds.VALID_DURATION_PREDICATE} THEN trip_id END AS kept_id FROM ({feed_sql}))
    """
    for feed_name, feed_sql in {
        "dated": feeds.NORMALIZE_DATED_TRIPS_SQL,
        "undated": feeds.NORMALIZE_UNDATED_TRIPS_SQL,
        "passenger": feeds.NORMALIZE_PASSENGER_TRIPS_SQL,
    }.items()
)


def trip_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip IDs with conflicting records, for which deduplication loses information."""
    return quality.find_id_conflicts(*feeds.normalized_feeds(spark, data_dir).values())


TRIP_ID_CONFLICTS_SQL = f"""
SELECT trip_id, count(*) AS row_count, count(DISTINCT whole_row) AS versions,
    min(passenger_count) AS min_passenger_count, max(passenger_count) AS max_passenger_count,
    min(distance_km) AS min_distance_km, max(distance_km) AS max_distance_km,
    min(delay_min) AS min_delay_min, max(delay_min) AS max_delay_min
FROM ({feeds.ALL_FEEDS_SQL}) whole_row
WHERE {feeds.VALID_DURATION_PREDICATE} GROUP BY trip_id HAVING versions > 1
"""


def gps_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dated GPS trips with implausible coordinates, mileage or speed."""
    return quality.find_implausible_trips(feeds.normalize_dated_trips(spark, data_dir))


GPS_PLAUSIBILITY_SQL = f"""
SELECT trip_id, problem, distance_km, straight_km, avg_speed_kmh
FROM (
    SELECT *,
        CASE WHEN start_lat + start_lon + end_lat + end_lon IS NULL
                OR (start_lat = 0 AND start_lon = 0) OR (end_lat = 0 AND end_lon = 0) THEN 'no_fix'
            WHEN greatest(abs(start_lat), abs(end_lat)) > 90
                OR greatest(abs(start_lon), abs(end_lon)) > 180 THEN 'out_of_range'
            END AS misplaced,
        CASE WHEN misplaced IS NULL THEN 2 * 6371 * asin(sqrt(least(1,
            sin(radians(end_lat - start_lat) / 2) ^ 2 + cos(radians(start_lat))
            * cos(radians(end_lat)) * sin(radians(end_lon - start_lon) / 2) ^ 2)))
            END AS straight_km,
        coalesce(misplaced, CASE WHEN distance_km < 0.9 * straight_km THEN 'short_mileage'
            WHEN avg_speed_kmh > 120 THEN 'too_fast' END) AS problem
    FROM ({feeds.NORMALIZE_DATED_TRIPS_SQL}))
WHERE problem IS NOT NULL
"""


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines dropped by the CSV readers, with file path and line number."""
    lines = read_table(spark, data_dir, "landing_lines")
    return exports.quarantine_lines(
        lines, f"{create_scratch_dir(spark, 'quarantine')}/lines"
    )


def _fields(line: str) -> str:
    return f"""regexp_extract_all({line} || ',', '((?:"[^"]*")+|[^,]*),', 1)"""


CSV_FILES_SQL = rf"""
SELECT *, {_fields("header")} AS header_fields,
    regexp_split_to_array(' ,' || header || ', ', '\s*,\s*') AS pieces,
    CASE WHEN list_has_all(pieces, ['DayofWeek', 'TimeRange', 'Month']) THEN 'undated'
        WHEN list_contains(pieces, 'Date') THEN 'dated' END AS by_header,
    coalesce(by_header, CASE WHEN regexp_matches(lower(file_path), 'final[^/]*$')
        THEN 'undated' ELSE 'dated' END) AS layout
FROM (
    SELECT file_path, min(line_no) AS header_no, arg_min(line_text, line_no) AS header
    FROM landing_lines WHERE suffix(file_path, '.csv') AND line_text IS NOT NULL GROUP BY 1)
"""
CSV_RECORDS_SQL = f"""
SELECT file_path, line_no, layout, line_text, header_fields, {_fields("line_text")} AS fields
FROM landing_lines JOIN ({CSV_FILES_SQL}) USING (file_path)
WHERE line_no > header_no AND line_text <> ''
"""
QUARANTINE_CSV_LINES_SQL = f"""
SELECT file_path, line_no, layout, len(header_fields)::INT AS expected_fields,
    len(fields)::INT AS found_fields, line_text
FROM ({CSV_RECORDS_SQL}) WHERE found_fields <> expected_fields
"""
