"""Queries on vehicle runs, stops and the transit network derived from the passenger feed."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import network, service
from tripyard.plans import sql_terms as sql
from tripyard.plans.feeds import COUNTS_BY_SERVICE_DAY_SQL
from tripyard.sources.tables import read_table

_RUN = "operating_day, line_id, trip_departure, trip_arrival"
_SCHEDULED_HOUR = "((floor(trip_departure / 3600) % 24 + 24) % 24)::INT"
_LOWER_MEDIAN = "list(taken ORDER BY taken)[(count(*) + 1) // 2]"

CALLS_SQL = f"""
SELECT {_RUN}, stop_id, min(departure)::BIGINT AS departure, min(vehicle_seats) AS vehicle_seats,
    min(arrival)::BIGINT AS arrival,
    min(passengers) FILTER (WHERE NOT isnan(passengers)) AS passengers
FROM ({COUNTS_BY_SERVICE_DAY_SQL})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in service.CALL_KEY)}
GROUP BY ALL
"""


def _read_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passenger_counts")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle run with its first and last stops, start delay and peak load."""
    return service.run_summary(_read_passenger_counts(spark, data_dir))


RUN_SUMMARY_SQL = f"""
SELECT {_RUN}, count(*) AS stops,
    first(stop_id ORDER BY departure, stop_id) FILTER (WHERE departure IS NOT NULL)
        AS first_stop_id,
    first(stop_id ORDER BY departure DESC, stop_id) FILTER (WHERE departure IS NOT NULL)
        AS last_stop_id,
    (min(departure) - trip_departure) / 60 AS start_delay_min,
    max(passengers) AS max_passengers, avg(passengers) AS avg_passengers
FROM ({CALLS_SQL}) GROUP BY {_RUN}
"""


def line_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load factor and count stop calls over seating capacity, by line and hour."""
    return service.load_factors(_read_passenger_counts(spark, data_dir))


LINE_LOAD_FACTOR_SQL = f"""
SELECT line_id, {_SCHEDULED_HOUR} AS hour, count(*) AS calls,
    sum(passengers) / sum(vehicle_seats) AS load_factor,
    {sql.count_if("passengers > vehicle_seats")} AS crowded_calls
FROM ({CALLS_SQL})
WHERE isfinite(passengers) AND passengers >= 0 AND vehicle_seats > 0 GROUP BY ALL
"""


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway statistics and vehicle bunching counts by line and stop."""
    return service.headways(_read_passenger_counts(spark, data_dir))


STOP_HEADWAYS_SQL = f"""
SELECT line_id, stop_id, count(*) AS headways, avg(taken) AS avg_headway_sec,
    {_LOWER_MEDIAN} AS median_headway_sec, {sql.count_if("taken < 120")} AS bunched
FROM (
    SELECT *, departure - lag(departure)
        OVER (PARTITION BY operating_day, line_id, stop_id ORDER BY departure) AS taken
    FROM ({CALLS_SQL}) WHERE departure IS NOT NULL)
WHERE taken IS NOT NULL GROUP BY line_id, stop_id
"""


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between consecutive stops to identify slow segments."""
    return service.segment_times(_read_passenger_counts(spark, data_dir))


SEGMENT_RUN_TIMES_SQL = f"""
SELECT from_stop_id, to_stop_id, count(*) AS traversals, min(taken) AS min_sec,
    {_LOWER_MEDIAN} AS median_sec, avg(taken) AS avg_sec, max(taken) AS max_sec
FROM (
    SELECT lag(stop_id) OVER run AS from_stop_id, stop_id AS to_stop_id,
        departure - lag(departure) OVER run AS taken
    FROM ({CALLS_SQL}) WHERE departure IS NOT NULL
    WINDOW run AS (PARTITION BY {_RUN} ORDER BY departure, stop_id))
WHERE from_stop_id IS NOT NULL GROUP BY from_stop_id, to_stop_id
"""


def line_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time departure performance per line, adjusted for typical travel time."""
    return service.punctuality(_read_passenger_counts(spark, data_dir))


LINE_PUNCTUALITY_SQL = f"""
WITH timed AS (
    SELECT *, {_SCHEDULED_HOUR} AS hour, first(stop_id) OVER run AS first_stop,
        departure - first(departure) OVER run AS taken
    FROM ({CALLS_SQL}) WHERE departure IS NOT NULL
    WINDOW run AS (PARTITION BY {_RUN} ORDER BY departure, stop_id)),
usual AS (
    SELECT line_id, first_stop, stop_id, hour, {_LOWER_MEDIAN} AS riding
    FROM timed GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3)
SELECT line_id, count(*) AS calls,
    {sql.count_if("departure < trip_departure + riding - 60")} AS early_calls,
    {sql.count_if("departure > trip_departure + riding + 300")} AS late_calls,
    calls - count(riding) AS unrated_calls,
    1 - (early_calls + late_calls) / nullif(count(riding), 0) AS on_time_rate
FROM timed LEFT JOIN usual USING (line_id, first_stop, stop_id, hour)
GROUP BY line_id
"""


def stop_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boardings and alightings by line and stop."""
    return service.ridership(_read_passenger_counts(spark, data_dir))


STOP_RIDERSHIP_SQL = f"""
SELECT line_id, stop_id, count(*) AS calls, sum(greatest(passengers - before, 0)) AS boardings,
    sum(greatest(before - passengers, 0) + CASE WHEN ends THEN passengers ELSE 0 END) AS alightings,
    avg(passengers) AS avg_on_board
FROM (
    SELECT *, lag(passengers, 1, 0) OVER run AS before, lead(stop_id) OVER run IS NULL AS ends
    FROM ({CALLS_SQL}) WHERE departure IS NOT NULL AND isfinite(passengers) AND passengers >= 0
    WINDOW run AS (PARTITION BY {_RUN} ORDER BY departure, stop_id))
GROUP BY line_id, stop_id
"""


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connection counts and mean transfer wait times between lines at each stop."""
    return service.transfer_waits(_read_passenger_counts(spark, data_dir))


TRANSFER_WAITS_SQL = f"""
WITH moments AS MATERIALIZED (
    SELECT row_number() OVER () AS call_no, stop_id, line_id,
        epoch(operating_day) + arrival AS comes, epoch(operating_day) + departure AS goes,
        count(arrival) OVER (PARTITION BY stop_id, line_id) AS arrivals
    FROM ({CALLS_SQL}))
SELECT stop_id, from_line_id, to_line_id, arrivals, count(*) AS connections,
    avg(waited) AS avg_wait_sec
FROM (
    SELECT a.call_no, stop_id, a.line_id AS from_line_id, b.line_id AS to_line_id, a.arrivals,
        min(b.goes - a.comes) AS waited
    FROM moments a JOIN moments b USING (stop_id)
    WHERE a.line_id <> b.line_id AND b.goes BETWEEN a.comes AND a.comes + 3600 GROUP BY ALL)
GROUP BY ALL
"""


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times per stop to distinguish boarding delays from traffic delays."""
    return service.dwell_times(_read_passenger_counts(spark, data_dir))


STOP_DWELL_TIMES_SQL = f"""
SELECT stop_id, count(*) AS calls, avg(taken) AS avg_dwell_sec,
    {_LOWER_MEDIAN} AS median_dwell_sec, max(taken) AS max_dwell_sec
FROM (SELECT *, departure - arrival AS taken FROM ({CALLS_SQL})) WHERE taken >= 0 GROUP BY stop_id
"""


def line_peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs in the passenger feed, by line and day."""
    return service.peak_vehicles(_read_passenger_counts(spark, data_dir))


LINE_PEAK_VEHICLES_SQL = f"""
WITH scheduled AS (
    SELECT DISTINCT {_RUN} FROM ({COUNTS_BY_SERVICE_DAY_SQL}) WHERE trip_arrival > trip_departure)
SELECT operating_day, line_id, count(*) AS runs, max(under_way) AS peak_vehicles,
    first(trip_departure ORDER BY under_way DESC, trip_departure) AS peak_from_sec
FROM (
    SELECT one.*, count(*) AS under_way
    FROM scheduled one JOIN scheduled other USING (operating_day, line_id)
    WHERE other.trip_departure <= one.trip_departure AND one.trip_departure < other.trip_arrival
    GROUP BY ALL)
GROUP BY operating_day, line_id
"""


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop network to identify isolated services."""
    return network.stop_components(_read_passenger_counts(spark, data_dir))


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the main interchange to each stop."""
    return network.rides_from_hub(_read_passenger_counts(spark, data_dir))


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest stop, using observed segment times."""
    return network.times_from_hub(segment_run_times(spark, data_dir))
