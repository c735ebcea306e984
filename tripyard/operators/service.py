"""Service performance metrics from the passenger feed: runs, loads, headways and running times.

A run is keyed by service day, line, scheduled start and scheduled end. A call is a run's visit to
one stop. The feed may report a call many times, so it is deduplicated before computing any metric.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import row_count
from tripyard.functions.values import is_finite, all_not_null, nan_to_null
from tripyard.operators.feeds import with_service_day
from tripyard.operators.relational import with_lower_median
from tripyard.scratch import materialize

RUN_KEY = ("operating_day", "line_id", "trip_departure", "trip_arrival")
CALL_KEY = (*RUN_KEY, "stop_id")
SEGMENT_KEY = ("from_stop_id", "to_stop_id")

BUNCHING_SECONDS = 120

# A call is on time if it is at most one minute early or five minutes late.
EARLY_SECONDS, LATE_SECONDS = 60, 300

# With fewer calls than this, the call being rated would dominate the stop's median travel time.
MIN_CALLS_TO_RATE = 3

MAX_WAIT_SECONDS = 3600


def calls(counts: DataFrame) -> DataFrame:
    """Deduplicate to one row per call, dropping null keys and taking the minimum of each metric."""
    return (
        with_service_day(counts)
        .filter(all_not_null(*CALL_KEY))
        .groupBy(*CALL_KEY)
        .agg(
            F.min("departure").cast("bigint").alias("departure"),
            F.min("arrival").cast("bigint").alias("arrival"),
            F.min(nan_to_null("passengers")).alias("passengers"),
            F.min("vehicle_seats").alias("vehicle_seats"),
        )
    )


def run_summary(counts: DataFrame) -> DataFrame:
    """Return each run's first and last stop, start delay, and maximum and mean passenger load."""
    departure = F.col("departure")

    def get_first_stop_by(sort_key: Column) -> Column:
        return F.min(F.when(all_not_null(sort_key), F.struct(sort_key, "stop_id")))[
            "stop_id"
        ]

    return (
        calls(counts)
        .groupBy(*RUN_KEY)
        .agg(
            row_count("stops"),
            get_first_stop_by(departure).alias("first_stop_id"),
            get_first_stop_by(-departure).alias("last_stop_id"),
            ((F.min(departure) - F.col("trip_departure")) / 60).alias(
                "start_delay_min"
            ),
            F.max("passengers").alias("max_passengers"),
            F.avg("passengers").alias("avg_passengers"),
        )
    )


def load_factors(counts: DataFrame) -> DataFrame:
    """Compute passengers per seat and calls over seated capacity, by line and scheduled hour."""
    passengers = F.col("passengers")
    seats = F.col("vehicle_seats")
    return (
        calls(counts)
        .filter(is_finite(passengers) & (passengers >= 0) & (seats > 0))
        .groupBy("line_id", _scheduled_hour())
        .agg(
            row_count("calls"),
            (F.sum(passengers) / F.sum(seats)).alias("load_factor"),
            F.count_if(passengers > seats).alias("crowded_calls"),
        )
    )


def headways(counts: DataFrame, bunching_seconds: int = BUNCHING_SECONDS) -> DataFrame:
    """Compute same-day headway statistics and the `bunched` count per line and stop.

    Calls in the same second are pre-aggregated and represent zero headways. Each window partition
    therefore holds at most one row per second of a service day, even for a heavily skewed stop.
    """
    stop_key = ("line_id", "stop_id")
    seconds = F.col("seconds")
    count = F.col("count")
    departures = (
        _timed_calls(counts).groupBy("operating_day", *stop_key, "departure").count()
    )
    stop_window = Window.partitionBy("operating_day", *stop_key).orderBy("departure")
    gaps = F.array(
        F.struct(F.col("gap").alias("seconds"), F.lit(1).alias("count")),
        F.struct(F.lit(0).alias("seconds"), (count - 1).alias("count")),
    )
    histogram = (
        departures.withColumn(
            "gap", F.col("departure") - F.lag("departure").over(stop_window)
        )
        .select(*stop_key, F.inline(gaps))
        .filter(all_not_null(seconds) & (count > 0))
        .groupBy(*stop_key, "seconds")
        .agg(F.sum(count).alias("count"))
    )
    return (
        with_lower_median(histogram, stop_key, "seconds")
        .groupBy(*stop_key)
        .agg(
            F.sum(count).alias("headways"),
            _mean_seconds().alias("avg_headway_sec"),
            F.min("median").alias("median_headway_sec"),
            F.sum(F.when(seconds < bunching_seconds, count).otherwise(0)).alias(
                "bunched"
            ),
        )
    )


def segment_times(counts: DataFrame) -> DataFrame:
    """Compute the traversal count and travel time statistics for each pair of consecutive stops.

    Each window partition holds the calls of one run, so at most one row per stop.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("departure", "stop_id")
    traversals = _timed_calls(counts).select(
        F.col("stop_id").alias("from_stop_id"),
        F.lead("stop_id").over(run_window).alias("to_stop_id"),
        (F.lead("departure").over(run_window) - F.col("departure")).alias("seconds"),
    )
    histogram = (
        traversals.filter(all_not_null("to_stop_id"))
        .groupBy(*SEGMENT_KEY, "seconds")
        .count()
    )
    return (
        with_lower_median(histogram, SEGMENT_KEY, "seconds")
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.sum("count").alias("traversals"),
            F.min("seconds").alias("min_sec"),
            F.min("median").alias("median_sec"),
            _mean_seconds().alias("avg_sec"),
            F.max("seconds").alias("max_sec"),
        )
    )


def punctuality(
    counts: DataFrame,
    early_seconds: int = EARLY_SECONDS,
    late_seconds: int = LATE_SECONDS,
) -> DataFrame:
    """Count early and late calls per line against a timetable inferred from the feed.

    The feed has no per-stop schedule. A call is expected at the run's scheduled start plus the
    median travel time from the first stop for that line and hour, so a late start carries through
    to later stops. Calls with too few samples for a reliable median are counted as `unrated_calls`
    and excluded from `on_time_rate`.
    """
    departure = F.col("departure")
    count = F.col("count")
    first_call = F.min(F.struct(departure, "stop_id")).over(
        Window.partitionBy(*RUN_KEY)
    )
    baseline_key = ["line_id", "first_stop_id", "stop_id", "hour"]
    histogram = (
        _timed_calls(counts)
        .withColumn("first", first_call)
        .groupBy(
            "line_id",
            F.col("first.stop_id").alias("first_stop_id"),
            "stop_id",
            _scheduled_hour(),
            (departure - F.col("first.departure")).alias("riding"),
            (departure - F.col("trip_departure")).alias("since_start"),
        )
        .count()
        .withColumn(
            "rated",
            F.sum(count).over(Window.partitionBy(*baseline_key)) >= MIN_CALLS_TO_RATE,
        )
    )
    delay = F.when(F.col("rated"), F.col("since_start") - F.col("median"))

    def count_calls_if(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    on_time_count = count_calls_if(delay.between(-early_seconds, late_seconds))
    return (
        with_lower_median(histogram, baseline_key, "riding")
        .groupBy("line_id")
        .agg(
            F.sum(count).alias("calls"),
            count_calls_if(delay < -early_seconds).alias("early_calls"),
            count_calls_if(delay > late_seconds).alias("late_calls"),
            count_calls_if(~F.col("rated")).alias("unrated_calls"),
            F.try_divide(on_time_count, count_calls_if(F.col("rated"))).alias(
                "on_time_rate"
            ),
        )
    )


def ridership(counts: DataFrame) -> DataFrame:
    """Estimate boardings and alightings per line and stop from changes in passenger load.

    Assumes a vehicle starts empty and everyone alights at its last counted call. Only the net
    change at a stop is visible. Each window partition holds one run, so at most one row per stop.
    """
    on_board = F.col("passengers")
    run_window = Window.partitionBy(*RUN_KEY).orderBy("departure", "stop_id")
    load_change = on_board - F.lag(on_board, 1, 0.0).over(run_window)
    final_alightings = F.when(
        F.isnull(F.lead(on_board).over(run_window)), on_board
    ).otherwise(0.0)
    return (
        calls(counts)
        .filter(all_not_null("departure") & is_finite(on_board) & (on_board >= 0))
        .withColumn("boardings", F.greatest(load_change, F.lit(0.0)))
        .withColumn(
            "alightings", F.greatest(F.lit(0.0), -load_change) + final_alightings
        )
        .groupBy("line_id", "stop_id")
        .agg(
            row_count("calls"),
            *(F.sum(name).alias(name) for name in ("boardings", "alightings")),
            F.avg(on_board).alias("avg_on_board"),
        )
    )


def transfer_waits(counts: DataFrame, max_wait: int = MAX_WAIT_SECONDS) -> DataFrame:
    """Compute the number of connections and the mean transfer wait per stop and pair of lines.

    An arrival connects to the other line's first departure within `max_wait` seconds, even across
    service days. To avoid joining every arrival to every departure, time is binned into slots of
    that length. Each arrival is replicated once per line departing in its slot or the next, and a
    window partitioned by stop, line and slot finds the departure. Calls in the same second are
    pre-aggregated.
    """

    def to_epoch_seconds(time_col: str) -> Column:
        return (
            F.unix_date("operating_day").cast("bigint") * 86_400 + F.col(time_col)
        ).alias("at")

    arrival_key = ["stop_id", "from_line_id"]
    departure_key = ["stop_id", "to_line_id", "slot"]
    calls_df = materialize(calls(counts))
    slot = F.floor(F.col("at") / max_wait)
    arrivals = (
        calls_df.filter(all_not_null("arrival"))
        .groupBy(
            "stop_id",
            F.col("line_id").alias("from_line_id"),
            to_epoch_seconds("arrival"),
        )
        .count()
        .withColumn("slot", slot)
    )
    departures = (
        calls_df.filter(all_not_null("departure"))
        .select(
            "stop_id",
            F.col("line_id").alias("to_line_id"),
            to_epoch_seconds("departure"),
        )
        .distinct()
        .select(
            "*",
            F.col("at").alias("leaves"),
            F.explode(F.array(slot - 1, slot)).alias("slot"),
        )
    )
    desc_window = Window.partitionBy(*departure_key).orderBy(
        F.desc("at"), F.desc_nulls_last("leaves")
    )
    connections = (
        arrivals.join(departures.select(*departure_key).distinct(), ["stop_id", "slot"])
        .filter("from_line_id <> to_line_id")
        .unionByName(departures, allowMissingColumns=True)
        .withColumn("seconds", F.min("leaves").over(desc_window) - F.col("at"))
        .filter(all_not_null("count") & (F.col("seconds") <= max_wait))
        .groupBy(*arrival_key, "to_line_id")
        .agg(F.sum("count").alias("connections"), _mean_seconds().alias("avg_wait_sec"))
    )
    arrival_totals = arrivals.groupBy(*arrival_key).agg(
        F.sum("count").alias("arrivals")
    )
    return connections.join(arrival_totals, arrival_key).select(
        *arrival_key, "to_line_id", "arrivals", "connections", "avg_wait_sec"
    )


def dwell_times(counts: DataFrame) -> DataFrame:
    """Compute dwell time statistics per stop, excluding calls that depart before they arrive."""
    dwell_time = (F.col("departure") - F.col("arrival")).alias("seconds")
    histogram = (
        calls(counts).filter(dwell_time >= 0).groupBy("stop_id", dwell_time).count()
    )
    return (
        with_lower_median(histogram, ["stop_id"], "seconds")
        .groupBy("stop_id")
        .agg(
            F.sum("count").alias("calls"),
            _mean_seconds().alias("avg_dwell_sec"),
            F.min("median").alias("median_dwell_sec"),
            F.max("seconds").alias("max_dwell_sec"),
        )
    )


def peak_vehicles(counts: DataFrame) -> DataFrame:
    """Find the feed's peak number of concurrent scheduled runs and its start, per line and day.

    Uses a sweep line instead of a self-join: starts and ends are netted per second and accumulated
    over the day, so a run that ends frees its vehicle for one that starts in the same second.
    """
    runs = (
        with_service_day(counts)
        .filter(all_not_null(*RUN_KEY))
        .select(*RUN_KEY)
        .distinct()
    )
    vehicle_deltas = F.create_map("trip_departure", F.lit(1), "trip_arrival", F.lit(-1))
    line_day_key = ("operating_day", "line_id")
    cumulative_window = Window.partitionBy(*line_day_key).orderBy("second")
    return (
        runs.filter("trip_arrival > trip_departure")
        .select(*line_day_key, F.explode(vehicle_deltas).alias("second", "change"))
        .groupBy(*line_day_key, "second")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumn("running", F.sum("net").over(cumulative_window))
        .groupBy(*line_day_key)
        .agg(
            F.sum("starts").alias("runs"),
            F.max("running").alias("peak_vehicles"),
            F.min_by("second", F.struct(-F.col("running"), "second")).alias(
                "peak_from_sec"
            ),
        )
    )


def _scheduled_hour() -> Column:
    return (
        F.pmod(F.floor(F.col("trip_departure") / 3600), F.lit(24))
        .cast("int")
        .alias("hour")
    )


def _timed_calls(counts: DataFrame) -> DataFrame:
    return calls(counts.filter(all_not_null("departure")))


def _mean_seconds() -> Column:
    return F.sum(F.col("seconds").cast("double") * F.col("count")) / F.sum("count")
