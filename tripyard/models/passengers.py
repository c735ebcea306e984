"""Impute missing passenger counts and forecast passenger demand."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.clock import iso_weekday
from tripyard.functions.measures import row_count
from tripyard.functions.values import finite, all_not_null
from tripyard.models.features import is_weekend
from tripyard.operators.relational import join_lookup
from tripyard.scratch import materialize

LOAD_FACTORS = ("time_slot", "route_id", "stage")

# Each factor is smoothed with a prior of this many average trips, which stabilizes rare values.
PRIOR_TRIPS = 5.0

# A run is bucketed into tenths of its scheduled duration; very late stop calls share the last stage.
STAGES_PER_RUN, LAST_STAGE = 10, 12


def estimate_counts(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `estimated_passengers` to `trips`, learned from the counts in `training`.

    The estimate is the mean load times one factor each for time of day, route and stage of the
    run. Factors are fitted sequentially on pre-aggregated totals, each to the residual of the
    previous ones. Values not seen in training get a factor of one.
    """
    group_totals = materialize(
        _with_load_factors(training)
        .groupBy(*LOAD_FACTORS)
        .agg(
            row_count("trips"),
            F.sum(F.greatest("passenger_count", F.lit(0))).alias("seen"),
        )
    )
    mean_load = group_totals.agg(F.sum("seen") / F.sum("trips")).first()[0] or 0.0
    prior = PRIOR_TRIPS * mean_load
    group_totals = group_totals.withColumn("expected", F.col("trips") * mean_load)
    estimated = _with_load_factors(trips).withColumn("expected", F.lit(mean_load))
    for name in LOAD_FACTORS:
        ratio = F.try_divide(F.sum("seen") + prior, F.sum("expected") + prior)
        factors = materialize(group_totals.groupBy(name).agg(ratio.alias("factor")))
        group_totals = _apply_factor(group_totals, factors, name)
        estimated = _apply_factor(estimated, factors, name)
    return estimated.select(
        *trips.columns, F.col("expected").alias("estimated_passengers")
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Return total `passengers` for each route, day and hour that has trips."""
    group_keys = ("route_id", "operating_day", "hour")
    passengers = F.coalesce(F.sum("passenger_count"), F.lit(0)).alias("passengers")
    return trips.filter(all_not_null(*group_keys)).groupBy(*group_keys).agg(passengers)


def forecast_demand(
    demand: DataFrame, first_day: date, last_day: date, days: int
) -> DataFrame:
    """Return hourly `forecast_passengers` for the `days` following an `hourly_demand` history.

    Hourly demand on a single route is too noisy to extrapolate, so a weekly baseline is computed
    for the whole network and allocated by each route's share of historical passengers.
    """
    history = demand.filter(
        F.col("operating_day").between(first_day, last_day)
    ).withColumns(
        {
            "passengers": F.greatest("passengers", F.lit(0)),
            "day_of_week": iso_weekday("operating_day"),
        }
    )
    network_total = history.agg(F.sum("passengers")).first()[0]
    route_shares = history.groupBy("route_id").agg(
        F.try_divide(F.sum("passengers"), F.lit(network_total)).alias("share")
    )
    forecast_dates = F.sequence(
        F.lit(last_day + timedelta(1)), F.lit(last_day + timedelta(days))
    )
    slots = (
        route_shares.withColumn("operating_day", F.explode(forecast_dates))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("day_of_week", iso_weekday("operating_day"))
    )
    forecast = F.coalesce(F.col("share") * F.col("usual"), F.lit(0.0))
    baseline = F.broadcast(_weekly_baseline(history, first_day, last_day))
    return slots.join(baseline, ["day_of_week", "hour"], "left").select(
        "route_id", "operating_day", "hour", forecast.alias("forecast_passengers")
    )


def _weekly_baseline(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return network-wide baseline passengers (`usual`) per weekday and hour, at most 168 rows.

    Each weekday has its own volume. The hourly profile is pooled over workdays or weekends.
    """
    day_offsets = range((last_day - first_day).days + 1)
    weekday_counts = Counter(
        (first_day + timedelta(offset)).isoweekday() for offset in day_offsets
    )
    num_days = F.element_at(
        F.lit([weekday_counts[day] for day in range(1, 8)]), F.col("day_of_week")
    )

    def sum_passengers_by(*keys: str) -> Column:
        return F.sum("passengers").over(Window.partitionBy(is_weekend(), *keys))

    hourly_share = F.try_divide(sum_passengers_by("hour"), sum_passengers_by())
    return (
        history.groupBy("day_of_week", "hour")
        .agg(F.sum("passengers").alias("passengers"))
        .withColumn("usual", sum_passengers_by("day_of_week") / num_days * hourly_share)
        .drop("passengers")
    )


def _with_load_factors(trips: DataFrame) -> DataFrame:
    """Add `time_slot` and `stage`. Delay is measured from the run's start, so it gives progress."""
    progress = finite(F.try_divide("delay_min", "duration_min"))
    stage = F.floor(F.least(progress * STAGES_PER_RUN, F.lit(LAST_STAGE)))
    return trips.withColumns(
        {
            "time_slot": F.format_string("%s %s", "hour", is_weekend()),
            "stage": F.when(progress >= 0, stage).otherwise(-1),
        }
    )


def _apply_factor(df: DataFrame, factors: DataFrame, join_key: str) -> DataFrame:
    scaled = F.col("expected") * F.coalesce("factor", F.lit(1.0))
    return (
        join_lookup(df, factors, [join_key])
        .withColumn("expected", scaled)
        .drop("factor")
    )
