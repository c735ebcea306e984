"""Delay metrics by route, time and weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import (
    avg_delay,
    delay_totals,
    row_count,
    count_trips_delayed_by,
)
from tripyard.functions.values import is_finite, all_not_null
from tripyard.functions.weather import TRAFFIC_DELAY, WEATHER_DELAY, is_bad_weather

DIMENSIONS = {"route": "route_id", "hour": "hour", "weather": "weather_main"}


def by_dimension(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean delay separately by route, hour and weather in a single scan."""
    columns = DIMENSIONS.values()
    label = F.coalesce(
        *(F.when(F.grouping(name) == 0, key) for key, name in DIMENSIONS.items())
    )
    value = F.coalesce(*(F.col(name).cast("string") for name in columns))
    return (
        trips.groupingSets([[name] for name in columns], *columns)
        .agg(label.alias("dimension"), row_count("trips"), avg_delay())
        .select("dimension", value.alias("dimension_value"), "trips", "avg_delay_min")
    )


def route_causes(trips: DataFrame) -> DataFrame:
    """Return each route's mean delay and counts of trips delayed by weather and by traffic."""
    return (
        trips.filter(all_not_null("route_id"))
        .groupBy("route_id")
        .agg(
            row_count("trips"),
            avg_delay(),
            count_trips_delayed_by(WEATHER_DELAY).alias("weather_trips"),
            count_trips_delayed_by(TRAFFIC_DELAY).alias("traffic_trips"),
        )
    )


def on_time_by_weather(trips: DataFrame) -> DataFrame:
    """Return the share of trips with exactly zero delay for each weather condition."""
    return (
        trips.groupBy("weather_main")
        .agg(
            row_count("trips"),
            F.count_if(F.col("delay_min") == 0).alias("on_time_trips"),
        )
        .withColumn("on_time_rate", F.col("on_time_trips") / F.col("trips"))
    )


def weather_lift(trips: DataFrame) -> DataFrame:
    """Compute the extra mean delay in bad weather, per source and hour to control for rush hours."""
    bad_weather = is_bad_weather()
    delay = F.col("delay_min")
    return (
        trips.filter(all_not_null("hour", "weather_main") & is_finite(delay))
        .groupBy("source", "hour")
        .agg(
            F.count_if(bad_weather).alias("bad_trips"),
            F.count_if(~bad_weather).alias("fair_trips"),
            F.avg(F.when(bad_weather, delay)).alias("bad_avg_delay_min"),
            F.avg(F.when(~bad_weather, delay)).alias("fair_avg_delay_min"),
        )
        .withColumn(
            "lift_min", F.col("bad_avg_delay_min") - F.col("fair_avg_delay_min")
        )
    )


def route_trend(trips: DataFrame) -> DataFrame:
    """Return each route's daily mean delay, 7-day rolling mean and daily mean a week earlier.

    Windows run over daily aggregates, so even the busiest route's partition has one row per day.
    """
    daily = (
        trips.filter(all_not_null("route_id", "operating_day"))
        .groupBy("route_id", "operating_day")
        .agg(row_count("trips"), *delay_totals())
        .withColumn("avg_delay_min", F.try_divide("delay_sum", "delay_count"))
        .withColumn("day_number", F.unix_date("operating_day"))
    )
    route_window = Window.partitionBy("route_id").orderBy("day_number")
    window_7d = route_window.rangeBetween(-6, 0)
    avg_delay_7d = F.try_divide(
        F.sum("delay_sum").over(window_7d), F.sum("delay_count").over(window_7d)
    )
    return daily.select(
        "route_id",
        "operating_day",
        "trips",
        "avg_delay_min",
        F.sum("trips").over(window_7d).alias("trips_7d"),
        avg_delay_7d.alias("avg_delay_7d_min"),
        F.max("avg_delay_min")
        .over(route_window.rangeBetween(-7, -7))
        .alias("week_ago_delay_min"),
    )


def worst_routes_per_week(
    trips: DataFrame, limit: int = 5, min_trips: int = 5
) -> DataFrame:
    """Return each week's top `limit` routes by mean delay, among those with at least `min_trips`.

    Means are compared at six decimals so that floating-point summation order cannot change a rank.
    """
    weekly = (
        trips.filter(all_not_null("route_id", "operating_day") & is_finite("delay_min"))
        .groupBy(F.trunc("operating_day", "week").alias("week_start"), "route_id")
        .agg(
            row_count("trips"),
            avg_delay(),
            (count_trips_delayed_by(WEATHER_DELAY) / F.count("*")).alias(
                "weather_share"
            ),
        )
        .filter(F.col("trips") >= min_trips)
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.round("avg_delay_min", 6).desc(), "route_id"
    )
    return (
        weekly.withColumn("delay_rank", F.row_number().over(rank_window))
        .filter(F.col("delay_rank") <= limit)
        .select(
            "week_start",
            "delay_rank",
            "route_id",
            "trips",
            "avg_delay_min",
            "weather_share",
        )
    )
