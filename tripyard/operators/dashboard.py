"""Demand aggregations and lookup joins for the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import (
    avg_delay,
    delay_totals,
    row_count,
    total_passengers,
)
from tripyard.functions.values import all_not_null
from tripyard.operators.relational import join_lookup
from tripyard.scratch import materialize

# Aliases for the `daily_summary` columns when they are joined onto trips.
DAILY_METRIC_ALIASES = {
    "total_trips": "day_trips",
    "total_passengers": "day_passengers",
    "peak_hour": "day_peak_hour",
    "avg_delay_min": "day_avg_delay_min",
    "weather_condition": "day_weather",
}

ROLLUP_FILTERS = {
    "by_route": "route_id",
    "by_weekday": "day_of_week",
    "by_hour": "hour",
}


def headline_figures(trips: DataFrame) -> DataFrame:
    """Return a single row with total trip and passenger counts."""
    return trips.agg(row_count("trip_count"), total_passengers())


def daily_demand(trips: DataFrame) -> DataFrame:
    """Return trip and passenger counts per day."""
    return trips.groupBy("operating_day").agg(
        row_count("trip_count"), total_passengers()
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trips and passenger load by hour of day and the stored peak-hour flag."""
    return trips.groupBy("hour", "is_peak_hour").agg(
        row_count("trip_count"),
        total_passengers(),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def daily_summary(trips: DataFrame) -> DataFrame:
    """Return each day's trips, passengers, peak hour, mean delay and most common weather.

    Ties resolve to the lowest value. Grouping sets count trips by hour and by weather in one scan.
    """
    day, by_hour = "operating_day", F.col("by_hour")
    counts = (
        _subtotals(trips, day, "hour", "weather_main")
        .groupingSets(
            [[day, "hour"], [day, "weather_main"]], day, "hour", "weather_main"
        )
        .agg((F.grouping("hour") == 0).alias("by_hour"), *_summed_subtotals())
    )

    def daily_total(name: str) -> Column:
        return F.sum(F.when(by_hour, F.col(name)))

    def most_common(name: str) -> Column:
        return F.min(F.when(all_not_null(name), F.struct(-F.col("trips"), name)))[name]

    return counts.groupBy(day).agg(
        daily_total("trips").alias("total_trips"),
        daily_total("total_passengers").alias("total_passengers"),
        most_common("hour").alias("peak_hour"),
        F.try_divide(daily_total("delay_sum"), daily_total("delay_count")).alias(
            "avg_delay_min"
        ),
        most_common("weather_main").alias("weather_condition"),
    )


def demand_rollup(trips: DataFrame) -> DataFrame:
    """Return totals for every combination of route, weekday and hour, including the grand total.

    The `by_` flags distinguish a rolled-up dimension from a null in the data. The cube runs over
    pre-aggregated subtotals to avoid expanding every trip into eight grouping sets.
    """
    dimensions = ROLLUP_FILTERS.values()
    grouping_flags = (
        (F.grouping(name) == 0).alias(flag) for flag, name in ROLLUP_FILTERS.items()
    )
    return (
        _subtotals(trips, *dimensions)
        .cube(*dimensions)
        .agg(*grouping_flags, *_summed_subtotals())
        .withColumn("avg_delay_min", F.try_divide("delay_sum", "delay_count"))
        .select(
            *ROLLUP_FILTERS, *dimensions, "trips", "total_passengers", "avg_delay_min"
        )
    )


def with_route(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `route_known` and `route_name`. Duplicate routes use the name that sorts first."""
    route_names = routes.groupBy("route_id").agg(
        F.lit(True).alias("route_known"), F.min("route_name").alias("route_name")
    )
    return join_lookup(df, route_names, ["route_id"]).fillna({"route_known": False})


def with_daily_metrics(trips: DataFrame) -> DataFrame:
    """Join the `daily_summary` metrics onto each trip; they are null if `operating_day` is null."""
    daily_metrics = materialize(
        daily_summary(trips).withColumnsRenamed(DAILY_METRIC_ALIASES)
    )
    return join_lookup(trips, daily_metrics, ["operating_day"])


def route_performance(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return trips, passengers, mean delay and name (if known) for every route that has trips."""
    route_metrics = (
        trips.filter(all_not_null("route_id"))
        .groupBy("route_id")
        .agg(row_count("trips"), total_passengers(), avg_delay())
    )
    route_names = routes.groupBy("route_id").agg(
        F.min("route_name").alias("route_name")
    )
    return route_names.join(route_metrics, "route_id", "right")


def _subtotals(trips: DataFrame, *keys: str) -> DataFrame:
    return trips.groupBy(*keys).agg(
        row_count("trips"), total_passengers(), *delay_totals()
    )


def _summed_subtotals() -> list[Column]:
    metric_cols = ("trips", "total_passengers", "delay_sum", "delay_count")
    return [F.sum(name).alias(name) for name in metric_cols]
