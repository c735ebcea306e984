"""Aggregate expressions shared across reports for consistent handling of missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.values import nan_to_null


def row_count(name: str) -> Column:
    """Return the row count, aliased to the given name."""
    return F.count("*").alias(name)


def mean(column: Column | str) -> Column:
    """Return the mean, ignoring null and NaN values."""
    return F.avg(nan_to_null(column))


def avg_delay() -> Column:
    """Return the mean delay as `avg_delay_min`, ignoring missing values."""
    return mean("delay_min").alias("avg_delay_min")


def total_passengers() -> Column:
    """Sum passenger counts as `total_passengers`, defaulting to zero if no row has a count."""
    return F.coalesce(F.sum("passenger_count"), F.lit(0)).alias("total_passengers")


def count_trips_delayed_by(reason: str) -> Column:
    """Count the trips with the given delay reason."""
    return F.count_if(F.col("delay_reason") == reason)


def delay_totals() -> list[Column]:
    """Return `delay_sum` and `delay_count`, partial aggregates for merging means across groups."""
    delay = nan_to_null("delay_min")
    return [F.sum(delay).alias("delay_sum"), F.count(delay).alias("delay_count")]
