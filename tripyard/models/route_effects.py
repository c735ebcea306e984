"""Estimate route delays while controlling for hour and weekday effects.

A trip's delay is modelled as the overall mean plus one effect each for its route, hour and
weekday, fitted by ridge regression. Given the time effects, every route's effect has a closed
form. Substituting it into the normal equations leaves one equation per hour and weekday, 31 in all.
Spark aggregates their coefficients over trips and routes; the driver solves only that small system.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import row_count
from tripyard.functions.values import is_finite, all_not_null
from tripyard.operators.relational import literal_table
from tripyard.scratch import materialize

L2_PENALTY = 10.0
TIME_COLUMNS = ("hour", "day_of_week")


def adjusted_route_delays(trips: DataFrame, penalty: float = L2_PENALTY) -> DataFrame:
    """Return `trips`, the unadjusted `avg_delay_min` and `adjusted_delay_min` for each route.

    `penalty` is the L2 regularization strength, which shrinks low-volume routes towards the mean.
    Every observed hour and weekday value is a level with its own effect, even if out of range.
    """
    # Encode hours as even level ids and weekdays as odd ones.
    levels = F.array(
        *(
            F.col(name).cast("bigint") * 2 + parity
            for parity, name in enumerate(TIME_COLUMNS)
        )
    )
    group_totals = materialize(
        trips.filter(all_not_null("route_id", *TIME_COLUMNS) & is_finite("delay_min"))
        .groupBy("route_id", levels.alias("levels"))
        .agg(row_count("trips"), F.sum("delay_min").alias("delay_sum"))
    )
    overall_mean = (
        group_totals.agg(F.sum("delay_sum") / F.sum("trips")).first()[0] or 0.0
    )
    group_totals = group_totals.withColumn(
        "excess", F.col("delay_sum") - overall_mean * F.col("trips")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("trips", "delay_sum", "excess"))
    routes = (
        group_totals.groupBy("route_id")
        .agg(*sum_exprs)
        .withColumn("inertia", F.col("trips") + penalty)
    )
    by_level = group_totals.withColumn("level", F.explode("levels"))
    exposures = by_level.groupBy("route_id", "level").agg(
        F.sum("trips").alias("exposure")
    )

    time_contributions = (
        exposures.join(_fit_time_effects(by_level, exposures, routes, penalty), "level")
        .groupBy("route_id")
        .agg(F.sum(F.col("exposure") * F.col("effect")).alias("due_to_time"))
    )
    route_effect = (F.col("excess") - F.col("due_to_time")) / F.col("inertia")
    return routes.join(time_contributions, "route_id").select(
        "route_id",
        "trips",
        (F.col("delay_sum") / F.col("trips")).alias("avg_delay_min"),
        (overall_mean + route_effect).alias("adjusted_delay_min"),
    )


def _fit_time_effects(
    by_level: DataFrame, exposures: DataFrame, routes: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the `effect` of each `level`. A null `other` marks a right-hand side term."""
    trip_terms = by_level.selectExpr(
        "level", "stack(3, levels[0], trips * 1D, levels[1], trips * 1D, NULL, excess)"
    )
    route_terms = exposures.selectExpr(
        "route_id", "level AS other", "exposure * 1D AS amount"
    ).union(routes.selectExpr("route_id", "NULL", "excess"))
    route_corrections = (
        exposures.join(routes, "route_id")
        .join(route_terms, "route_id")
        .selectExpr("level", "other", "-exposure * amount / inertia")
    )
    terms = trip_terms.toDF("level", "other", "amount").union(route_corrections)
    matrix_entries = terms.groupBy("level", "other").agg(F.sum("amount")).toArrow()
    row_levels, col_levels, values = (
        column.to_numpy() for column in matrix_entries.columns
    )

    levels = np.unique(row_levels)
    augmented_matrix = np.zeros((len(levels), len(levels) + 1))
    augmented_matrix[
        np.searchsorted(levels, row_levels), np.searchsorted(levels, col_levels)
    ] = values
    effects = np.linalg.solve(
        augmented_matrix[:, :-1] + penalty * np.eye(len(levels)),
        augmented_matrix[:, -1],
    )
    rows = list(zip(levels.tolist(), effects.tolist()))
    return literal_table(
        routes.sparkSession, rows, {"level": "bigint", "effect": "double"}
    )
