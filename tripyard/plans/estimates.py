"""Estimation, prediction and clustering queries. Predictions include the holdout actuals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.values import is_finite, is_positive, all_not_null
from tripyard.models import clusters, delay_risk, duration, passengers, route_effects
from tripyard.operators import sketches, trips
from tripyard.plans import feeds
from tripyard.plans.spatial import ORIGIN_DESTINATION_FLOWS_SQL
from tripyard.scratch import materialize
from tripyard.sources.tables import read_table, stored_trips


def _id_starts_with(*digits: str) -> Column:
    """Match id prefixes for an unbiased, deterministic split that keeps each id's rows together."""
    return F.substring("trip_id", 1, 1).isin(*digits)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delays per route, which the mean does not capture."""
    return sketches.delay_quantiles(stored_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips in the raw passenger feed per day, per month and overall."""
    return sketches.distinct_trips(read_table(spark, data_dir, "passenger_counts"))


def approx_busiest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination pairs that account for at least 0.5% of all GPS trips."""
    return sketches.busiest_flows(stored_trips(spark, data_dir))


APPROX_BUSIEST_FLOWS_SQL = f"""
SELECT from_lat, from_lon, to_lat, to_lon, trips AS approx_trips,
    (sum(trips) OVER ())::BIGINT AS total_trips
FROM ({ORIGIN_DESTINATION_FLOWS_SQL}) QUALIFY trips * 200 >= total_trips
"""


def predict_trip_duration(
    spark: SparkSession, data_dir: str, predict_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Train on earlier GPS trips; return predicted, baseline and actual durations of later ones."""
    cleaned = trips.clean(feeds.normalize_dated_trips(spark, data_dir))
    valid_trips = materialize(
        cleaned.filter(
            all_not_null("operating_day", "hour")
            & is_positive("distance_km", "duration_min")
        )
    )
    is_holdout = F.col("operating_day") >= predict_from
    predictions = duration.predict_durations(
        valid_trips.filter(~is_holdout), valid_trips.filter(is_holdout)
    )
    return predictions.select(
        "trip_id", "duration_min", "baseline_min", "predicted_min"
    )


def predict_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delay probability of holdout GPS trips and return it with the actual label."""
    valid_trips = (
        stored_trips(spark, data_dir)
        .filter(all_not_null("trip_id") & is_finite("distance_km", "delay_min"))
        .withColumn("delayed", F.col("delay_min") > 0)
    )
    is_holdout = _id_starts_with("0", "1", "2")
    predictions = delay_risk.predict_delay_risk(
        valid_trips.filter(~is_holdout), valid_trips.filter(is_holdout)
    )
    return predictions.select("trip_id", "delayed", "risk")


def route_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's delay, controlling for hour of day and weekday."""
    return route_effects.adjusted_route_delays(stored_trips(spark, data_dir))


def forecast_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    history: tuple[date, date] = (date(2024, 1, 1), date(2024, 4, 14)),
    days: int = 14,
) -> DataFrame:
    """Forecast hourly passengers per route, with actuals, over a default two-week horizon."""
    cleaned = trips.clean(feeds.normalize_passenger_trips(spark, data_dir))
    demand = materialize(passengers.hourly_demand(cleaned))
    join_keys = ["route_id", "operating_day", "hour"]
    actual = F.coalesce("passengers", F.lit(0)).alias("actual_passengers")
    forecast = passengers.forecast_demand(demand, *history, days)
    return forecast.join(demand, join_keys, "left").select(
        *join_keys, actual, "forecast_passengers"
    )


def impute_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger counts, plus a holdout set of known counts for evaluation."""
    valid_trips = stored_trips(spark, data_dir).filter(
        all_not_null("trip_id", "route_id")
    )
    should_impute = F.isnull("passenger_count") | _id_starts_with("0", "1")
    imputed = passengers.estimate_counts(
        valid_trips.filter(~should_impute), valid_trips.filter(should_impute)
    )
    return imputed.select(
        "trip_id", "route_id", "passenger_count", "estimated_passengers"
    )


def cluster_trip_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster GPS trip origins into eight demand centres."""
    return clusters.demand_centres(stored_trips(spark, data_dir))


def cluster_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four types by their hourly trip distribution."""
    return clusters.route_types(stored_trips(spark, data_dir))
