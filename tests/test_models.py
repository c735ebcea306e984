"""Test models for holdout accuracy, label leakage and handling of edge-case rows."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sql_rows,
    write_data_folder,
)
from tripyard import schemas
from tripyard.models import delay_risk, duration, passengers
from tripyard.plans import estimates, feeds
from tripyard.sources.tables import stored_trips

CLEAN_STOP_EVENTS_SQL = f"""(
    FROM ({feeds.build_cleaning_sql(feeds.NORMALIZE_PASSENGER_TRIPS_SQL)})
    WHERE route_id IS NOT NULL AND hour IS NOT NULL)"""
HISTORY_FILTER = "operating_day BETWEEN '2024-01-01' AND '2024-04-14'"


def assert_all_between(df, column, low, high):
    assert all(
        math.isfinite(value) and low <= value <= high
        for (value,) in collect_sorted_rows(df, column)
    )


def test_predicts_duration_for_every_holdout_trip(spark, data_dir):
    predictions_df = estimates.predict_trip_duration(spark, data_dir)
    holdout_sql = f"""
    SELECT trip_id, duration_min, distance_km / 25 * 60
    FROM ({feeds.build_cleaning_sql(feeds.NORMALIZE_DATED_TRIPS_SQL)})
    WHERE operating_day >= '2024-04-01' AND distance_km > 0 AND duration_min > 0"""
    assert_same_rows(
        predictions_df.drop("predicted_min"), sql_rows(data_dir, holdout_sql)
    )
    assert_all_between(predictions_df, "predicted_min", 0, math.inf)


def test_duration_model_beats_fixed_speed_baseline(spark, sample_dir):
    trips_pdf = estimates.predict_trip_duration(spark, sample_dir).toPandas()
    mae = (
        trips_pdf[["predicted_min", "baseline_min"]]
        .sub(trips_pdf.duration_min, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_min <= 0.85 * mae.baseline_min


def test_predicts_delay_risk_for_every_holdout_trip(spark, data_dir):
    predictions_df = estimates.predict_delay_risk(spark, data_dir)
    holdout_sql = """SELECT trip_id, delay_min > 0 FROM stored_trips
    WHERE trip_id[1] IN ('0', '1', '2') AND isfinite(distance_km) AND isfinite(delay_min)"""
    assert_same_rows(predictions_df.drop("risk"), sql_rows(data_dir, holdout_sql))
    assert_all_between(predictions_df, "risk", 0, 1)


def test_delay_risk_meets_minimum_auc(spark, sample_dir):
    trips_pdf = estimates.predict_delay_risk(spark, sample_dir).toPandas()
    risk_diffs = np.subtract.outer(
        trips_pdf.risk[trips_pdf.delayed].values,
        trips_pdf.risk[~trips_pdf.delayed].values,
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.75


@pytest.mark.parametrize("delayed", [True, False])
def test_delay_risk_handles_single_class_training_data(spark, delayed):
    rows = [
        {"distance_km": 3.0, "hour": hour, "delayed": delayed} for hour in (7, None)
    ]
    trips_df = make_df(spark, {**schemas.TRIPS, "delayed": "boolean"}, rows)
    assert_same_rows(
        delay_risk.predict_delay_risk(trips_df, trips_df)[["risk"]],
        [(float(delayed),)] * 2,
    )


def test_imputes_every_missing_or_holdout_passenger_count(spark, data_dir):
    imputed_df = estimates.impute_passenger_counts(spark, data_dir)
    expected_sql = """SELECT trip_id, route_id, passenger_count FROM stored_trips
    WHERE trip_id IS NOT NULL AND route_id IS NOT NULL
        AND (passenger_count IS NULL OR trip_id[1] IN ('0', '1'))"""
    assert_same_rows(
        imputed_df.drop("estimated_passengers"), sql_rows(data_dir, expected_sql)
    )
    assert_all_between(imputed_df, "estimated_passengers", 0, math.inf)


def test_imputed_counts_beat_mean_baseline(spark, large_dir):
    trips_pdf = estimates.impute_passenger_counts(spark, large_dir).toPandas().dropna()
    rmse = np.sqrt(
        np.mean((trips_pdf.estimated_passengers - trips_pdf.passenger_count) ** 2)
    )
    assert rmse <= 0.85 * trips_pdf.passenger_count.std(ddof=0)


@pytest.mark.parametrize(
    ("model", "answer", "prediction"),
    [
        (duration.predict_durations, "duration_min", "predicted_min"),
        (delay_risk.predict_delay_risk, "delayed", "risk"),
        (passengers.estimate_counts, "passenger_count", "estimated_passengers"),
    ],
)
def test_models_predict_without_labels_and_handle_edge_cases(
    spark, awkward_dir, model, answer, prediction
):
    trips_df = stored_trips(spark, awkward_dir).withColumn(
        "delayed", F.col("delay_min") > 0
    )
    train_df = trips_df.where("duration_min BETWEEN 1 AND 100").dropna(subset=[answer])
    predictions_df = model(train_df, trips_df.drop(answer))
    assert predictions_df.count() == trips_df.count()
    assert_all_between(predictions_df, prediction, 0, math.inf)


def test_forecast_covers_every_hour_of_every_known_route(spark, data_dir):
    forecast_df = estimates.forecast_hourly_demand(spark, data_dir)
    expected_sql = f"""
    SELECT route_id, operating_day, hour, coalesce(sum(passenger_count), 0)
    FROM (
        SELECT DISTINCT route_id, DATE '2024-04-15' + days::INT AS operating_day, hours AS hour
        FROM (SELECT DISTINCT route_id FROM {CLEAN_STOP_EVENTS_SQL} WHERE {HISTORY_FILTER}),
            range(14) AS d(days), range(24) AS h(hours))
    LEFT JOIN {CLEAN_STOP_EVENTS_SQL} USING (route_id, operating_day, hour) GROUP BY ALL"""
    assert_same_rows(
        forecast_df.drop("forecast_passengers"), sql_rows(data_dir, expected_sql)
    )
    assert_all_between(forecast_df, "forecast_passengers", 0, math.inf)


def test_forecast_beats_route_mean_baseline(spark, large_dir):
    forecast_pdf = estimates.forecast_hourly_demand(spark, large_dir).toPandas()
    route_means_sql = f"""SELECT route_id, coalesce(sum(passenger_count), 0) / (105 * 24)
    FROM {CLEAN_STOP_EVENTS_SQL} WHERE {HISTORY_FILTER} GROUP BY 1"""
    forecast_pdf["flat"] = forecast_pdf.route_id.map(
        dict(sql_rows(large_dir, route_means_sql))
    )

    def compute_sse_ratio(pdf: pd.DataFrame) -> float:
        errors = pdf[["forecast_passengers", "flat"]].sub(pdf.actual_passengers, axis=0)
        sse = (errors**2).sum()
        return sse.forecast_passengers / sse["flat"]

    assert compute_sse_ratio(forecast_pdf) <= 1.0
    assert (
        compute_sse_ratio(
            forecast_pdf.groupby(["operating_day", "hour"]).sum(numeric_only=True)
        )
        <= 0.7
    )


def test_forecast_repeats_weekly_pattern_and_ignores_future_data(spark):
    schema = {
        "route_id": "string",
        "operating_day": "date",
        "hour": "int",
        "passengers": "bigint",
    }
    rows = [("a", date(2024, 1, day), 8, 30) for day in (1, 8)]
    rows += [("a", date(2024, 1, 15), 9, 999), ("new", date(2024, 1, 15), 9, 5)]
    demand_df = make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    forecast_df = passengers.forecast_demand(
        demand_df, date(2024, 1, 1), date(2024, 1, 14), days=7
    )
    assert forecast_df.count() == 7 * 24
    assert_same_rows(
        forecast_df.where("forecast_passengers > 0"),
        [("a", date(2024, 1, 15), 8, 30.0)],
    )


def assert_matches_dense_ridge_fit(spark, data_dir):
    valid_trips_sql = """SELECT route_id, hour, day_of_week, delay_min FROM stored_trips
    WHERE route_id IS NOT NULL AND hour + day_of_week IS NOT NULL AND isfinite(delay_min)"""
    trips_pdf = pd.DataFrame(
        sql_rows(data_dir, valid_trips_sql),
        columns=["route", "hour", "weekday", "delay"],
    )
    expected = []
    if len(trips_pdf):
        design = pd.get_dummies(
            trips_pdf[["route", "hour", "weekday"]].astype(str), dtype=float
        )
        global_mean = trips_pdf.delay.mean()
        gram = design.T @ design + 10 * np.eye(design.shape[1])
        effects = dict(
            zip(
                design,
                np.linalg.solve(gram, design.T @ (trips_pdf.delay - global_mean)),
            )
        )
        expected = [
            (route, len(delays), delays.mean(), global_mean + effects[f"route_{route}"])
            for route, delays in trips_pdf.groupby("route").delay
        ]
    assert_same_rows(estimates.route_delay_effects(spark, data_dir), expected)


def test_route_effects_match_dense_ridge_fit(spark, data_dir):
    assert_matches_dense_ridge_fit(spark, data_dir)


def test_route_effects_handle_high_cardinality_hours_and_weekdays(spark, tmp_path):
    trips = [
        {
            "route_id": f"r{n % 7}",
            "hour": n % 60 - 9,
            "day_of_week": n // 60,
            "delay_min": n % 11,
        }
        for n in range(3_000)
    ]
    assert_matches_dense_ridge_fit(
        spark, write_data_folder(tmp_path, stored_trips=trips)
    )
