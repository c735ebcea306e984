"""Predict the duration of GPS trips from distance, coordinates and time of day."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import geo
from tripyard.functions.travel import baseline_minutes
from tripyard.models import features
from tripyard.schemas import COORDINATES

# Plausible ratios of road to straight-line distance, plus a tolerance for trips that end near
# their start. A logged distance outside this range is imputed using the typical ratio.
LEAST_DETOUR = 0.9
USUAL_DETOUR = 1.3
MOST_DETOUR = 3.0
DISTANCE_TOLERANCE_KM = 2.0


def predict_durations(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `baseline_min` and the model's `predicted_min` to `trips`.

    The model is linear in log duration, so rush-hour effects are multiplicative and the
    prediction is a median. The normal equation solver avoids iterating over the data.
    Durations in `training` must be positive. If it is empty, predictions fall back to the baseline.
    """
    trips = trips.withColumn("baseline_min", baseline_minutes(F.col("distance_km")))
    if training.isEmpty():
        clamped_km = F.exp(features.log_distance("distance_km"))
        return trips.withColumn("predicted_min", baseline_minutes(clamped_km))
    labelled = _with_features(training).withColumn("label", F.log("duration_min"))
    model = LinearRegression(solver="normal", regParam=1e-3).fit(labelled)
    return model.transform(_with_features(trips)).select(
        *trips.columns, F.exp("prediction").alias("predicted_min")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    start_cols = COORDINATES[:2]
    end_cols = COORDINATES[2:]
    reported_km = F.col("distance_km")
    straight_km = F.col("straight_km")
    log_length = F.col("log_length")
    has_gps_fix = geo.has_fix(*start_cols) & geo.has_fix(*end_cols)
    is_implausible = (straight_km < features.LONGEST_KM) & ~reported_km.between(
        LEAST_DETOUR * straight_km, MOST_DETOUR * straight_km + DISTANCE_TOLERANCE_KM
    )
    corrected_km = F.when(is_implausible, USUAL_DETOUR * straight_km).otherwise(
        reported_km
    )
    inputs = F.array(
        log_length, log_length * log_length, *features.time_of_day_features()
    )
    return (
        trips.withColumn(
            "straight_km",
            F.when(has_gps_fix, geo.great_circle_km(*start_cols, *end_cols)),
        )
        .withColumn("log_length", features.log_distance(corrected_km))
        .withColumn("features", array_to_vector(inputs))
    )
