"""Predict the delay probability of GPS trips from time, location, distance and weather."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import geo
from tripyard.functions.weather import is_bad_weather
from tripyard.models import features
from tripyard.scratch import materialize

FEATURE_COLUMNS = ("hour", "day_of_week", "weather_main", "start_cell", "log_length")

NUM_HASHED_FEATURES = 2**14
TYPICAL_LOG_KM = 2.5

# Regularization strength, in trips. Shrinks the coefficients of rare grid cells towards zero.
PRIOR_TRIPS = 3.0


def predict_delay_risk(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `risk` to `trips`, from a logistic regression on the `delayed` column of `training`.

    Trips are pre-aggregated by features and label, so the solver iterates over weighted groups
    rather than individual trips. If `training` is empty, every risk is 0.5.
    """
    feature_counts = materialize(
        _with_features(training).groupBy(*FEATURE_COLUMNS, "delayed").count()
    )
    num_training_trips = feature_counts.agg(F.sum("count")).first()[0]
    if not num_training_trips:
        return trips.withColumn("risk", F.lit(0.5))
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=PRIOR_TRIPS / num_training_trips,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(
        _hash_features(feature_counts).withColumn(
            "label", F.col("delayed").cast("double")
        )
    )
    return model.transform(_hash_features(_with_features(trips))).select(
        *trips.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    cell_coords = (geo.cell(name).cast("string") for name in ("start_lat", "start_lon"))
    return trips.withColumns(
        {
            "start_cell": F.concat_ws(",", *cell_coords),
            "log_length": F.rint(
                (features.log_distance("distance_km") - TYPICAL_LOG_KM) * 5
            )
            / 5,
        }
    )


def _hash_features(df: DataFrame) -> DataFrame:
    numeric_features = [
        F.col("log_length"),
        is_bad_weather().cast("double"),
        *features.time_of_day_features(),
    ]
    inputs = {f"input_{index}": value for index, value in enumerate(numeric_features)}
    hasher = FeatureHasher(
        inputCols=["weather_main", "start_cell", *inputs],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(inputs))
