"""Feature expressions shared across models. All are non-null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Harmonics with periods down to 24/7 hours are enough to capture the morning and evening peaks.
DAILY_HARMONICS = 7

# Distances are clamped to this range so that outliers cannot dominate a fit.
SHORTEST_KM, LONGEST_KM = 0.2, 200.0


def is_weekend() -> Column:
    """Return true on Saturday and Sunday."""
    return F.coalesce(F.col("day_of_week").isin(6, 7), F.lit(False))


def time_of_day_features() -> list[Column]:
    """Return a weekend flag, hourly Fourier terms (zero for null hours) and their interactions."""
    angle = F.col("hour") * (2 * math.pi / 24)
    fourier_terms = [
        F.coalesce(trig_func(angle * frequency), F.lit(0.0))
        for frequency in range(1, DAILY_HARMONICS + 1)
        for trig_func in (F.sin, F.cos)
    ]
    weekend = is_weekend().cast("double")
    return [weekend, *fourier_terms, *(term * weekend for term in fourier_terms)]


def log_distance(distance_km: Column | str) -> Column:
    """Return the natural log of the distance, after clamping it to a plausible range."""
    return F.log(
        F.least(F.greatest(distance_km, F.lit(SHORTEST_KM)), F.lit(LONGEST_KM))
    )
