"""Column expressions for derived trip fields: ID, distance, speed and delay."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.parsing import gps_day
from tripyard.functions.values import finite

# Stored distances and delays depend on these constants; changing them breaks comparisons.
KM_PER_MILE = 1.60934
BASELINE_KMH = 25.0


def trip_key(*parts: Column | str) -> Column:
    """Build a trip's natural key by joining its parts with "|", skipping nulls."""
    return F.concat_ws("|", *parts)


def day_from_trip_key(key: Column) -> Column:
    """Parse the first part of a trip key as a date; null if it is not a valid date."""
    return gps_day(F.substring_index(key, "|", 1))


def run_from_trip_key(key: Column) -> Column:
    """Extract the first four parts of a trip key, shared by all stop events of a vehicle run."""
    return F.substring_index(key, "|", 4)


def trip_id(key: Column) -> Column:
    """Return a deterministic trip ID: the hex-encoded SHA-256 of the trip key."""
    return F.sha2(key, 256)


def pack_trip_id(trip_id: Column) -> dict[str, Column]:
    """Pack a hex hash ID into `id_bytes` to halve its shuffle size; other IDs go in `id_text`."""
    is_hash = trip_id.rlike(r"\A[0-9a-f]{64}\z")
    return {
        "id_bytes": F.when(is_hash, F.unhex(trip_id)),
        "id_text": F.when(~is_hash, trip_id),
    }


def unpack_trip_id() -> Column:
    """Reverse `pack_trip_id`. Avoids `lower`, which takes seconds to load its Unicode tables."""
    hex_id = F.hex("id_bytes")
    for digit in "ABCDEF":
        hex_id = F.replace(hex_id, F.lit(digit), F.lit(digit.lower()))
    return F.coalesce("id_text", hex_id)


def miles_to_km(miles: Column) -> Column:
    """Convert miles to kilometres."""
    return finite(miles * KM_PER_MILE)


def speed_kmh(distance_km: Column, duration_min: Column) -> Column:
    """Return the average speed in km/h; null unless the duration is positive."""
    return F.when(
        duration_min > 0, finite(F.try_divide(distance_km, duration_min / 60))
    )


def baseline_minutes(distance_km: Column) -> Column:
    """Return the expected travel time in minutes at the baseline speed."""
    return distance_km / BASELINE_KMH * 60


def delay_minutes(excess_minutes: Column) -> Column:
    """Clamp the delay at zero, treating early trips and unknown delays as on time."""
    return F.greatest(finite(excess_minutes), F.lit(0.0))
