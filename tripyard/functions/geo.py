"""Spatial grid and distance functions. Cells default to 0.01 degrees per side, about 1 km."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_DECIMALS = 2
EARTH_RADIUS_KM = 6371.0


def cell(degrees: Column | str, decimals: int = CELL_DECIMALS) -> Column:
    """Snap a coordinate to its grid cell centre, rounding half away from zero."""
    return F.round(degrees, decimals)


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Return whether latitude and longitude are within their valid ranges."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def is_null_island(lat: str, lon: str) -> Column:
    """Return whether the point is (0, 0), which loggers write when they have no GPS fix."""
    return (F.col(lat) == 0) & (F.col(lon) == 0)


def has_fix(lat: str, lon: str) -> Column:
    """Return whether the point is a plausible GPS fix: within range and not (0, 0)."""
    return is_valid_coordinate(lat, lon) & ~is_null_island(lat, lon)


def grid_cell_id(
    lat: Column | str, lon: Column | str, decimals: int = CELL_DECIMALS
) -> Column:
    """Return a point's integer grid cell ID. IDs increase with latitude, then longitude."""
    row_index = F.rint((cell(lat, decimals) + 90) * 10**decimals)
    col_index = F.rint((cell(lon, decimals) + 180) * 10**decimals)
    return (row_index * _cells_per_row(decimals) + col_index).try_cast("bigint")


def neighbouring_cell_ids(cell_id: Column, decimals: int = CELL_DECIMALS) -> Column:
    """Return an array of IDs for the cell and its eight neighbours."""
    offsets = (-1, 0, 1)
    row_stride = _cells_per_row(decimals)
    return F.array(
        *(cell_id + (dy * row_stride + dx) for dy in offsets for dx in offsets)
    )


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the distance in kilometres between two points using the haversine formula."""

    def haversine(start_col: str, end_col: str) -> Column:
        return F.sin(F.radians(F.col(end_col) - F.col(start_col)) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    hav_angle = haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def _cells_per_row(decimals: int) -> int:
    """Return the grid width, padded by one column so longitudes -180 and 180 are not adjacent."""
    return 360 * 10**decimals + 2
