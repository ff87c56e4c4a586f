"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column

EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance in 'mi' or 'km' between two points given in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    lat1, lon1, lat2, lon2 = (
        F.radians(as_column(angle)) for angle in (lat1, lon1, lat2, lon2)
    )
    haversine = _haversine(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * _haversine(
        lon2 - lon1
    )
    # For antipodal points, floating-point error can push this above 1, outside the domain of asin.
    clamped = F.when(haversine > 1, 1.0).otherwise(haversine)
    return F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit])


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
