"""Web-Mercator map tiles (spherical Mercator, as in Snyder 1987)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MERCATOR_LAT = 85.05112878


def valid_point(lat: Column, lon: Column) -> Column:
    """Non-null coordinates inside the lat/lon ranges."""
    return (
        lat.isNotNull() & lon.isNotNull()
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def tile_x(lon: Column, zoom: int) -> Column:
    n = float(2 ** zoom)
    x = F.floor((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(n))
    return F.least(F.greatest(x, F.lit(0)), F.lit(2 ** zoom - 1)).cast("bigint")


def tile_y(lat: Column, zoom: int) -> Column:
    n = float(2 ** zoom)
    clamped = F.least(F.greatest(lat, F.lit(-MAX_MERCATOR_LAT)), F.lit(MAX_MERCATOR_LAT))
    merc = F.asinh(F.tan(F.radians(clamped)))
    y = F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * F.lit(n))
    return F.least(F.greatest(y, F.lit(0)), F.lit(2 ** zoom - 1)).cast("bigint")
