"""Great-circle geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equatorial radius of the WGS84 ellipsoid in metres, used as the sphere radius.
EARTH_RADIUS_M = 6378137.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lng1, lat1, lng2, lat2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two (lng, lat) points in degrees.

    ``h = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlng/2)`` and the distance is
    ``2·R·asin(√h)``, rounded half up to four decimals.  ``h`` is clamped to 1
    so rounding noise near antipodes cannot leave the domain of ``asin``.
    Longitudes need no wrapping: ``sin²`` is periodic.  NULL in, NULL out.
    """
    lng1, lat1, lng2, lat2 = map(_col, (lng1, lat1, lng2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlng / 2), 2
    )
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    d = F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))
    return F.floor(d * 10000.0 + 0.5) / 10000.0


def unit_vector(lng, lat) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a (lng, lat) point on the unit sphere."""
    lng_r, lat_r = F.radians(_col(lng)), F.radians(_col(lat))
    return (
        F.cos(lat_r) * F.cos(lng_r),
        F.cos(lat_r) * F.sin(lng_r),
        F.sin(lat_r),
    )


def chord_for_distance(distance_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Unit-sphere chord length spanned by an arc of ``distance_m`` metres."""
    angle = min(distance_m / radius_m, math.pi)
    return 2.0 * math.sin(angle / 2.0)
