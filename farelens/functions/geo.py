"""Great-circle geometry of the route map.

Formulas of the map page, kept as they are:

* distance: haversine on a sphere of radius 6,371 km, with the haversine term
  clamped to [0, 1] so rounding can never produce NaN;
* estimated flight time: 800 km/h plus half an hour;
* the label rounds minutes without carrying, so ``1h 60m`` can appear;
* the drawn path interpolates latitude and longitude linearly and adds a bulge
  of ``min(km / 50, 5) * sin(pi * f) * |dlon| / 180`` degrees of latitude.  It is
  a drawing aid, not a geodesic, and ignores the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions._util import as_col

EARTH_RADIUS_KM = 6371.0
CRUISE_KMH = 800.0
TAXI_HOURS = 0.5


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (as_col(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    # least/greatest skip NULLs, so clamp only known values: a missing
    # coordinate must give a NULL distance, not 0.
    a = F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(EARTH_RADIUS_KM * 2) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def estimated_flight_hours(km) -> Column:
    """Estimated flight time in hours: cruise at 800 km/h plus half an hour."""
    return as_col(km) / F.lit(CRUISE_KMH) + F.lit(TAXI_HOURS)


def format_flight_time(hours) -> Column:
    """``h + 'h ' + m + 'm'`` with ``m = floor(frac * 60 + 0.5)`` (no carry)."""
    hours = as_col(hours)
    whole = F.floor(hours)
    minutes = F.floor((hours - whole) * 60 + F.lit(0.5))
    return F.when(
        hours.isNotNull(),
        F.concat(whole.cast("string"), F.lit("h "), minutes.cast("string"), F.lit("m")),
    )


def round_km(km) -> Column:
    """Nearest whole kilometre, halves up (not banker's rounding)."""
    return F.floor(as_col(km) + F.lit(0.5)).cast("long")


def path_longitude(lon1, lon2, fraction) -> Column:
    """Longitude at fraction ``f`` of the drawn path: linear between the ends."""
    lon1, lon2, fraction = as_col(lon1), as_col(lon2), as_col(fraction)
    return lon1 + fraction * (lon2 - lon1)


def path_latitude(lat1, lon1, lat2, lon2, km, fraction) -> Column:
    """Latitude at fraction ``f`` of the drawn path: linear plus the bulge."""
    lat1, lon1, lat2, lon2, km, fraction = (
        as_col(c) for c in (lat1, lon1, lat2, lon2, km, fraction)
    )
    bulge = F.least(km / 50, F.lit(5.0)) * F.sin(F.lit(math.pi) * fraction) * F.abs(lon2 - lon1) / 180
    return lat1 + fraction * (lat2 - lat1) + bulge
