"""Column expressions built from ``pyspark.sql.functions`` only (no Python UDFs,
except the strict JSON Lines parser in :mod:`farelens.functions.jsontext`)."""

from farelens.functions.dates import booking_lead_days, utc_day, weekday_name
from farelens.functions.durations import iso_minutes, positional_minutes
from farelens.functions.geo import (
    estimated_flight_hours,
    format_flight_time,
    haversine_km,
    path_latitude,
    path_longitude,
    round_km,
)
from farelens.functions.money import cents
from farelens.functions.text import (
    clean_code,
    is_airport_code,
    strip_unicode_space,
    unicode_blank,
)

__all__ = [
    "booking_lead_days",
    "cents",
    "clean_code",
    "estimated_flight_hours",
    "format_flight_time",
    "haversine_km",
    "is_airport_code",
    "iso_minutes",
    "path_latitude",
    "path_longitude",
    "positional_minutes",
    "round_km",
    "strip_unicode_space",
    "unicode_blank",
    "utc_day",
    "weekday_name",
]
