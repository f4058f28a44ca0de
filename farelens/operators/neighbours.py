"""Places near each other, found by grid cells instead of comparing all pairs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.geo import EARTH_RADIUS_KM, haversine_km


def airports_within(directory: DataFrame, max_km: float) -> DataFrame:
    """``code, neighbour``: ordered pairs of different airports at most ``max_km``
    apart on the great circle.

    Positions are cut into cubes of that edge length around the globe's centre.  A
    straight line is never longer than the great circle, so neighbours lie in the
    same cube or in touching ones, also at the poles and across the date line.
    Airports without a position (null or NaN) have no neighbours."""
    placed = directory.select("code", "latitude", "longitude").where(
        "code is not null and not isnan(latitude) and not isnan(longitude) and latitude is not null and longitude is not null"
    )
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cells = placed.withColumn("cell", F.array(*(F.floor(axis * (EARTH_RADIUS_KM / max_km)) for axis in axes)))
    shifts = F.array(*(F.array(*(F.lit(step).cast("long") for step in steps)) for steps in product((-1, 0, 1), repeat=3)))
    around = cells.select(
        F.col("code").alias("neighbour"),
        F.col("latitude").alias("lat2"),
        F.col("longitude").alias("lon2"),
        F.explode(F.transform(shifts, lambda shift: F.zip_with("cell", shift, lambda a, b: a + b))).alias("cell"),
    )
    near = cells.join(around, "cell").where("code <> neighbour")
    return near.where(haversine_km("latitude", "longitude", "lat2", "lon2") <= max_km).select("code", "neighbour")
