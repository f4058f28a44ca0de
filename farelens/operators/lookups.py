"""Joins against the airport dimension.

The airport tables are dimensions, but their size is still checked before they
are broadcast: a dimension above ``max_rows`` is joined by a shuffle instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import is_airport_code

DIMENSION_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows of an already small input."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def airport_codes(directory: DataFrame) -> Column:
    """All codes of the directory as one array, a scalar subquery.  Codes are three
    letters A-Z, so there are at most 17,576 of them whatever the table holds."""
    return directory.where(is_airport_code("code")).agg(F.collect_set("code")).scalar()


def attach_positions(
    pairs: DataFrame,
    positions: DataFrame,
    origin: str = "startingAirport",
    destination: str = "destinationAirport",
    how: str = "inner",
) -> DataFrame:
    """Adds ``lat1, lon1`` of ``origin`` and ``lat2, lon2`` of ``destination``.

    ``positions`` must have unique codes (the directory promises it)."""
    first = positions.select(
        F.col("code").alias("_code1"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1")
    )
    second = positions.select(
        F.col("code").alias("_code2"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")
    )
    joined = pairs.join(first, F.col(origin) == F.col("_code1"), how)
    joined = joined.join(second, F.col(destination) == F.col("_code2"), how)
    return joined.drop("_code1", "_code2")


def on_known_airports(rows: DataFrame, codes: DataFrame, origin: str = "startingAirport",
                      destination: str = "destinationAirport") -> DataFrame:
    """Rows whose two ends are both in ``codes`` (a ``code`` column of unique
    codes), as two broadcast semi joins against the size-checked code list.  Used before expensive
    steps, such as the removal of repeated rows, to drop rows early."""
    known = bounded_broadcast(codes.select("code"))
    rows = rows.join(known.withColumnRenamed("code", origin), origin, "left_semi")
    return rows.join(known.withColumnRenamed("code", destination), destination, "left_semi")
