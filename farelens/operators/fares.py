"""Fare statistics per group: lowest fare and exact mean."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.money import cents, mean_from_parts


def fare_parts(fare: str = "totalFare") -> list[Column]:
    """Aggregates behind ``lowestFare`` and the exact mean (hash-aggregable)."""
    return [
        F.min(fare).alias("_min"),
        F.sum(cents(F.col(fare))).alias("_cents"),
        F.count(fare).alias("_n"),
    ]


def fare_summary(
    df: DataFrame,
    keys: Iterable[str],
    lowest: str = "lowestFare",
    mean: str = "averageFare",
    fare: str = "totalFare",
    extra: Iterable[Column] = (),
) -> DataFrame:
    """One row per ``keys``: least non-null fare and exact mean fare.

    Everything is a fixed-width aggregate, so Spark plans a hash aggregate with
    a partial step before the shuffle; a hot key costs one row per map task."""
    keys = list(keys)
    grouped = df.groupBy(*keys).agg(*fare_parts(fare), *extra)
    extra_names = [c for c in grouped.columns if c not in set(keys) | {"_min", "_cents", "_n"}]
    return grouped.select(
        *keys,
        F.col("_min").alias(lowest),
        mean_from_parts("_cents", "_n").alias(mean),
        *extra_names,
    )
