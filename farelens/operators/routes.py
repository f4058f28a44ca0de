"""Route keys, route filters and top-k ordering."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORIGIN = "startingAirport"
DESTINATION = "destinationAirport"
ROUTE = [ORIGIN, DESTINATION]

# The sixteen main airports the fare reports cover, in report order.
MAIN_AIRPORTS = (
    "JFK", "OAK", "LGA", "BOS", "EWR", "DEN", "IAD", "CLT",
    "MIA", "DFW", "SFO", "ORD", "DTW", "LAX", "ATL", "PHL",
)


def filter_route(df: DataFrame, origin: str, destination: str) -> DataFrame:
    """Exact, case-sensitive route equality on the stored codes.  Leaving the
    stored columns bare lets the predicate reach the Parquet scan."""
    return df.where((F.col(ORIGIN) == F.lit(origin)) & (F.col(DESTINATION) == F.lit(destination)))


def filter_origins(df: DataFrame, origins: Iterable[str] = MAIN_AIRPORTS) -> DataFrame:
    """Keep rows leaving one of ``origins`` (exact match, pushed to the scan)."""
    return df.where(F.col(ORIGIN).isin(list(origins)))


def filter_max_duration(df: DataFrame, max_minutes: int, minutes: Column) -> DataFrame:
    """Inclusive cap on a minutes expression; rows whose minutes are NULL go."""
    return df.where(minutes <= max_minutes)


def top_k(df: DataFrame, measure: str, n: int, tie_break: Iterable[str]) -> DataFrame:
    """First ``n`` rows by ``measure`` descending, ties by ``tie_break``
    ascending with NULLs first.  ``orderBy`` directly followed by ``limit``
    plans as ``TakeOrderedAndProject``: each task keeps its own top ``n``."""
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_first() for c in tie_break]
    return df.orderBy(*order).limit(n)
