"""Concatenation of record sets of different shapes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_records(*frames: DataFrame) -> DataFrame:
    """All rows of every frame, duplicates kept; columns matched by name and
    missing ones filled with NULL."""
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), frames)
