"""Export round trips: JSON Lines, per-origin CSV and SQL INSERT text."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from farelens.sinks.files import sql_insert_statements


def test_sql_insert_rendering(spark):
    df = spark.createDataFrame(
        [("O'Hare", 87.59, None, 3), ("X", 120.0, "2022-05-22", None)], "name string, fare double, flightDate string, n int"
    ).withColumn("flightDate", F.to_date("flightDate"))
    got = [r.statement for r in sql_insert_statements(df, "t").collect()]
    assert got == [
        "INSERT INTO t (name, fare, flightDate, n) VALUES ('O''Hare', 87.59, NULL, 3);",
        "INSERT INTO t (name, fare, flightDate, n) VALUES ('X', 120.0, '2022-05-22', NULL);",
    ]
    with pytest.raises(ValueError):
        sql_insert_statements(df, "bad name")
