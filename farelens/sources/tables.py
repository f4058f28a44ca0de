"""Explicit schemas of the input tables and a Parquet reader for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITINERARIES = T.StructType(
    [
        T.StructField("legId", T.StringType()),
        T.StructField("searchDate", T.DateType()),
        T.StructField("flightDate", T.DateType()),
        T.StructField("startingAirport", T.StringType()),
        T.StructField("destinationAirport", T.StringType()),
        T.StructField("fareBasisCode", T.StringType()),
        T.StructField("travelDuration", T.StringType()),
        T.StructField("elapsedDays", T.IntegerType()),
        T.StructField("isBasicEconomy", T.BooleanType()),
        T.StructField("isRefundable", T.BooleanType()),
        T.StructField("isNonStop", T.BooleanType()),
        T.StructField("baseFare", T.DoubleType()),
        T.StructField("totalFare", T.DoubleType()),
        T.StructField("seatsRemaining", T.IntegerType()),
        T.StructField("totalTravelDistance", T.LongType()),
        T.StructField("airlineName", T.StringType()),
        T.StructField("segmentsAirlineCode", T.StringType()),
        T.StructField("segmentsArrivalAirportCode", T.StringType()),
        T.StructField("scrapedAt", T.TimestampType()),
    ]
)

AIRPORT_DIRECTORY = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

AIRPORT_POINTS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

ROUTE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("origin_text", T.StringType()),
        T.StructField("destination_text", T.StringType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("startingAirport", T.StringType()),
        T.StructField("destinationAirport", T.StringType()),
        T.StructField("question", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "itineraries": ITINERARIES,
    "airport_directory": AIRPORT_DIRECTORY,
    "airport_points": AIRPORT_POINTS,
    "route_requests": ROUTE_REQUESTS,
    "questions": QUESTIONS,
    "responses": RESPONSES,
    "export_lines": EXPORT_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``: ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema.

    Column pruning and filter pushdown happen at the scan as usual: callers select
    what they need and Catalyst narrows ``ReadSchema`` accordingly."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
