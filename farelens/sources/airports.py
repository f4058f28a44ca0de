"""Airport sources besides the Parquet tables: the nested airport document of
the chat page and the code-to-position lookup of the map page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.tables import AIRPORT_DIRECTORY, AIRPORT_POINTS

AIRPORT_DOCUMENT = T.StructType([T.StructField("airports", T.ArrayType(AIRPORT_DIRECTORY))])


def read_airport_document(spark: SparkSession, path: str) -> DataFrame:
    """One row per airport of documents shaped ``{"airports": [{...}, ...]}``,
    read whole (multi-line JSON) with an explicit schema."""
    documents = spark.read.schema(AIRPORT_DOCUMENT).option("multiLine", True).json(path)
    return documents.select(F.inline("airports"))


def airports_from_mapping(
    spark: SparkSession, mapping: Mapping[str, tuple[float, float, int | None, str, str]]
) -> DataFrame:
    """The map lookup ``code -> (latitude, longitude, altitude, name, country)``
    as an airport-points frame (a small dimension)."""
    rows = [(code, *values) for code, values in mapping.items()]
    return spark.createDataFrame(rows, AIRPORT_POINTS)


def scan_table(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Named columns of a catalog table or temporary view."""
    return spark.table(name).select(*columns)
