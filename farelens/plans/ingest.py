"""Ingest: raw itinerary rows into a clean, typed, de-duplicated fare table and a
quarantine table of rejected rows with the first rule they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import workspace
from farelens.functions.text import clean_code
from farelens.operators.cleaning import clean_itineraries, reject_reason
from farelens.operators.routes import DESTINATION, ORIGIN
from farelens.plans.sql_fragments import (
    CLEAN_ITINERARIES_SQL,
    clean_code_sql,
    iso_minutes_sql,
    is_code_sql,
)
from farelens.functions.durations import iso_minutes
from farelens.sources.tables import read_table

CLEAN_COLUMNS = [
    "legId",
    "searchDate",
    "flightDate",
    ORIGIN,
    DESTINATION,
    "travelDuration",
    "durationMinutes",
    "totalFare",
    "baseFare",
    "airlineName",
    "isNonStop",
    "scrapedAt",
]

REJECT_COLUMNS = ["legId", "searchDate", "flightDate", ORIGIN, DESTINATION, "totalFare", "reason"]


def itinerary_ingest(raw: DataFrame) -> DataFrame:
    """Clean rows: normalised codes, every rule passed, one row per distinct
    normalised source row, with strict ISO duration minutes."""
    clean = clean_itineraries(raw)
    return clean.withColumn("durationMinutes", iso_minutes("travelDuration")).select(*CLEAN_COLUMNS)


def itinerary_rejects(raw: DataFrame) -> DataFrame:
    """Every failing raw row (repeats included) with its first failed rule;
    the codes are reported as stored."""
    reason = reject_reason(clean_code(ORIGIN), clean_code(DESTINATION))
    flagged = raw.select(*REJECT_COLUMNS[:-1], reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def write_clean_itineraries(raw: DataFrame, path: str) -> None:
    """Writes every source column of the clean, de-duplicated rows to the new
    folder ``path``, one sub-folder per search day.  Reports called with
    ``prepared=True`` on this table skip their own cleaning, so the
    repeat-removal shuffle runs once per load, and daily jobs that select
    search days (such as the daily fare merge) read only those folders."""
    clean = clean_itineraries(raw)
    clean.repartition("searchDate").write.mode("errorifexists").partitionBy("searchDate").parquet(path)


def write_ingest(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes the quarantine and the clean table as Parquet.  Both paths must
    be new: a rerun on the same input writes the same rows to new paths."""
    itinerary_rejects(raw).write.mode("errorifexists").parquet(quarantine_path)
    itinerary_ingest(raw).write.mode("errorifexists").parquet(clean_path)


def run_itinerary_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "itineraries")
    base = workspace.new_folder(spark, "itinerary_ingest")
    write_ingest(raw, f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean")


def run_itinerary_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "itineraries")
    path = workspace.new_folder(spark, "itinerary_rejects")
    itinerary_rejects(raw).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- the same results stated as DuckDB SQL ---------------------------------------

ITINERARY_INGEST_SQL = f"""
SELECT legId, searchDate, flightDate, startingAirport, destinationAirport, travelDuration,
  {iso_minutes_sql('travelDuration')} AS durationMinutes, totalFare, baseFare, airlineName, isNonStop, scrapedAt
FROM ({CLEAN_ITINERARIES_SQL})
"""

ITINERARY_REJECTS_SQL = f"""
SELECT legId, searchDate, flightDate, startingAirport, destinationAirport, totalFare,
  CASE WHEN NOT {is_code_sql(clean_code_sql('startingAirport'))} THEN 'bad_origin'
       WHEN NOT {is_code_sql(clean_code_sql('destinationAirport'))} THEN 'bad_destination'
       WHEN flightDate IS NULL THEN 'no_flight_date'
       WHEN searchDate IS NULL THEN 'no_search_date'
       WHEN totalFare IS NULL THEN 'no_fare'
       WHEN totalFare < 0 THEN 'negative_fare' END AS reason
FROM itineraries WHERE reason IS NOT NULL
"""
