"""Load monitoring over the raw itinerary table: repeats, re-priced offers,
late loads and per-column defect counts.  Repeats are found by grouping on
every column; each check is a function of a row's columns, so the defect
counts are summed over those groups in the same pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.dates import utc_day
from farelens.functions.durations import iso_minutes
from farelens.functions.text import is_airport_code
from farelens.operators.routes import DESTINATION, ORIGIN, ROUTE
from farelens.plans.sql_fragments import iso_minutes_sql
from farelens.sources.tables import read_table

QUALITY_CHECKS = (
    "null_origin",
    "null_destination",
    "unclean_origin",
    "unclean_destination",
    "null_flight_date",
    "null_fare",
    "negative_fare",
    "null_duration",
    "unparsable_duration",
    "null_distance",
    "repeated_row",
)


def _copies(itineraries: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies (``_copies``)."""
    return itineraries.groupBy(*itineraries.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_itinerary_rows(itineraries: DataFrame) -> DataFrame:
    """Routes (as stored) holding rows loaded more than once."""
    per_route = _copies(itineraries).groupBy(*ROUTE).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinctRows")
    )
    result = per_route.withColumn("extraCopies", F.col("rows") - F.col("distinctRows"))
    return result.where(F.col("extraCopies") > 0)


def repriced_offers(itineraries: DataFrame) -> DataFrame:
    """Legs seen with two or more different fares on one search day."""
    fares = (
        itineraries.select("legId", "searchDate", "totalFare")
        .where(F.col("totalFare").isNotNull())
        .distinct()
    )
    per_leg = fares.groupBy("legId", "searchDate").agg(
        F.count(F.lit(1)).alias("fares"),
        F.min("totalFare").alias("lowestFare"),
        F.max("totalFare").alias("highestFare"),
    )
    return per_leg.where(F.col("fares") >= 2).withColumn("spread", F.col("highestFare") - F.col("lowestFare"))


def late_loaded_rows(itineraries: DataFrame) -> DataFrame:
    """Per search day: rows, rows loaded after the day ended (UTC) and the
    greatest delay in days."""
    late_days = F.datediff(utc_day("scrapedAt"), F.col("searchDate"))
    rows = itineraries.select("searchDate", late_days.alias("_late"))
    late = F.col("_late") > 0
    return rows.groupBy("searchDate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("lateRows"),
        F.coalesce(F.max(F.when(late, F.col("_late"))), F.lit(0)).alias("maxLateDays"),
    )


def itinerary_quality_report(itineraries: DataFrame) -> DataFrame:
    """Failing row count per check, with the table's row count on each line."""
    copies = _copies(itineraries)
    n = F.col("_copies")
    conditions = {
        "null_origin": F.col(ORIGIN).isNull(),
        "null_destination": F.col(DESTINATION).isNull(),
        "unclean_origin": F.col(ORIGIN).isNotNull() & ~is_airport_code(ORIGIN),
        "unclean_destination": F.col(DESTINATION).isNotNull() & ~is_airport_code(DESTINATION),
        "null_flight_date": F.col("flightDate").isNull(),
        "null_fare": F.col("totalFare").isNull(),
        "negative_fare": F.coalesce(F.col("totalFare") < 0, F.lit(False)),
        "null_duration": F.col("travelDuration").isNull(),
        "unparsable_duration": F.col("travelDuration").isNotNull() & iso_minutes("travelDuration").isNull(),
        "null_distance": F.col("totalTravelDistance").isNull(),
    }
    totals = copies.agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_row"),
        *[F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).alias(name) for name, cond in conditions.items()],
    )
    stacked = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check, failing)", "CAST(rows AS BIGINT) AS rows")


def _it(spark, tables_dir):
    return read_table(spark, tables_dir, "itineraries")


def run_duplicate_itinerary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_itinerary_rows(_it(spark, tables_dir))


def run_repriced_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repriced_offers(_it(spark, tables_dir))


def run_late_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_loaded_rows(_it(spark, tables_dir))


def run_itinerary_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itinerary_quality_report(_it(spark, tables_dir))


# -- the same results stated as DuckDB SQL ---------------------------------------

DUPLICATE_ITINERARY_ROWS_SQL = """
SELECT startingAirport, destinationAirport, sum(c) AS rows, count(*) AS distinctRows, sum(c) - count(*) AS extraCopies
FROM (SELECT *, count(*) AS c FROM itineraries GROUP BY ALL)
GROUP BY startingAirport, destinationAirport HAVING sum(c) > count(*)
"""

REPRICED_OFFERS_SQL = """
SELECT legId, searchDate, count(DISTINCT totalFare) AS fares, min(totalFare) AS lowestFare,
  max(totalFare) AS highestFare, max(totalFare) - min(totalFare) AS spread
FROM itineraries WHERE totalFare IS NOT NULL GROUP BY ALL HAVING count(DISTINCT totalFare) >= 2
"""

LATE_LOADED_ROWS_SQL = """
SELECT searchDate, count(*) AS rows, count(*) FILTER (WHERE late > 0) AS lateRows,
  CAST(coalesce(max(late) FILTER (WHERE late > 0), 0) AS INTEGER) AS maxLateDays
FROM (SELECT searchDate, CAST(CAST(timezone('UTC', scrapedAt) AS DATE) - searchDate AS INTEGER) AS late FROM itineraries)
GROUP BY searchDate
"""

ITINERARY_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT * FROM itineraries),
n AS (SELECT count(*) AS rows FROM t),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM t)),
c AS (
  SELECT 'null_origin' AS "check", count(*) FILTER (WHERE startingAirport IS NULL) AS failing FROM t
  UNION ALL SELECT 'null_destination', count(*) FILTER (WHERE destinationAirport IS NULL) FROM t
  UNION ALL SELECT 'unclean_origin', count(*) FILTER (WHERE startingAirport IS NOT NULL AND NOT regexp_full_match(startingAirport, '[A-Z]{{3}}')) FROM t
  UNION ALL SELECT 'unclean_destination', count(*) FILTER (WHERE destinationAirport IS NOT NULL AND NOT regexp_full_match(destinationAirport, '[A-Z]{{3}}')) FROM t
  UNION ALL SELECT 'null_flight_date', count(*) FILTER (WHERE flightDate IS NULL) FROM t
  UNION ALL SELECT 'null_fare', count(*) FILTER (WHERE totalFare IS NULL) FROM t
  UNION ALL SELECT 'negative_fare', count(*) FILTER (WHERE totalFare < 0) FROM t
  UNION ALL SELECT 'null_duration', count(*) FILTER (WHERE travelDuration IS NULL) FROM t
  UNION ALL SELECT 'unparsable_duration', count(*) FILTER (WHERE travelDuration IS NOT NULL AND {iso_minutes_sql('travelDuration')} IS NULL) FROM t
  UNION ALL SELECT 'null_distance', count(*) FILTER (WHERE totalTravelDistance IS NULL) FROM t
  UNION ALL SELECT 'repeated_row', (SELECT rows FROM n) - (SELECT distinct_rows FROM d))
SELECT "check", failing, (SELECT rows FROM n) AS rows FROM c
"""
