"""Route and fare reports over the raw itinerary table.

These reports read the stored codes as they are: case and spaces matter and a
NULL code is a route key of its own.  Route filters compare the stored columns
directly so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens import workspace
from farelens.functions.dates import booking_lead_days, weekday_name
from farelens.functions.durations import duration_minutes, iso_minutes, positional_minutes
from farelens.functions.money import cents, mean_from_parts
from farelens.operators.fares import fare_summary
from farelens.plans.sql_fragments import exact_mean_sql, iso_minutes_sql, positional_minutes_sql
from farelens.operators.routes import (
    DESTINATION,
    MAIN_AIRPORTS,
    ORIGIN,
    ROUTE,
    filter_max_duration,
    filter_origins,
    filter_route,
    top_k,
)
from farelens.sinks.files import read_json_lines, write_json_lines
from farelens.sources.tables import read_table

AS_OF = dt.date(2025, 3, 14)


# -- route counts ---------------------------------------------------------------

def route_counts(itineraries: DataFrame) -> DataFrame:
    """Rows per directed route, repeats included."""
    return itineraries.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("numFlights"))


def busiest_routes(itineraries: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` routes with the most rows, ties by origin then destination."""
    return top_k(route_counts(itineraries.select(*ROUTE)), "numFlights", n, ROUTE)


# -- route fare summaries ------------------------------------------------------

def _minutes_mean_parts(minutes) -> list:
    return [F.sum(minutes).alias("_msum"), F.count(minutes).alias("_mn")]


def _hours(df: DataFrame) -> DataFrame:
    hours = F.try_divide(F.col("_msum").cast("double"), F.col("_mn")) / 60
    return df.withColumn("travelTimeInHours", hours).drop("_msum", "_mn")


def where_to_fly(
    itineraries: DataFrame, origins: Iterable[str] = MAIN_AIRPORTS, duration_mode: str = "positional"
) -> DataFrame:
    """Per route out of ``origins``: lowest fare, exact mean fare and mean
    travel hours.  ``positional`` minutes are the legacy reading of this report."""
    rows = filter_origins(itineraries.select(*ROUTE, "totalFare", "travelDuration"), origins)
    minutes = duration_minutes(F.col("travelDuration"), duration_mode)
    stats = fare_summary(rows.withColumn("_m", minutes), ROUTE, extra=_minutes_mean_parts(F.col("_m")))
    return _hours(stats).select(*ROUTE, "lowestFare", "averageFare", "travelTimeInHours")


def route_fare_stats(itineraries: DataFrame) -> DataFrame:
    """Every route: row count, lowest and exact mean fare, mean ISO hours."""
    rows = itineraries.select(*ROUTE, "totalFare", iso_minutes("travelDuration").alias("_m"))
    stats = fare_summary(
        rows, ROUTE, extra=[F.count(F.lit(1)).alias("rowCount"), *_minutes_mean_parts(F.col("_m"))]
    )
    return _hours(stats).select(*ROUTE, "rowCount", "lowestFare", "averageFare", "travelTimeInHours")


def cheapest_airline_by_destination(itineraries: DataFrame) -> DataFrame:
    """Per route: lowest fare, the airline offering it (smallest name on a
    tie, NULL only when every tied row has none) and the exact mean fare.

    One pass over the rows: a hash aggregate per route and airline name (with
    a partial step in every task), then the airline is picked from that small
    aggregate, whose groups hold one row per airline name of a route."""
    rows = itineraries.select(*ROUTE, "totalFare", "airlineName")
    per_airline = rows.groupBy(*ROUTE, "airlineName").agg(
        F.min("totalFare").alias("_min"),
        F.sum(cents("totalFare")).alias("_cents"),
        F.count("totalFare").alias("_n"),
    )
    route_min = F.min("_min").over(Window.partitionBy(*ROUTE))
    marked = per_airline.withColumn("_at_min", F.col("_min") == route_min)
    per_route = marked.groupBy(*ROUTE).agg(
        F.min("_min").alias("cheapestFare"),
        F.min(F.when(F.col("_at_min"), F.col("airlineName"))).alias("cheapestAirline"),
        F.sum("_cents").alias("_cents"),
        F.sum("_n").alias("_n"),
    )
    return per_route.select(
        *ROUTE, "cheapestFare", "cheapestAirline", mean_from_parts("_cents", "_n").alias("averageFare")
    )


def destination_fares(itineraries: DataFrame, origin: str = "ATL") -> DataFrame:
    """For one origin: lowest and exact mean fare per destination."""
    rows = itineraries.select(ORIGIN, DESTINATION, "totalFare").where(F.col(ORIGIN) == F.lit(origin))
    stats = fare_summary(rows, [DESTINATION], lowest="cheapestFare")
    return stats.select(DESTINATION, "cheapestFare", "averageFare")


# -- daily fares -----------------------------------------------------------------

def when_to_fly(
    itineraries: DataFrame,
    origin: str = "ATL",
    destination: str = "BOS",
    max_minutes: int = 240,
    duration_mode: str = "positional",
) -> DataFrame:
    """Lowest fare and weekday per flight date of one route, keeping offers
    of at most ``max_minutes`` (inclusive).  A date whose fares are all NULL
    is still returned."""
    rows = filter_route(
        itineraries.select(*ROUTE, "flightDate", "totalFare", "travelDuration"), origin, destination
    )
    rows = filter_max_duration(rows, max_minutes, duration_minutes(F.col("travelDuration"), duration_mode))
    daily = rows.groupBy("flightDate").agg(F.min("totalFare").alias("lowestFare"))
    return daily.select(
        F.lit(origin).alias(ORIGIN),
        F.lit(destination).alias(DESTINATION),
        "flightDate",
        "lowestFare",
        weekday_name("flightDate").alias("dayOfWeek"),
    )


def best_time_to_buy(
    itineraries: DataFrame,
    origin: str = "ATL",
    destination: str = "BOS",
    max_minutes: int = 240,
    as_of=AS_OF,
    duration_mode: str = "positional",
) -> DataFrame:
    """``when_to_fly`` plus the signed days from ``as_of`` to each flight date
    (negative for dates already past).  ``as_of=None`` means today."""
    daily = when_to_fly(itineraries, origin, destination, max_minutes, duration_mode)
    return daily.select(
        ORIGIN,
        DESTINATION,
        "lowestFare",
        "flightDate",
        "dayOfWeek",
        booking_lead_days("flightDate", as_of).alias("bookingLeadTime"),
    )


def daily_lowest_fares(itineraries: DataFrame) -> DataFrame:
    """Lowest fare per route and flight date, every row, no duration cap."""
    rows = itineraries.select(*ROUTE, "flightDate", "totalFare")
    daily = rows.groupBy(*ROUTE, "flightDate").agg(F.min("totalFare").alias("lowestFare"))
    return daily.withColumn("dayOfWeek", weekday_name("flightDate"))


def duration_minutes_report(itineraries: DataFrame) -> DataFrame:
    """Both readings of every distinct duration text, with its row count.
    The parse runs once per distinct text, after the aggregation."""
    counts = itineraries.groupBy("travelDuration").agg(F.count(F.lit(1)).alias("rowCount"))
    return counts.select(
        "travelDuration",
        positional_minutes("travelDuration").alias("positionalMinutes"),
        iso_minutes("travelDuration").alias("isoMinutes"),
        "rowCount",
    )


def distinct_legs_by_route(itineraries: DataFrame) -> DataFrame:
    """Distinct legs and flight dates per route, and all its rows."""
    return itineraries.groupBy(*ROUTE).agg(
        F.count_distinct("legId").alias("legs"),
        F.count_distinct("flightDate").alias("flightDates"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_legs(itineraries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct legs per route in one pass, with the exact row count.

    Each task builds a DataSketches HLL sketch per route and only sketches are
    shuffled.  Small routes stay in the sketch's exact list/set modes; large
    ones use 2^14 registers (about 0.8% standard error).  The sketches merge,
    so they could also be stored for later roll-ups."""
    return itineraries.groupBy(*ROUTE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("legId", lg_config_k)).alias("approxLegs"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_fare_quantiles(itineraries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile fare per route.  Each task keeps
    a bounded quantile sketch per route; rank error is at most 1/accuracy."""
    rows = itineraries.select(*ROUTE, "totalFare").where(F.col("totalFare").isNotNull())
    stats = rows.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("offers"),
        F.percentile_approx("totalFare", [0.5, 0.9], accuracy).alias("_q"),
    )
    return stats.select(
        *ROUTE, "offers", F.col("_q")[0].alias("medianFare"), F.col("_q")[1].alias("p90Fare")
    )


# -- jobs ------------------------------------------------------------------------

WHERE_TO_FLY_SCHEMA = T.StructType(
    [
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField("lowestFare", T.DoubleType()),
        T.StructField("averageFare", T.DoubleType()),
        T.StructField("travelTimeInHours", T.DoubleType()),
    ]
)

WHEN_TO_FLY_SCHEMA = T.StructType(
    [
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField("flightDate", T.DateType()),
        T.StructField("lowestFare", T.DoubleType()),
        T.StructField("dayOfWeek", T.StringType()),
    ]
)

BEST_TIME_TO_BUY_SCHEMA = T.StructType(
    [
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField("lowestFare", T.DoubleType()),
        T.StructField("flightDate", T.DateType()),
        T.StructField("dayOfWeek", T.StringType()),
        T.StructField("bookingLeadTime", T.IntegerType()),
    ]
)


def export_and_reload(
    spark: SparkSession, df: DataFrame, schema: T.StructType, purpose: str, single_file: bool = False
) -> DataFrame:
    """Write ``df`` as a new JSON Lines folder and return the folder's rows."""
    path = workspace.new_folder(spark, purpose)
    write_json_lines(df, path, single_file=single_file)
    return read_json_lines(spark, path, schema)


def run_busiest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_routes(read_table(spark, tables_dir, "itineraries"))


def run_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_counts(read_table(spark, tables_dir, "itineraries").select(*ROUTE))


def run_where_to_fly(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = where_to_fly(read_table(spark, tables_dir, "itineraries"))
    return export_and_reload(spark, result, WHERE_TO_FLY_SCHEMA, "where_to_fly")


def run_when_to_fly(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = when_to_fly(read_table(spark, tables_dir, "itineraries"))
    return export_and_reload(spark, result, WHEN_TO_FLY_SCHEMA, "when_to_fly")


def run_best_time_to_buy(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = best_time_to_buy(read_table(spark, tables_dir, "itineraries"))
    return export_and_reload(spark, result, BEST_TIME_TO_BUY_SCHEMA, "best_time_to_buy")


def run_cheapest_airline_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cheapest_airline_by_destination(read_table(spark, tables_dir, "itineraries"))


def run_destination_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return destination_fares(read_table(spark, tables_dir, "itineraries"))


def run_route_fare_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_fare_stats(read_table(spark, tables_dir, "itineraries"))


def run_daily_lowest_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_lowest_fares(read_table(spark, tables_dir, "itineraries"))


def run_duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_minutes_report(read_table(spark, tables_dir, "itineraries"))


def run_distinct_legs_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_legs_by_route(read_table(spark, tables_dir, "itineraries"))


def run_approx_distinct_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_legs(read_table(spark, tables_dir, "itineraries"))


def run_approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_fare_quantiles(read_table(spark, tables_dir, "itineraries"))


# -- the same results stated as DuckDB SQL ---------------------------------------

_MAIN_LIST = ", ".join(f"'{code}'" for code in MAIN_AIRPORTS)

ROUTE_COUNTS_SQL = """
SELECT startingAirport, destinationAirport, count(*) AS numFlights
FROM itineraries GROUP BY ALL
"""

BUSIEST_ROUTES_SQL = f"""
SELECT * FROM ({ROUTE_COUNTS_SQL})
ORDER BY numFlights DESC, startingAirport ASC NULLS FIRST, destinationAirport ASC NULLS FIRST
LIMIT 20
"""

WHERE_TO_FLY_SQL = f"""
SELECT startingAirport, destinationAirport,
       min(totalFare) AS lowestFare,
       {exact_mean_sql('totalFare')} AS averageFare,
       (sum(m)::DOUBLE / count(m)) / 60 AS travelTimeInHours
FROM (SELECT *, {positional_minutes_sql('travelDuration')} AS m FROM itineraries)
WHERE startingAirport IN ({_MAIN_LIST})
GROUP BY ALL
"""

WHEN_TO_FLY_SQL = f"""
SELECT 'ATL' AS startingAirport, 'BOS' AS destinationAirport, flightDate,
       min(totalFare) AS lowestFare, dayname(flightDate) AS dayOfWeek
FROM itineraries
WHERE startingAirport = 'ATL' AND destinationAirport = 'BOS'
  AND {positional_minutes_sql('travelDuration')} <= 240
GROUP BY flightDate
"""

BEST_TIME_TO_BUY_SQL = f"""
SELECT startingAirport, destinationAirport, lowestFare, flightDate, dayOfWeek,
       CAST(flightDate - DATE '2025-03-14' AS INTEGER) AS bookingLeadTime
FROM ({WHEN_TO_FLY_SQL})
"""

CHEAPEST_AIRLINE_BY_DESTINATION_SQL = f"""
WITH s AS (
  SELECT startingAirport, destinationAirport, min(totalFare) AS cheapestFare,
         {exact_mean_sql('totalFare')} AS averageFare
  FROM itineraries GROUP BY ALL
), a AS (
  SELECT i.startingAirport, i.destinationAirport, min(i.airlineName) AS cheapestAirline
  FROM itineraries i JOIN s
    ON i.startingAirport IS NOT DISTINCT FROM s.startingAirport
   AND i.destinationAirport IS NOT DISTINCT FROM s.destinationAirport
   AND i.totalFare = s.cheapestFare
  GROUP BY ALL
)
SELECT s.startingAirport, s.destinationAirport, s.cheapestFare, a.cheapestAirline, s.averageFare
FROM s LEFT JOIN a
  ON s.startingAirport IS NOT DISTINCT FROM a.startingAirport
 AND s.destinationAirport IS NOT DISTINCT FROM a.destinationAirport
"""

DESTINATION_FARES_SQL = f"""
SELECT destinationAirport, min(totalFare) AS cheapestFare, {exact_mean_sql('totalFare')} AS averageFare
FROM itineraries WHERE startingAirport = 'ATL' GROUP BY ALL
"""

ROUTE_FARE_STATS_SQL = f"""
SELECT startingAirport, destinationAirport, count(*) AS rowCount,
       min(totalFare) AS lowestFare, {exact_mean_sql('totalFare')} AS averageFare,
       (sum(m)::DOUBLE / count(m)) / 60 AS travelTimeInHours
FROM (SELECT *, {iso_minutes_sql('travelDuration')} AS m FROM itineraries)
GROUP BY ALL
"""

DAILY_LOWEST_FARES_SQL = """
SELECT startingAirport, destinationAirport, flightDate, min(totalFare) AS lowestFare,
       dayname(flightDate) AS dayOfWeek
FROM itineraries GROUP BY ALL
"""

DURATION_MINUTES_SQL = f"""
SELECT travelDuration, {positional_minutes_sql('travelDuration')} AS positionalMinutes,
       {iso_minutes_sql('travelDuration')} AS isoMinutes, count(*) AS rowCount
FROM itineraries GROUP BY travelDuration
"""

DISTINCT_LEGS_BY_ROUTE_SQL = """
SELECT startingAirport, destinationAirport, count(DISTINCT legId) AS legs,
       count(DISTINCT flightDate) AS flightDates, count(*) AS rows
FROM itineraries GROUP BY ALL
"""
