"""What a traveller can buy, and whether other dates or airports are cheaper.

Every report first reduces the clean offers to the lowest fare per route, search
day and flight date.  That is a hash aggregate with a partial step in every map
task, so a hot route shrinks before it is shuffled, and exact repeats drop out by
themselves.  Neighbouring flight dates are then compared with windows over a range
of days: a window holds the flight dates on sale on one search day, however many
rows the route has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.money import cents
from farelens.operators.cleaning import clean_itineraries
from farelens.operators.lookups import bounded_broadcast
from farelens.operators.neighbours import airports_within
from farelens.operators.routes import DESTINATION, ORIGIN, ROUTE
from farelens.plans.sql_fragments import VALID_ITINERARIES_SQL, haversine_sql
from farelens.sources.tables import read_table

ON_SALE_DAY = dt.date(2022, 9, 1)
MAX_NIGHTS = 14
FLEXIBLE_DAYS = 3
NEIGHBOUR_KM = 100.0


def offers_by_search_day(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Lowest clean fare per route, search day and flight date, in dollars
    (``fare``) and in whole cents (``cents``)."""
    rows = clean_itineraries(itineraries, distinct=False, prepared=prepared)
    lowest = rows.groupBy(*ROUTE, "searchDate", "flightDate").agg(F.min("totalFare").alias("fare"))
    return lowest.withColumn("cents", cents("fare"))


# -- on sale today -----------------------------------------------------------------

def current_fares(itineraries: DataFrame, as_of: dt.date = ON_SALE_DAY, prepared: bool = False) -> DataFrame:
    """Per route and coming flight date, the cheapest offer of the latest search
    up to ``as_of``, its airline, and the lowest fare of any search so far.

    Offers are reduced to one row per search day and airline; the latest search,
    its lowest fare and the first airline with that fare are one minimum over
    those rows."""
    rows = clean_itineraries(itineraries, distinct=False, prepared=prepared)
    rows = rows.where((F.col("searchDate") <= F.lit(as_of)) & (F.col("flightDate") >= F.lit(as_of)))
    keys = [*ROUTE, "flightDate"]
    offers = rows.groupBy(*keys, "searchDate", "airlineName").agg(F.min("totalFare").alias("fare"))
    order = F.struct(
        (-F.unix_date("searchDate")).alias("recency"), "fare", F.col("airlineName").isNull().alias("unnamed"), "airlineName", "searchDate"
    )
    best = offers.groupBy(*keys).agg(F.min(order).alias("best"), F.min("fare").alias("lowestSeenFare"))
    return best.select(
        *keys,
        F.col("best.searchDate").alias("searchDate"),
        F.col("best.fare").alias("currentFare"),
        F.col("best.airlineName").alias("airlineName"),
        "lowestSeenFare",
        F.datediff("flightDate", F.lit(as_of)).alias("bookingLeadTime"),
    )


# -- other dates -------------------------------------------------------------------

def round_trip_fares(itineraries: DataFrame, max_nights: int = MAX_NIGHTS, prepared: bool = False) -> DataFrame:
    """Cheapest round trip of 1 to ``max_nights`` nights per route and departure
    date, both flights on sale on the same search day.

    Both directions of a pair of airports share one window per search day, ordered
    by flight date; each outbound flight takes the least fare of the other direction
    in the range of days after it.  No join pairs flights."""
    offers = offers_by_search_day(itineraries, prepared).where(F.col(ORIGIN) != F.col(DESTINATION))
    outward = F.col(ORIGIN) < F.col(DESTINATION)
    after = (
        Window.partitionBy(F.least(*ROUTE), F.greatest(*ROUTE), "searchDate")
        .orderBy(F.unix_date("flightDate"))
        .rangeBetween(1, max_nights)
    )
    flight = F.struct("cents", "flightDate", "fare")
    ways = offers.withColumns(
        {"_back": F.min(F.when(~outward, flight)).over(after), "_out": F.min(F.when(outward, flight)).over(after)}
    )
    trips = ways.withColumn("_return", F.when(outward, F.col("_back")).otherwise(F.col("_out"))).where("_return is not null")
    trip = F.struct(
        (F.col("cents") + F.col("_return.cents")).alias("cents"),
        "searchDate",
        F.col("_return.flightDate").alias("returnDate"),
        F.col("fare").alias("outboundFare"),
        F.col("_return.fare").alias("returnFare"),
    )
    best = trips.groupBy(*ROUTE, F.col("flightDate").alias("departureDate")).agg(F.min(trip).alias("trip"))
    return best.select(
        *ROUTE,
        "departureDate",
        "trip.returnDate",
        F.datediff("trip.returnDate", "departureDate").alias("nights"),
        "trip.searchDate",
        "trip.outboundFare",
        "trip.returnFare",
        (F.col("trip.cents") / F.lit(100.0)).alias("totalFare"),
    )


def flexible_date_savings(itineraries: DataFrame, days: int = FLEXIBLE_DAYS, prepared: bool = False) -> DataFrame:
    """What moving a flight by up to ``days`` days saves, per route, search day
    and flight date.  Of equal fares the nearest date wins, then the earlier."""
    offers = offers_by_search_day(itineraries, prepared)
    on_sale = Window.partitionBy(*ROUTE, "searchDate").orderBy(F.unix_date("flightDate"))
    nearest_first = lambda sign: F.struct("cents", (sign * F.unix_date("flightDate")).alias("near"), "flightDate", "fare")
    near = offers.withColumns(
        {
            "_earlier": F.min(nearest_first(-1)).over(on_sale.rangeBetween(-days, -1)),
            "_later": F.min(nearest_first(1)).over(on_sale.rangeBetween(1, days)),
        }
    )

    def option(cents_: str, date: str, fare: str) -> Column:
        distance = F.abs(F.datediff(date, "flightDate"))
        return F.struct(F.col(cents_).alias("cents"), distance.alias("distance"), F.col(date).alias("date"), F.col(fare).alias("fare"))

    moved = [F.when(F.col(side).isNotNull(), option(f"{side}.cents", f"{side}.flightDate", f"{side}.fare")) for side in ("_earlier", "_later")]
    best = near.withColumn("_best", F.least(option("cents", "flightDate", "fare"), *moved))
    return best.select(
        *ROUTE,
        "searchDate",
        "flightDate",
        F.col("fare").alias("lowestFare"),
        F.col("_best.date").alias("bestDate"),
        F.col("_best.fare").alias("bestFare"),
        ((F.col("cents") - F.col("_best.cents")) / F.lit(100.0)).alias("saving"),
    )


# -- other airports ----------------------------------------------------------------

def nearby_airport_savings(
    itineraries: DataFrame, directory: DataFrame, max_km: float = NEIGHBOUR_KM, prepared: bool = False
) -> DataFrame:
    """Routes and flight dates where flying from or to a neighbouring airport is
    cheaper, with the cheapest alternative.

    Each lowest daily fare is offered to every route it could stand in for: the
    routes between its own or neighbouring airports.  One aggregation then sees a
    route's own fare and all its alternatives."""
    rows = clean_itineraries(itineraries, distinct=False, prepared=prepared)
    daily = rows.groupBy(*ROUTE, "flightDate").agg(F.min("totalFare").alias("fare"))
    around = airports_within(directory, max_km).groupBy("code").agg(F.collect_set("neighbour").alias("near"))
    around = bounded_broadcast(around)
    ends = daily.join(around.select(F.col("code").alias(ORIGIN), F.col("near").alias("_near1")), ORIGIN, "left").join(
        around.select(F.col("code").alias(DESTINATION), F.col("near").alias("_near2")), DESTINATION, "left"
    )
    own_or_near = lambda code, near: F.concat(F.array(code), F.coalesce(near, F.array().cast("array<string>")))
    served = ends.select(
        F.col(ORIGIN).alias("alternativeOrigin"),
        F.col(DESTINATION).alias("alternativeDestination"),
        "flightDate",
        "fare",
        F.explode(own_or_near(ORIGIN, "_near1")).alias(ORIGIN),
        "_near2",
    ).select("*", F.explode(own_or_near("alternativeDestination", "_near2")).alias(DESTINATION))
    own = (F.col(ORIGIN) == F.col("alternativeOrigin")) & (F.col(DESTINATION) == F.col("alternativeDestination"))
    other = ~own & (F.col("alternativeOrigin") != F.col("alternativeDestination"))
    best = served.groupBy(*ROUTE, "flightDate").agg(
        F.min(F.when(own, F.col("fare"))).alias("lowestFare"),
        F.min(F.when(other, F.struct("fare", "alternativeOrigin", "alternativeDestination"))).alias("best"),
    )
    cheaper = best.where("best.fare < lowestFare").where(F.col(ORIGIN) != F.col(DESTINATION))
    together = around.select(F.col("code").alias(ORIGIN), F.explode("near").alias(DESTINATION))
    return cheaper.join(bounded_broadcast(together), ROUTE, "left_anti").select(
        *ROUTE,
        "flightDate",
        "lowestFare",
        "best.alternativeOrigin",
        "best.alternativeDestination",
        F.col("best.fare").alias("alternativeFare"),
        ((cents("lowestFare") - cents("best.fare")) / F.lit(100.0)).alias("saving"),
    )


# -- jobs --------------------------------------------------------------------------

def run_current_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_fares(read_table(spark, tables_dir, "itineraries"))


def run_round_trip_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_trip_fares(read_table(spark, tables_dir, "itineraries"))


def run_flexible_date_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flexible_date_savings(read_table(spark, tables_dir, "itineraries"))


def run_nearby_airport_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby_airport_savings(read_table(spark, tables_dir, "itineraries"), read_table(spark, tables_dir, "airport_directory"))


# -- the same results stated as DuckDB SQL -----------------------------------------

CURRENT_FARES_SQL = f"""
WITH seen AS (
  SELECT *, max(searchDate) OVER (PARTITION BY startingAirport, destinationAirport, flightDate) AS latest
  FROM ({VALID_ITINERARIES_SQL}) WHERE searchDate <= DATE '{ON_SALE_DAY}' AND flightDate >= DATE '{ON_SALE_DAY}')
SELECT startingAirport, destinationAirport, flightDate, any_value(latest) AS searchDate,
  min(totalFare) FILTER (WHERE searchDate = latest) AS currentFare,
  first(airlineName ORDER BY totalFare, airlineName NULLS LAST) FILTER (WHERE searchDate = latest) AS airlineName,
  min(totalFare) AS lowestSeenFare, CAST(flightDate - DATE '{ON_SALE_DAY}' AS INTEGER) AS bookingLeadTime
FROM seen GROUP BY startingAirport, destinationAirport, flightDate
"""

_OFFERS_SQL = f"""
SELECT startingAirport, destinationAirport, searchDate, flightDate, min(totalFare) AS fare,
  min(CAST(round(totalFare * 100) AS BIGINT)) AS cents
FROM ({VALID_ITINERARIES_SQL}) GROUP BY ALL
"""

ROUND_TRIP_FARES_SQL = f"""
WITH offers AS ({_OFFERS_SQL})
SELECT startingAirport, destinationAirport, departureDate, returnDate, nights, searchDate, outboundFare, returnFare,
  outboundFare + returnFare AS totalFare
FROM (
  SELECT o.startingAirport, o.destinationAirport, o.flightDate AS departureDate, r.flightDate AS returnDate,
    CAST(r.flightDate - o.flightDate AS INTEGER) AS nights, o.searchDate, o.fare AS outboundFare, r.fare AS returnFare,
    row_number() OVER (PARTITION BY o.startingAirport, o.destinationAirport, o.flightDate
                       ORDER BY o.cents + r.cents, o.searchDate, r.flightDate) AS place
  FROM offers o JOIN offers r ON r.startingAirport = o.destinationAirport AND r.destinationAirport = o.startingAirport
    AND r.searchDate = o.searchDate AND r.flightDate - o.flightDate BETWEEN 1 AND {MAX_NIGHTS}
  WHERE o.startingAirport <> o.destinationAirport)
WHERE place = 1
"""

FLEXIBLE_DATE_SAVINGS_SQL = f"""
WITH offers AS ({_OFFERS_SQL})
SELECT startingAirport, destinationAirport, searchDate, flightDate, lowestFare, bestDate, bestFare, lowestFare - bestFare AS saving
FROM (
  SELECT o.startingAirport, o.destinationAirport, o.searchDate, o.flightDate, o.fare AS lowestFare,
    m.flightDate AS bestDate, m.fare AS bestFare,
    row_number() OVER (PARTITION BY o.startingAirport, o.destinationAirport, o.searchDate, o.flightDate
                       ORDER BY m.cents, abs(m.flightDate - o.flightDate), m.flightDate) AS place
  FROM offers o JOIN offers m ON m.startingAirport = o.startingAirport AND m.destinationAirport = o.destinationAirport
    AND m.searchDate = o.searchDate AND abs(m.flightDate - o.flightDate) <= {FLEXIBLE_DAYS})
WHERE place = 1
"""

NEARBY_AIRPORT_SAVINGS_SQL = f"""
WITH near AS (
  SELECT a.code, b.code AS neighbour FROM airport_directory a JOIN airport_directory b ON a.code <> b.code
  WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= {NEIGHBOUR_KM}),
own_or_near AS (SELECT * FROM near UNION SELECT code, code FROM (
  SELECT startingAirport AS code FROM ({VALID_ITINERARIES_SQL}) UNION SELECT destinationAirport FROM ({VALID_ITINERARIES_SQL}))),
daily AS (
  SELECT startingAirport AS o, destinationAirport AS d, flightDate, min(totalFare) AS fare
  FROM ({VALID_ITINERARIES_SQL}) GROUP BY ALL)
SELECT o, d, flightDate, lowestFare, alternativeOrigin, alternativeDestination, alternativeFare, lowestFare - alternativeFare AS saving
FROM (
  SELECT r.o, r.d, r.flightDate, r.fare AS lowestFare, a.o AS alternativeOrigin, a.d AS alternativeDestination,
    a.fare AS alternativeFare, row_number() OVER (PARTITION BY r.o, r.d, r.flightDate ORDER BY a.fare, a.o, a.d) AS place
  FROM daily r JOIN own_or_near n1 ON n1.code = r.o JOIN own_or_near n2 ON n2.code = r.d
  JOIN daily a ON a.o = n1.neighbour AND a.d = n2.neighbour AND a.flightDate = r.flightDate
  WHERE r.o <> r.d AND a.o <> a.d AND (a.o, a.d) <> (r.o, r.d)
    AND NOT EXISTS (SELECT 1 FROM near WHERE near.code = r.o AND near.neighbour = r.d))
WHERE place = 1 AND alternativeFare < lowestFare
"""
