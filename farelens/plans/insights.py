"""Fare insights over clean itinerary rows (see :mod:`farelens.operators.cleaning`).

Pattern used throughout: the raw rows are reduced by hash aggregates with a
partial step in every map task (so a route holding a third of the table costs
one row per task), and any ranking, window or join-back runs on those small
per-route aggregates, never on raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens import workspace
from farelens.functions.dates import booking_lead_days, weekday_name, weekday_number
from farelens.functions.durations import iso_minutes
from farelens.functions.money import cents, mean_from_parts
from farelens.functions.text import first_segment
from farelens.operators.cleaning import clean_itineraries
from farelens.operators.fares import fare_summary
from farelens.operators.lookups import bounded_broadcast
from farelens.operators.routes import DESTINATION, MAIN_AIRPORTS, ORIGIN, ROUTE
from farelens.plans.sql_fragments import CLEAN_ITINERARIES_SQL, VALID_ITINERARIES_SQL, exact_mean_sql, iso_minutes_sql
from farelens.sources.tables import read_table

AS_OF = dt.date(2025, 3, 14)


def _lead_days() -> Column:
    return F.datediff("flightDate", "searchDate")


def lead_time_fare_curve(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Offers, lowest and exact mean fare per route and days booked ahead."""
    clean = clean_itineraries(itineraries, prepared=prepared)
    rows = clean.select(*ROUTE, _lead_days().alias("leadDays"), "totalFare")
    return fare_summary(rows, [*ROUTE, "leadDays"], extra=[F.count(F.lit(1)).alias("offers")]).select(
        *ROUTE, "leadDays", "offers", "lowestFare", "averageFare"
    )


def best_booking_lead(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Per route, the lead time with the lowest mean fare (ties: fewest days)
    and the route's overall exact mean fare."""
    clean = clean_itineraries(itineraries, prepared=prepared)
    rows = clean.select(*ROUTE, _lead_days().alias("leadDays"), cents("totalFare").alias("_c"))
    curve = rows.groupBy(*ROUTE, "leadDays").agg(F.sum("_c").alias("_s"), F.count(F.lit(1)).alias("_n"))
    curve = curve.withColumn("_avg", mean_from_parts("_s", "_n"))
    per_route = curve.groupBy(*ROUTE).agg(
        F.min(F.struct("_avg", "leadDays")).alias("_best"),
        F.sum("_s").alias("_s"),
        F.sum("_n").alias("_n"),
    )
    return per_route.select(
        *ROUTE,
        F.col("_best.leadDays").alias("bestLeadDays"),
        F.col("_best._avg").alias("bestAverageFare"),
        mean_from_parts("_s", "_n").alias("routeAverageFare"),
    )


def weekday_fare_profile(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Offers, lowest and mean fare per route and departure weekday, flagging
    the weekday with the lowest mean (ties: earliest weekday from Monday)."""
    rows = clean_itineraries(itineraries, prepared=prepared).select(
        *ROUTE, weekday_name("flightDate").alias("dayOfWeek"), weekday_number("flightDate").alias("_wd"), "totalFare"
    )
    profile = fare_summary(rows, [*ROUTE, "dayOfWeek", "_wd"], extra=[F.count(F.lit(1)).alias("offers")])
    best = Window.partitionBy(*ROUTE)
    cheapest = F.min(F.struct("averageFare", "_wd")).over(best)
    return profile.select(
        *ROUTE,
        "dayOfWeek",
        "offers",
        "lowestFare",
        "averageFare",
        (cheapest["_wd"] == F.col("_wd")).alias("cheapestWeekday"),
    )


def _daily_minima(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "flightDate").agg(F.min("totalFare").alias("lowestFare"))


def cheapest_day_per_route(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Per route: the lowest fare, its earliest flight date and weekday, and
    how many dates reach it.  Repeats cannot change minima, so no repeat
    removal is needed."""
    daily = _daily_minima(clean_itineraries(itineraries, distinct=False, prepared=prepared), ROUTE)
    route_min = F.min("lowestFare").over(Window.partitionBy(*ROUTE))
    at_min = daily.withColumn("_min", route_min).where(F.col("lowestFare") == F.col("_min"))
    best = at_min.groupBy(*ROUTE).agg(
        F.min("lowestFare").alias("lowestFare"),
        F.min("flightDate").alias("flightDate"),
        F.count(F.lit(1)).alias("datesAtLowest"),
    )
    weekday = weekday_name("flightDate").alias("dayOfWeek")
    return best.select(*ROUTE, "lowestFare", "flightDate", weekday, "datesAtLowest")


def fare_history_by_search_day(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Lowest fare per route and search day with the change from the route's
    previous search day.  The window runs over one row per search day."""
    rows = clean_itineraries(itineraries, prepared=prepared).select(*ROUTE, "searchDate", "totalFare")
    days = rows.groupBy(*ROUTE, "searchDate").agg(
        F.count(F.lit(1)).alias("offers"), F.min("totalFare").alias("lowestFare")
    )
    previous = F.lag("lowestFare").over(Window.partitionBy(*ROUTE).orderBy("searchDate"))
    return days.select(
        *ROUTE,
        "searchDate",
        "offers",
        "lowestFare",
        previous.alias("previousLowestFare"),
        (F.col("lowestFare") - previous).alias("change"),
    )


def price_drops(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Leg and flight-date fares that fell since the previous search of the
    same leg and date.  Rows are first reduced to one fare per leg, date and
    search day; the window then sees at most one row per search day."""
    clean = clean_itineraries(itineraries, prepared=prepared)
    rows = clean.select("legId", "flightDate", "searchDate", *ROUTE, "totalFare")
    cheapest = F.min(F.struct(F.col("totalFare").alias("fare"), *ROUTE)).alias("_cheapest")
    fares = rows.groupBy("legId", "flightDate", "searchDate").agg(cheapest).select(
        "legId", "flightDate", "searchDate", "_cheapest.*"
    )
    series = Window.partitionBy("legId", "flightDate").orderBy("searchDate")
    with_previous = fares.select(
        "*",
        F.lag("searchDate").over(series).alias("previousSearchDate"),
        F.lag("fare").over(series).alias("previousFare"),
    )
    drops = with_previous.where(F.col("fare") < F.col("previousFare"))
    return drops.select(
        "legId",
        "flightDate",
        "searchDate",
        *ROUTE,
        "previousSearchDate",
        "previousFare",
        "fare",
        (F.col("previousFare") - F.col("fare")).alias("drop"),
    )


def _split_means(df: DataFrame, flag: Column, yes: str, no: str) -> DataFrame:
    """Offers and exact mean fare of rows where ``flag`` is true / false."""
    c = cents("totalFare")
    return df.groupBy(*ROUTE).agg(
        F.count(F.when(flag, F.lit(1))).alias(f"{yes}Offers"),
        F.count(F.when(~flag, F.lit(1))).alias(f"{no}Offers"),
        mean_from_parts(F.sum(F.when(flag, c)), F.count(F.when(flag, F.lit(1)))).alias(f"{yes}AverageFare"),
        mean_from_parts(F.sum(F.when(~flag, c)), F.count(F.when(~flag, F.lit(1)))).alias(f"{no}AverageFare"),
    )


def nonstop_premium(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Mean fare of nonstop against connecting offers per route."""
    clean = clean_itineraries(itineraries, prepared=prepared)
    stats = _split_means(clean, F.col("isNonStop"), "nonstop", "connecting")
    return stats.withColumn("premium", F.col("nonstopAverageFare") - F.col("connectingAverageFare"))


def basic_economy_discount(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """How much cheaper basic economy is than other offers, per route."""
    clean = clean_itineraries(itineraries, prepared=prepared)
    stats = _split_means(clean, F.col("isBasicEconomy"), "basic", "other")
    stats = stats.where((F.col("basicOffers") > 0) & (F.col("otherOffers") > 0))
    discount = F.when(
        F.col("otherAverageFare") != 0, 1 - F.try_divide(F.col("basicAverageFare"), F.col("otherAverageFare"))
    )
    return stats.select(*ROUTE, "basicAverageFare", "otherAverageFare", discount.alias("discount"))


def refundable_premium(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Extra paid for refundable fares over non-refundable ones, per route."""
    clean = clean_itineraries(itineraries, prepared=prepared)
    stats = _split_means(clean, F.col("isRefundable"), "refundable", "other")
    stats = stats.where((F.col("refundableOffers") > 0) & (F.col("otherOffers") > 0))
    return stats.select(
        *ROUTE,
        "refundableAverageFare",
        "otherAverageFare",
        (F.col("refundableAverageFare") - F.col("otherAverageFare")).alias("premium"),
    )


def airline_share_by_origin(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Each first-segment airline's share of the offers leaving each origin."""
    rows = clean_itineraries(itineraries, prepared=prepared).where(F.col("airlineName").isNotNull())
    counts = rows.groupBy(ORIGIN, first_segment("airlineName").alias("airline")).agg(
        F.count(F.lit(1)).alias("offers")
    )
    total = F.sum("offers").over(Window.partitionBy(ORIGIN))
    return counts.select(ORIGIN, "airline", "offers", (F.col("offers") / total).alias("share"))


def monthly_lowest_fare(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Lowest fare, its earliest date and the exact mean per route and month."""
    rows = clean_itineraries(itineraries, prepared=prepared).select(*ROUTE, "flightDate", "totalFare")
    daily = rows.groupBy(*ROUTE, "flightDate").agg(
        F.min("totalFare").alias("_min"), F.sum(cents("totalFare")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    monthly = daily.groupBy(*ROUTE, F.trunc("flightDate", "month").alias("month")).agg(
        F.min(F.struct("_min", "flightDate")).alias("_best"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n")
    )
    return monthly.select(
        *ROUTE,
        "month",
        F.col("_best._min").alias("lowestFare"),
        F.col("_best.flightDate").alias("flightDate"),
        mean_from_parts("_s", "_n").alias("averageFare"),
    )


def best_time_to_buy_all_routes(
    itineraries: DataFrame, max_minutes: int = 240, as_of=AS_OF, prepared: bool = False
) -> DataFrame:
    """Daily lowest fare, weekday and lead time for every route, keeping
    offers whose strict ISO duration is at most ``max_minutes``."""
    rows = clean_itineraries(itineraries, distinct=False, prepared=prepared)
    rows = rows.where(iso_minutes("travelDuration") <= max_minutes)
    daily = _daily_minima(rows, ROUTE)
    return daily.select(
        *ROUTE,
        "lowestFare",
        "flightDate",
        weekday_name("flightDate").alias("dayOfWeek"),
        booking_lead_days("flightDate", as_of).alias("bookingLeadTime"),
    )


def cheapest_airline_wins(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """How often each airline (as stored) holds the lowest fare of a route and
    flight date, and how many of those wins are shared.

    Rows are reduced once to the lowest fare per route, date and airline; the
    winners of a route-date are then found within that small aggregate, so
    raw rows are never joined back."""
    rows = clean_itineraries(itineraries, distinct=False, prepared=prepared).where(F.col("airlineName").isNotNull())
    keys = [*ROUTE, "flightDate"]
    per_airline = rows.groupBy(*keys, "airlineName").agg(F.min("totalFare").alias("_fare"))
    route_date = Window.partitionBy(*keys)
    with_best = per_airline.withColumn("_best", F.min("_fare").over(route_date))
    winners = with_best.where(F.col("_fare") == F.col("_best"))
    flagged = winners.withColumn("_shared", F.count(F.lit(1)).over(route_date) > 1)
    return flagged.groupBy(ORIGIN, "airlineName").agg(
        F.count(F.lit(1)).alias("wins"), F.count(F.when(F.col("_shared"), F.lit(1))).alias("sharedWins")
    )


def origin_destination_fare_matrix(
    itineraries: DataFrame, airports=MAIN_AIRPORTS, prepared: bool = False
) -> DataFrame:
    """Lowest fare from each main origin (rows) to each main destination
    (columns).  The pivot values are given, so Spark needs no extra pass to
    discover them."""
    airports = list(airports)
    rows = clean_itineraries(itineraries, distinct=False, prepared=prepared).where(
        F.col(ORIGIN).isin(airports) & F.col(DESTINATION).isin(airports) & (F.col(ORIGIN) != F.col(DESTINATION))
    )
    matrix = rows.groupBy(ORIGIN).pivot(DESTINATION, airports).agg(F.min("totalFare"))
    spark = itineraries.sparkSession
    origin_schema = T.StructType([T.StructField(ORIGIN, T.StringType())])
    origins = spark.createDataFrame([(code,) for code in airports], origin_schema)
    full = origins.join(matrix, ORIGIN, "left")
    return full.select(ORIGIN, *[F.col(code).cast("double").alias(code) for code in airports])


def seat_scarcity_fares(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Offers, exact mean and lowest fare per route and seats remaining."""
    rows = clean_itineraries(itineraries, prepared=prepared).where(F.col("seatsRemaining").isNotNull())
    stats = fare_summary(rows, [*ROUTE, "seatsRemaining"], extra=[F.count(F.lit(1)).alias("offers")])
    return stats.select(*ROUTE, "seatsRemaining", "offers", "averageFare", "lowestFare")


def fare_outliers(itineraries: DataFrame, threshold: float = 3.0, prepared: bool = False) -> DataFrame:
    """Clean offers more than ``threshold`` population standard deviations
    from their route's exact mean fare.  Route statistics are one row per
    route: they are stored and, after a check of their number, broadcast, so raw
    rows are never shuffled by route."""
    clean = clean_itineraries(itineraries, prepared=prepared)
    rows = clean.select("legId", "searchDate", "flightDate", *ROUTE, "totalFare")
    stats = rows.groupBy(*ROUTE).agg(
        mean_from_parts(F.sum(cents("totalFare")), F.count(F.lit(1))).alias("_m"),
        F.stddev_pop("totalFare").alias("_s"),
    )
    joined = rows.join(bounded_broadcast(workspace.materialize(stats)), ROUTE).where(
        (F.col("_s") > 0) & (F.abs(F.col("totalFare") - F.col("_m")) > threshold * F.col("_s"))
    )
    z_score = (F.col("totalFare") - F.col("_m")) / F.col("_s")
    return joined.select("legId", "searchDate", "flightDate", *ROUTE, "totalFare", z_score.alias("zScore"))


def connection_hubs(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Connection airports (every segment arrival but the last): itineraries
    through each, distinct routes and exact mean fare."""
    rows = clean_itineraries(itineraries, prepared=prepared).select(*ROUTE, "totalFare", "segmentsArrivalAirportCode")
    parts = F.split(F.col("segmentsArrivalAirportCode"), r"\|\|", -1)
    hubs = F.array_distinct(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))))
    exploded = rows.select(*ROUTE, "totalFare", F.explode(hubs).alias("hub"))
    return exploded.groupBy("hub").agg(
        F.count(F.lit(1)).alias("itineraries"),
        F.count_distinct(*ROUTE).alias("routes"),
        mean_from_parts(F.sum(cents("totalFare")), F.count(F.lit(1))).alias("averageFare"),
    )


def route_fare_trend(itineraries: DataFrame, accuracy: int = 10_000, prepared: bool = False) -> DataFrame:
    """Median clean fare per route and flight week (weeks start on Monday),
    with the change from the route's previous week present.  The median is an
    approximate quantile sketch per route and week; the window runs over one
    row per week."""
    week = F.date_trunc("week", "flightDate").cast("date").alias("week")
    rows = clean_itineraries(itineraries, prepared=prepared).select(*ROUTE, week, "totalFare")
    weekly = rows.groupBy(*ROUTE, "week").agg(
        F.count(F.lit(1)).alias("offers"), F.percentile_approx("totalFare", 0.5, accuracy).alias("medianFare")
    )
    previous = F.lag("medianFare").over(Window.partitionBy(*ROUTE).orderBy("week"))
    return weekly.select(
        *ROUTE,
        "week",
        "offers",
        "medianFare",
        previous.alias("previousMedianFare"),
        (F.col("medianFare") - previous).alias("change"),
    )


# -- jobs ------------------------------------------------------------------------

def _it(spark, tables_dir):
    return read_table(spark, tables_dir, "itineraries")


def run_lead_time_fare_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_time_fare_curve(_it(spark, tables_dir))


def run_best_booking_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_booking_lead(_it(spark, tables_dir))


def run_weekday_fare_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_fare_profile(_it(spark, tables_dir))


def run_cheapest_day_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cheapest_day_per_route(_it(spark, tables_dir))


def run_fare_history_by_search_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_history_by_search_day(_it(spark, tables_dir))


def run_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_drops(_it(spark, tables_dir))


def run_nonstop_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nonstop_premium(_it(spark, tables_dir))


def run_basic_economy_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basic_economy_discount(_it(spark, tables_dir))


def run_refundable_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refundable_premium(_it(spark, tables_dir))


def run_airline_share_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_share_by_origin(_it(spark, tables_dir))


def run_monthly_lowest_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_lowest_fare(_it(spark, tables_dir))


def run_best_time_to_buy_all_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the result partitioned by origin and returns the stored rows."""
    result = best_time_to_buy_all_routes(_it(spark, tables_dir))
    path = workspace.new_folder(spark, "best_time_to_buy_all_routes")
    result.repartition(ORIGIN).write.mode("errorifexists").partitionBy(ORIGIN).parquet(path)
    schema = T.StructType(
        [
            T.StructField(DESTINATION, T.StringType()),
            T.StructField("lowestFare", T.DoubleType()),
            T.StructField("flightDate", T.DateType()),
            T.StructField("dayOfWeek", T.StringType()),
            T.StructField("bookingLeadTime", T.IntegerType()),
            T.StructField(ORIGIN, T.StringType()),
        ]
    )
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(ORIGIN, DESTINATION, "lowestFare", "flightDate", "dayOfWeek", "bookingLeadTime")


def run_cheapest_airline_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cheapest_airline_wins(_it(spark, tables_dir))


def run_origin_destination_fare_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return origin_destination_fare_matrix(_it(spark, tables_dir))


def run_seat_scarcity_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seat_scarcity_fares(_it(spark, tables_dir))


def run_fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_outliers(_it(spark, tables_dir))


def run_route_fare_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_fare_trend(_it(spark, tables_dir))


def run_connection_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connection_hubs(_it(spark, tables_dir))


# -- the same results stated as DuckDB SQL ---------------------------------------

_CLEAN = f"({CLEAN_ITINERARIES_SQL})"
_VALID = f"({VALID_ITINERARIES_SQL})"
_MAIN_LIST = ", ".join(f"'{code}'" for code in MAIN_AIRPORTS)

LEAD_TIME_FARE_CURVE_SQL = f"""
SELECT startingAirport, destinationAirport, CAST(flightDate - searchDate AS INTEGER) AS leadDays,
  count(*) AS offers, min(totalFare) AS lowestFare, {exact_mean_sql('totalFare')} AS averageFare
FROM {_CLEAN} GROUP BY ALL
"""

BEST_BOOKING_LEAD_SQL = f"""
WITH curve AS ({LEAD_TIME_FARE_CURVE_SQL}),
best AS (
  SELECT *, row_number() OVER (PARTITION BY startingAirport, destinationAirport ORDER BY averageFare, leadDays) AS rn
  FROM curve),
route AS (SELECT startingAirport, destinationAirport, {exact_mean_sql('totalFare')} AS routeAverageFare FROM {_CLEAN} GROUP BY ALL)
SELECT b.startingAirport, b.destinationAirport, b.leadDays AS bestLeadDays, b.averageFare AS bestAverageFare,
  r.routeAverageFare
FROM best b JOIN route r USING (startingAirport, destinationAirport) WHERE rn = 1
"""

WEEKDAY_FARE_PROFILE_SQL = f"""
WITH p AS (
  SELECT startingAirport, destinationAirport, dayname(flightDate) AS dayOfWeek, isodow(flightDate) AS wd,
    count(*) AS offers, min(totalFare) AS lowestFare, {exact_mean_sql('totalFare')} AS averageFare
  FROM {_CLEAN} GROUP BY ALL)
SELECT startingAirport, destinationAirport, dayOfWeek, offers, lowestFare, averageFare,
  wd = first(wd ORDER BY averageFare, wd) OVER (PARTITION BY startingAirport, destinationAirport) AS cheapestWeekday
FROM p
"""

CHEAPEST_DAY_PER_ROUTE_SQL = f"""
WITH d AS (SELECT startingAirport, destinationAirport, flightDate, min(totalFare) AS f FROM {_VALID} GROUP BY ALL),
m AS (SELECT *, min(f) OVER (PARTITION BY startingAirport, destinationAirport) AS mf FROM d)
SELECT startingAirport, destinationAirport, min(f) AS lowestFare, min(flightDate) AS flightDate,
  dayname(min(flightDate)) AS dayOfWeek, count(*) AS datesAtLowest
FROM m WHERE f = mf GROUP BY ALL
"""

FARE_HISTORY_BY_SEARCH_DAY_SQL = f"""
SELECT *, lowestFare - previousLowestFare AS change FROM (
  SELECT *, lag(lowestFare) OVER (PARTITION BY startingAirport, destinationAirport ORDER BY searchDate)
    AS previousLowestFare
  FROM (SELECT startingAirport, destinationAirport, searchDate, count(*) AS offers, min(totalFare) AS lowestFare
        FROM {_CLEAN} GROUP BY ALL))
"""

PRICE_DROPS_SQL = f"""
SELECT legId, flightDate, searchDate, startingAirport, destinationAirport, previousSearchDate, previousFare, fare,
  previousFare - fare AS "drop"
FROM (
  SELECT *, lag(searchDate) OVER w AS previousSearchDate, lag(fare) OVER w AS previousFare FROM (
    SELECT legId, flightDate, searchDate, startingAirport, destinationAirport, min(totalFare) AS fare
    FROM {_CLEAN} GROUP BY ALL)
  WINDOW w AS (PARTITION BY legId, flightDate ORDER BY searchDate))
WHERE fare < previousFare
"""


def _split_sql(flag: str, yes: str, no: str) -> str:
    def mean(cond: str) -> str:
        return (
            f"sum(CASE WHEN {cond} THEN CAST(round(totalFare * 100) AS BIGINT) END)::DOUBLE"
            f" / (count(CASE WHEN {cond} THEN 1 END) * 100.0)"
        )

    return f"""
SELECT startingAirport, destinationAirport,
  count(CASE WHEN {flag} THEN 1 END) AS {yes}Offers, count(CASE WHEN NOT {flag} THEN 1 END) AS {no}Offers,
  {mean(flag)} AS {yes}AverageFare, {mean('NOT ' + flag)} AS {no}AverageFare
FROM {_CLEAN} GROUP BY ALL
"""


NONSTOP_PREMIUM_SQL = f"""
SELECT *, nonstopAverageFare - connectingAverageFare AS premium FROM ({_split_sql('isNonStop', 'nonstop', 'connecting')})
"""

BASIC_ECONOMY_DISCOUNT_SQL = f"""
SELECT startingAirport, destinationAirport, basicAverageFare, otherAverageFare,
  CASE WHEN otherAverageFare <> 0 THEN 1 - basicAverageFare / otherAverageFare END AS discount
FROM ({_split_sql('isBasicEconomy', 'basic', 'other')}) WHERE basicOffers > 0 AND otherOffers > 0
"""

REFUNDABLE_PREMIUM_SQL = f"""
SELECT startingAirport, destinationAirport, refundableAverageFare, otherAverageFare,
  refundableAverageFare - otherAverageFare AS premium
FROM ({_split_sql('isRefundable', 'refundable', 'other')}) WHERE refundableOffers > 0 AND otherOffers > 0
"""

AIRLINE_SHARE_BY_ORIGIN_SQL = f"""
SELECT startingAirport, airline, offers, offers / sum(offers) OVER (PARTITION BY startingAirport) AS share FROM (
  SELECT startingAirport, split_part(airlineName, '||', 1) AS airline, count(*) AS offers
  FROM {_CLEAN} WHERE airlineName IS NOT NULL GROUP BY ALL)
"""

MONTHLY_LOWEST_FARE_SQL = f"""
SELECT startingAirport, destinationAirport, date_trunc('month', flightDate)::DATE AS month,
  min(totalFare) AS lowestFare, arg_min(flightDate, (totalFare, flightDate)) AS flightDate,
  {exact_mean_sql('totalFare')} AS averageFare
FROM {_CLEAN} GROUP BY ALL
"""

BEST_TIME_TO_BUY_ALL_ROUTES_SQL = f"""
SELECT startingAirport, destinationAirport, min(totalFare) AS lowestFare, flightDate, dayname(flightDate) AS dayOfWeek,
  CAST(flightDate - DATE '2025-03-14' AS INTEGER) AS bookingLeadTime
FROM {_VALID} WHERE {iso_minutes_sql('travelDuration')} <= 240 GROUP BY ALL
"""

CHEAPEST_AIRLINE_WINS_SQL = f"""
WITH r AS (SELECT * FROM {_VALID} WHERE airlineName IS NOT NULL),
m AS (SELECT startingAirport, destinationAirport, flightDate, min(totalFare) AS f FROM r GROUP BY ALL),
w AS (SELECT DISTINCT r.startingAirport, r.destinationAirport, r.flightDate, r.airlineName
      FROM r JOIN m USING (startingAirport, destinationAirport, flightDate) WHERE r.totalFare = m.f),
n AS (SELECT *, count(*) OVER (PARTITION BY startingAirport, destinationAirport, flightDate) AS k FROM w)
SELECT startingAirport, airlineName, count(*) AS wins, count(*) FILTER (WHERE k > 1) AS sharedWins
FROM n GROUP BY ALL
"""

ORIGIN_DESTINATION_FARE_MATRIX_SQL = f"""
WITH m AS (
  SELECT startingAirport, destinationAirport, min(totalFare) AS f FROM {_VALID}
  WHERE startingAirport IN ({_MAIN_LIST}) AND destinationAirport IN ({_MAIN_LIST})
    AND startingAirport <> destinationAirport GROUP BY ALL),
o AS (SELECT unnest([{_MAIN_LIST}]) AS startingAirport)
SELECT o.startingAirport,
  {", ".join(f"max(CASE WHEN m.destinationAirport = '{c}' THEN m.f END) AS {c}" for c in MAIN_AIRPORTS)}
FROM o LEFT JOIN m USING (startingAirport) GROUP BY o.startingAirport
"""

SEAT_SCARCITY_FARES_SQL = f"""
SELECT startingAirport, destinationAirport, seatsRemaining, count(*) AS offers,
  {exact_mean_sql('totalFare')} AS averageFare, min(totalFare) AS lowestFare
FROM {_CLEAN} WHERE seatsRemaining IS NOT NULL GROUP BY ALL
"""

FARE_OUTLIERS_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN}),
s AS (SELECT startingAirport, destinationAirport, {exact_mean_sql('totalFare')} AS m, stddev_pop(totalFare) AS sd
      FROM c GROUP BY ALL)
SELECT legId, searchDate, flightDate, startingAirport, destinationAirport, totalFare, (totalFare - m) / sd AS zScore
FROM c JOIN s USING (startingAirport, destinationAirport)
WHERE sd > 0 AND abs(totalFare - m) > 3 * sd
"""

CONNECTION_HUBS_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN}),
h AS (
  SELECT startingAirport, destinationAirport, totalFare,
    unnest(list_distinct(string_split(segmentsArrivalAirportCode, '||')[1:-2])) AS hub
  FROM c WHERE segmentsArrivalAirportCode IS NOT NULL)
SELECT hub, count(*) AS itineraries, count(DISTINCT (startingAirport, destinationAirport)) AS routes,
  {exact_mean_sql('totalFare')} AS averageFare
FROM h GROUP BY hub
"""
