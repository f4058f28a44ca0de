"""Forecast of the lowest fare that later searches will still offer.

A low fare tends to rise and a high one to fall, the more so the longer a flight is
still on sale.  The forecast is the current fare times the median change seen in
the past for flights with a like lead time and a like fare against their route's
usual one.  Changes are counted in thousandths, so the medians are exact over any
number of rows and keep a small state; the fitted table has at most one row per
lead-time bucket and fare level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens import workspace
from farelens.functions.money import cents
from farelens.operators.routes import ROUTE
from farelens.plans.shopping import ON_SALE_DAY, offers_by_search_day
from farelens.sources.tables import read_table

FARE_LEVELS = 10
LEVEL_STEPS = 6
MAX_WEEKS = 8
# An untypical change of few flights is drawn towards "no change", which counts as
# this many observations.
STEADY_WEIGHT = 20


def _level(fare: str, usual: str) -> Column:
    """Fare against the route's usual fare, in sixths, the top level open."""
    return F.coalesce(F.least(F.floor(F.try_divide(F.col(fare), F.col(usual)) * LEVEL_STEPS), F.lit(FARE_LEVELS - 1)), F.lit(-1)).cast("int")


def _weeks(flight: str, search: Column) -> Column:
    """Full weeks between search and flight, eight or more as one."""
    return F.least(F.floor(F.datediff(flight, search) / 7), F.lit(MAX_WEEKS)).cast("int")


def usual_fares(offers: DataFrame) -> DataFrame:
    """Mean lowest fare per route over all its search days and flight dates."""
    return offers.groupBy(*ROUTE).agg((F.sum("cents") / F.count("cents") / F.lit(100.0)).alias("usualFare"))


def fare_changes(offers: DataFrame, as_of: dt.date) -> DataFrame:
    """``lead, level, change, observations``: by how much the lowest later fare
    differed from the fare of a search day, for flights gone by ``as_of``.

    Each offer looks at the later search days of its flight date only."""
    later = Window.partitionBy(*ROUTE, "flightDate").orderBy("searchDate").rowsBetween(1, Window.unboundedFollowing)
    gone = offers.where(F.col("flightDate") <= F.lit(as_of)).withColumn("later", F.min("fare").over(later))
    seen = gone.where("later is not null and fare > 0").join(usual_fares(offers), ROUTE)
    change = F.round(F.col("later") / F.col("fare") * 1000).cast("long")
    return (
        seen.groupBy(_weeks("flightDate", F.col("searchDate")).alias("lead"), _level("fare", "usualFare").alias("level"))
        .agg((F.median(change) / 1000).alias("change"), F.count("*").alias("observations"))
    )


def fare_forecast(itineraries: DataFrame, as_of: dt.date = ON_SALE_DAY, prepared: bool = False) -> DataFrame:
    """Per route and flight date on sale at ``as_of``: the current fare, the lowest
    fare expected from later searches, and the one they really brought (null
    without a later search).  The forecast uses rows searched up to ``as_of``.

    The raw rows are read once; the lowest fares per search day are kept and serve
    the fit, the current fares and the outcome."""
    offers = workspace.materialize(offers_by_search_day(itineraries, prepared))
    past = offers.where(F.col("searchDate") <= F.lit(as_of))
    keys = [*ROUTE, "flightDate"]
    ahead = offers.where(F.col("flightDate") >= F.lit(as_of)).groupBy(*keys).agg(
        F.max(F.when(F.col("searchDate") <= F.lit(as_of), F.struct("searchDate", "fare")))["fare"].alias("currentFare"),
        F.min(F.when(F.col("searchDate") > F.lit(as_of), F.col("fare"))).alias("actualLowestFare"),
    )
    placed = ahead.where("currentFare is not null").join(usual_fares(past), ROUTE, "left").withColumns(
        {"lead": _weeks("flightDate", F.lit(as_of)), "level": _level("currentFare", "usualFare")}
    )
    # At most one row per week and fare level, whatever the input.
    forecast = placed.join(F.broadcast(fare_changes(past, as_of)), ["lead", "level"], "left")
    known = F.coalesce("observations", F.lit(0))
    change = (F.coalesce("change", F.lit(1.0)) * known + STEADY_WEIGHT) / (known + STEADY_WEIGHT)
    return forecast.select(
        *keys,
        "currentFare",
        (cents(F.col("currentFare") * change) / F.lit(100.0)).alias("predictedLowestFare"),
        "actualLowestFare",
    )


def run_fare_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_forecast(read_table(spark, tables_dir, "itineraries"))
