"""Route-network reports: the cheapest chain of up to three routes between
airports.

Edges are routes weighted by their lowest clean fare, summed in whole cents so
equal costs compare exactly.  Chains are extended one route at a time by
equi-joins on the connecting airport (no cross joins).  A chain may not visit
an airport twice: for three-route chains ``o -> a -> b -> d`` the best two
two-route chains to each ``(o, b)`` with different first stops are kept, which
is exact because at most one of them can pass through ``d``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens import workspace
from farelens.functions.money import cents
from farelens.operators.cleaning import clean_itineraries
from farelens.operators.routes import DESTINATION, ORIGIN
from farelens.plans.sql_fragments import VALID_ITINERARIES_SQL
from farelens.sources.tables import read_table


def route_edges(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """``src, dst, w``: lowest clean fare in cents per route, self-loops out."""
    rows = clean_itineraries(itineraries, distinct=False, prepared=prepared)
    rows = rows.where(F.col(ORIGIN) != F.col(DESTINATION))
    return rows.groupBy(F.col(ORIGIN).alias("src"), F.col(DESTINATION).alias("dst")).agg(
        F.min(cents("totalFare")).alias("w")
    )


def cheapest_connections(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Per ordered airport pair joined by a chain of one to three routes: the
    least total of the routes' lowest fares and the fewest routes reaching it."""
    # One row per route: computed once, then joined with itself three times.
    edges = workspace.materialize(route_edges(itineraries, prepared))
    one = edges.select(
        F.col("src").alias("o"), F.col("dst").alias("d"), F.col("w").alias("cost"), F.lit(1).alias("legs")
    )

    first = edges.select(F.col("src").alias("o"), F.col("dst").alias("a"), F.col("w").alias("w1"))
    second = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("w2"))
    two_paths = first.join(second, "a").where(F.col("b") != F.col("o"))
    two_paths = two_paths.select("o", "a", "b", (F.col("w1") + F.col("w2")).alias("c2"))
    two = two_paths.select("o", F.col("b").alias("d"), F.col("c2").alias("cost"), F.lit(2).alias("legs"))

    best_two = Window.partitionBy("o", "b").orderBy("c2", "a")
    kept = two_paths.withColumn("_rank", F.row_number().over(best_two)).where(F.col("_rank") <= 2)
    third = edges.select(F.col("src").alias("b"), F.col("dst").alias("d"), F.col("w").alias("w3"))
    three_paths = kept.join(third, "b").where((F.col("d") != F.col("o")) & (F.col("d") != F.col("a")))
    three = three_paths.select("o", "d", (F.col("c2") + F.col("w3")).alias("cost"), F.lit(3).alias("legs"))

    chains = one.unionByName(two).unionByName(three)
    best = chains.groupBy("o", "d").agg(F.min(F.struct("cost", "legs")).alias("_best"))
    return best.select(
        F.col("o").alias("origin"),
        F.col("d").alias("destination"),
        (F.col("_best.cost") / F.lit(100.0)).alias("cost"),
        F.col("_best.legs").cast("int").alias("legs"),
    )


def run_cheapest_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cheapest_connections(read_table(spark, tables_dir, "itineraries"))


CHEAPEST_CONNECTIONS_SQL = f"""
WITH e AS (
  SELECT startingAirport AS s, destinationAirport AS t, min(CAST(round(totalFare * 100) AS BIGINT)) AS w
  FROM ({VALID_ITINERARIES_SQL}) WHERE startingAirport <> destinationAirport GROUP BY ALL),
c AS (
  SELECT s AS o, t AS d, w AS cost, 1 AS legs FROM e
  UNION ALL
  SELECT e1.s, e2.t, e1.w + e2.w, 2 FROM e e1 JOIN e e2 ON e1.t = e2.s WHERE e2.t <> e1.s
  UNION ALL
  SELECT e1.s, e3.t, e1.w + e2.w + e3.w, 3 FROM e e1 JOIN e e2 ON e1.t = e2.s JOIN e e3 ON e2.t = e3.s
  WHERE e2.t <> e1.s AND e3.t <> e1.s AND e3.t <> e1.t)
SELECT o AS origin, d AS destination, min(cost) / 100.0 AS cost,
  CAST(arg_min(legs, (cost, legs)) AS INTEGER) AS legs
FROM c GROUP BY o, d
"""
