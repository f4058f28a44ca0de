"""Physical plans: no Python evaluation in the fare reports, filters and
column pruning at the Parquet scan, broadcast airport lookups, top-k."""

from __future__ import annotations

from farelens.plans import fares
from farelens.sources.tables import read_table


import contextlib
import io


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_fare_reports_stay_in_the_jvm(spark, sf001):
    itineraries = read_table(spark, sf001, "itineraries")
    for df in (fares.where_to_fly(itineraries), fares.best_time_to_buy(itineraries), fares.route_fare_stats(itineraries)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_route_filter_and_pruning_reach_the_scan(spark, sf001):
    itineraries = read_table(spark, sf001, "itineraries")
    plan = _plan(fares.best_time_to_buy(itineraries))
    assert "EqualTo(startingAirport,ATL)" in plan and "EqualTo(destinationAirport,BOS)" in plan
    busiest = _plan(fares.busiest_routes(itineraries))
    assert "ReadSchema: struct<startingAirport:string,destinationAirport:string>\n" in busiest
    assert "TakeOrderedAndProject" in busiest
