"""Route fare reports on a small hand-made itinerary table."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farelens.plans import fares

# Made-up itinerary rows covering ties, NULL fares and every duration shape.
ROWS = [
    ("ATL", "BOS", 200.00, "2022-05-22", "PT2H30M", "Delta"),
    ("ATL", "BOS", 150.00, "2022-05-22", "PT4H", "United"),
    ("ATL", "BOS", 100.00, "2022-05-22", "PT4H1M", "Spirit Airlines"),
    ("ATL", "BOS", 90.00, "2022-05-23", "P1DT2H30M", "Frontier Airlines"),
    ("ATL", "BOS", 90.00, "2022-05-24", "PT3H", "Delta"),
    ("ATL", "BOS", None, "2022-05-25", "PT3H", "Alaska Airlines"),
    ("BOS", "ATL", 120.00, "2022-05-22", "PT2H45M", "Delta"),
    ("BOS", "LGA", 60.00, "2022-05-22", "PT45M", "JetBlue Airways"),
    ("BOS", "LGA", 80.00, "2022-05-22", None, "Delta"),
    ("SEA", "BOS", 300.00, "2022-05-22", "PT5H", "Alaska Airlines"),
]


@pytest.fixture(scope="module")
def small(spark):
    schema = (
        "startingAirport string, destinationAirport string, totalFare double, flightDate string, "
        "travelDuration string, airlineName string"
    )
    df = spark.createDataFrame(ROWS, schema)
    return df.withColumn("flightDate", F.to_date("flightDate"))


def test_where_to_fly(small):
    got = {(r.startingAirport, r.destinationAirport): r for r in fares.where_to_fly(small).collect()}
    assert set(got) == {("ATL", "BOS"), ("BOS", "LGA"), ("BOS", "ATL")}
    atl = got[("ATL", "BOS")]
    assert (atl.lowestFare, atl.averageFare) == (90.0, 126.0)
    assert math.isclose(atl.travelTimeInHours, 2.925)
    assert math.isclose(got[("BOS", "LGA")].travelTimeInHours, 45.0)
    assert got[("BOS", "LGA")].averageFare == 70.0


def test_route_fare_stats_uses_iso_minutes(small):
    got = {(r.startingAirport, r.destinationAirport): r for r in fares.route_fare_stats(small).collect()}
    assert math.isclose(got[("ATL", "BOS")].travelTimeInHours, 7.169444, rel_tol=1e-6)
    assert math.isclose(got[("BOS", "LGA")].travelTimeInHours, 0.75)
    assert got[("ATL", "BOS")].rowCount == 6


def test_cheapest_airline_ties_and_nulls(small):
    got = {(r.startingAirport, r.destinationAirport): r for r in fares.cheapest_airline_by_destination(small).collect()}
    assert got[("ATL", "BOS")].cheapestAirline == "Delta"
    assert got[("BOS", "LGA")].cheapestAirline == "JetBlue Airways"
    assert got[("SEA", "BOS")].cheapestFare == 300.0


def test_cheapest_airline_null_name_only_when_all_tied_are_null(spark):
    rows = [("A", "B", 10.0, None), ("A", "B", 10.0, "Zeta"), ("C", "D", 5.0, None), ("E", "F", None, "X")]
    df = spark.createDataFrame(rows, "startingAirport string, destinationAirport string, totalFare double, airlineName string")
    got = {r.startingAirport: r for r in fares.cheapest_airline_by_destination(df).collect()}
    assert got["A"].cheapestAirline == "Zeta"
    assert got["C"].cheapestAirline is None
    assert (got["E"].cheapestFare, got["E"].cheapestAirline, got["E"].averageFare) == (None, None, None)


def test_best_time_to_buy(small):
    got = fares.best_time_to_buy(small, "ATL", "BOS", 240, as_of=dt.date(2025, 3, 14)).orderBy("flightDate").collect()
    assert [(str(r.flightDate), r.lowestFare, r.dayOfWeek, r.bookingLeadTime) for r in got] == [
        ("2022-05-22", 150.0, "Sunday", -1027),
        ("2022-05-23", 90.0, "Monday", -1026),
        ("2022-05-24", 90.0, "Tuesday", -1025),
        ("2022-05-25", None, "Wednesday", -1024),
    ]
    assert fares.best_time_to_buy(small).columns == [
        "startingAirport", "destinationAirport", "lowestFare", "flightDate", "dayOfWeek", "bookingLeadTime",
    ]


def test_raising_the_cap_never_raises_a_fare(small):
    low = {r.flightDate: r.lowestFare for r in fares.when_to_fly(small, max_minutes=200).collect()}
    high = {r.flightDate: r.lowestFare for r in fares.when_to_fly(small, max_minutes=400).collect()}
    for day, fare in low.items():
        assert fare is None or high[day] <= fare


def test_busiest_routes_order_and_ties(spark):
    rows = [("B", "X")] * 3 + [("A", "Y")] * 3 + [(None, "Z")] * 3 + [("C", None)] * 1 + [("A", "X")] * 2
    df = spark.createDataFrame(rows, "startingAirport string, destinationAirport string")
    got = [tuple(r) for r in fares.busiest_routes(df, n=4).collect()]
    assert got == [(None, "Z", 3), ("A", "Y", 3), ("B", "X", 3), ("A", "X", 2)]


def test_route_counts_sum_to_rows(spark, sf001):
    from farelens.sources.tables import read_table

    itineraries = read_table(spark, sf001, "itineraries")
    total = fares.route_counts(itineraries).agg(F.sum("numFlights")).first()[0]
    assert total == itineraries.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from farelens.sources.tables import read_table

    itineraries = read_table(spark, sf001, "itineraries")
    first = sorted(map(tuple, fares.where_to_fly(itineraries).collect()), key=str)
    second = sorted(map(tuple, fares.where_to_fly(itineraries.repartition(13)).collect()), key=str)
    assert first == second


def test_approximations_within_bounds(spark, sf001):
    from farelens.sources.tables import read_table

    itineraries = read_table(spark, sf001, "itineraries")
    exact = {(r.startingAirport, r.destinationAirport): r.legs for r in fares.distinct_legs_by_route(itineraries).collect()}
    for r in fares.approx_distinct_legs(itineraries).collect():
        true = exact[(r.startingAirport, r.destinationAirport)]
        assert abs(r.approxLegs - true) <= 0.05 * true
    quantiles = fares.approx_fare_quantiles(itineraries).collect()
    fares_by_route = {}
    for r in itineraries.select("startingAirport", "destinationAirport", "totalFare").where("totalFare is not null").collect():
        fares_by_route.setdefault((r[0], r[1]), []).append(r[2])
    for r in quantiles:
        values = sorted(fares_by_route[(r.startingAirport, r.destinationAirport)])
        n = len(values)
        assert r.offers == n
        for q, got in ((0.5, r.medianFare), (0.9, r.p90Fare)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks)
        assert values[0] <= r.medianFare <= r.p90Fare <= values[-1]
