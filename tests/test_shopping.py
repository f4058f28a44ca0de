"""Offers on sale, other dates and airports, and the forecast: hand-made rows for
ties and edges, and the laws every result keeps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelens.operators.neighbours import airports_within
from farelens.plans import forecast, shopping
from farelens.sources.tables import ITINERARIES, read_table

DAY = dt.date(2022, 9, 1)


def _offers(spark, rows):
    """Itinerary rows from ``(origin, destination, search day, flight day, fare,
    airline)``, days counted from ``DAY``; other columns are null."""
    names = ITINERARIES.fieldNames()
    made = []
    for origin, destination, search, flight, fare, airline in rows:
        row = dict.fromkeys(names)
        row.update(
            startingAirport=origin, destinationAirport=destination, totalFare=fare, airlineName=airline,
            searchDate=DAY + dt.timedelta(search), flightDate=None if flight is None else DAY + dt.timedelta(flight),
        )
        made.append(tuple(row[name] for name in names))
    return spark.createDataFrame(made, ITINERARIES)


def test_current_fare_is_of_the_latest_search_and_names_the_first_airline(spark):
    rows = [
        (" atl", "BOS", -3, 5, 80.0, "Old"), ("ATL", "BOS", -1, 5, 90.0, None), ("ATL", "BOS", -1, 5, 90.0, "Zed"),
        ("ATL", "BOS", -1, 5, 90.0, "Ace"), ("ATL", "BOS", 1, 5, 10.0, "Later"), ("ATL", "BOS", -1, None, 1.0, "No date"),
        ("ATL", "BOS", -9, -1, 1.0, "Gone"), ("ATL", "LAX", 0, 0, 50.0, None),
    ]
    got = shopping.current_fares(_offers(spark, rows), DAY).collect()
    assert {(r.destinationAirport, r.currentFare, r.airlineName, r.lowestSeenFare, r.bookingLeadTime) for r in got} == {
        ("BOS", 90.0, "Ace", 80.0, 5), ("LAX", 50.0, None, 50.0, 0),
    }


def test_round_trip_takes_the_earliest_search_and_return_of_equal_sums(spark):
    rows = [
        ("ATL", "BOS", 0, 10, 100.0, None), ("BOS", "ATL", 0, 12, 60.0, None), ("BOS", "ATL", 0, 11, 60.0, None),
        ("BOS", "ATL", 0, 10, 1.0, None), ("BOS", "ATL", 0, 25, 1.0, None), ("ATL", "BOS", 1, 10, 80.0, None),
        ("BOS", "ATL", 1, 11, 80.0, None), ("ATL", "ATL", 0, 10, 1.0, None),
    ]
    trips = {(r.startingAirport, r.departureDate): r for r in shopping.round_trip_fares(_offers(spark, rows)).collect()}
    best = trips["ATL", DAY + dt.timedelta(10)]
    assert (best.totalFare, best.searchDate, best.nights) == (160.0, DAY, 1)
    assert set(trips) == {("ATL", DAY + dt.timedelta(10))}


def test_longer_stays_never_raise_a_round_trip(spark, sf0001):
    itineraries = read_table(spark, sf0001, "itineraries")
    keys = ["startingAirport", "destinationAirport", "departureDate"]
    short = shopping.round_trip_fares(itineraries, 7).select(*keys, F.col("totalFare").alias("short"))
    joined = short.join(shopping.round_trip_fares(itineraries, 14), keys, "left")
    assert joined.where("totalFare is null or totalFare > short").count() == 0


def test_moved_flight_takes_the_nearest_of_equal_dates(spark):
    rows = [("ATL", "BOS", 0, day, fare, None) for day, fare in ((7, 50.0), (8, 50.0), (10, 90.0), (12, 50.0), (14, 1.0))]
    got = {(r.flightDate - DAY).days: ((r.bestDate - DAY).days, r.saving) for r in shopping.flexible_date_savings(_offers(spark, rows)).collect()}
    assert got == {7: (7, 0.0), 8: (8, 0.0), 10: (8, 40.0), 12: (14, 49.0), 14: (14, 0.0)}


def test_neighbours_across_the_date_line_and_at_the_pole(spark):
    places = [
        ("AAA", 0.0, 179.9), ("BBB", 0.0, -179.9), ("CCC", 89.9, 0.0), ("DDD", 89.9, 180.0), ("EEE", 10.0, 10.0),
        ("FFF", None, 10.0), ("GGG", float("nan"), 10.0),
    ]
    directory = spark.createDataFrame(places, "code string, latitude double, longitude double")
    got = {(r.code, r.neighbour) for r in airports_within(directory, 100.0).collect()}
    assert got == {("AAA", "BBB"), ("BBB", "AAA"), ("CCC", "DDD"), ("DDD", "CCC")}


def test_forecast_beats_the_current_fare_and_ignores_later_searches(spark, sf001):
    itineraries = read_table(spark, sf001, "itineraries")
    keys = ["startingAirport", "destinationAirport", "flightDate"]
    known = forecast.fare_forecast(itineraries)
    assert known.where("predictedLowestFare is null or predictedLowestFare < 0").count() == 0
    error = lambda column: F.avg(F.abs(F.col(column) - F.col("actualLowestFare")))
    ours, current = known.agg(error("predictedLowestFare"), error("currentFare")).first()
    assert ours < current
    past = forecast.fare_forecast(itineraries.where(F.col("searchDate") <= F.lit(DAY)))
    same = known.select(*keys, "predictedLowestFare").exceptAll(past.select(*keys, "predictedLowestFare"))
    assert same.count() == 0 and past.count() == known.count()


def test_forecast_of_an_empty_table(spark):
    assert forecast.fare_forecast(spark.createDataFrame([], ITINERARIES)).count() == 0
