"""Inputs at the edge of the text rules, tables stored as folders, and advice
that must follow the fares.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farelens import workspace
from farelens.functions.durations import iso_minutes, positional_minutes
from farelens.functions.jsontext import canonical_object, extract_answer
from farelens.functions.text import is_airport_code
from farelens.plans import prediction
from farelens.sinks.files import check_identifier
from farelens.sources.tables import ITINERARIES, read_table
from farelens.streaming import jobs


def _one(spark, value, function):
    return spark.createDataFrame([(value,)], "v string").select(function(F.col("v"))).first()[0]


def test_a_final_line_break_is_not_ignored(spark):
    assert _one(spark, "ATL\n", is_airport_code) is False
    assert _one(spark, "PT2H\n", iso_minutes) is None
    with pytest.raises(ValueError):
        check_identifier("flights_table\n")


@pytest.mark.parametrize("text", ["PT99999999H", "P9999999999999999D", "PT" + "9" * 40 + "H"])
def test_durations_out_of_range_are_null(spark, text):
    assert _one(spark, text, iso_minutes) is None
    assert _one(spark, text, positional_minutes) is None


def test_answers_need_exactly_one_json_value(spark):
    body = '{"choices":[{"message":{"content":"hello"}}]}'
    assert _one(spark, body, extract_answer) == "hello"
    for junk in (" junk", "]x", "}x", " {}", ",1"):
        assert _one(spark, body + junk, extract_answer) == "No response received."


def test_every_valid_json_line_survives(spark):
    assert _one(spark, r'{"a":"\ud800"}', canonical_object) == r'{"a":"\ud800"}'
    assert _one(spark, '{"a": 1e999}', canonical_object) == '{"a":1e999}'
    assert _one(spark, '{"a": ' + "7" * 5000 + "}", canonical_object) == '{"a":' + "7" * 5000 + "}"


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    folder = workspace.new_folder(spark, "folder-table")
    read_table(spark, sf0001, "itineraries").repartition(3).write.parquet(os.path.join(folder, "itineraries.parquet"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(jobs.run_streaming_route_counts(spark, folder)) == rows(jobs.run_streaming_route_counts(spark, sf0001))


def _offers(spark, fares):
    """One flight date a week, searched once a day at the given fares."""
    empty = dict.fromkeys(ITINERARIES.fieldNames())
    rows = []
    for flight in range(4):
        date = dt.date(2022, 6, 1) + dt.timedelta(weeks=flight)
        for day, fare in enumerate(fares):
            search = date - dt.timedelta(days=len(fares) - day)
            rows.append({**empty, "legId": f"{flight}-{day}", "searchDate": search, "flightDate": date,
                         "startingAirport": "ATL", "destinationAirport": "BOS", "totalFare": fare,
                         "scrapedAt": dt.datetime(2022, 6, 1)})
    return spark.createDataFrame(rows, ITINERARIES)


def test_advice_follows_the_fares(spark):
    falling = prediction.buy_or_wait(_offers(spark, [300.0, 200.0, 100.0]))
    rising = prediction.buy_or_wait(_offers(spark, [100.0, 200.0, 300.0]))
    assert {row.advice for row in falling.collect()} == {"wait"}
    assert {row.advice for row in rising.collect()} == {"buy"}
    backtest = prediction.buy_or_wait_backtest(_offers(spark, [300.0, 200.0, 250.0]), dt.date(2022, 6, 10)).first()
    assert (backtest.flights, backtest.waits, backtest.totalSaving) == (2, 2, 200.0)
