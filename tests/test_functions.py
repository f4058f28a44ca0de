"""Column expressions against hand-computed cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farelens.functions.durations import iso_minutes, positional_minutes
from farelens.functions.geo import (
    estimated_flight_hours,
    format_flight_time,
    haversine_km,
    path_latitude,
    path_longitude,
    round_km,
)
from farelens.functions.jsontext import canonical_object, extract_answer
from farelens.functions.text import clean_code, is_airport_code, strip_unicode_space, unicode_blank

DURATIONS = [
    ("PT2H30M", 150, 150),
    ("PT4H", 240, 240),
    ("PT4H1M", 241, 241),
    ("PT2H30M15S", 150, 150),
    ("PT45M", 2700, 45),
    ("P1DT2H30M", 62, 1590),
    ("P1DT15M", 75, 1455),
    ("P1D", 60, 1440),
    ("PT1.5H", 65, None),
    ("PT", 0, None),
    ("junk", 0, None),
    ("", 0, None),
    (None, None, None),
]


def test_duration_readings(spark):
    df = spark.createDataFrame([(text,) for text, _, _ in DURATIONS], "d string")
    got = df.select("d", positional_minutes("d").alias("p"), iso_minutes("d").alias("i")).collect()
    assert [(r.d, r.p, r.i) for r in got] == DURATIONS


GEOMETRY = [
    ((33.6407, -84.4277, 42.3656, -71.0096), 1521.008790, 1521, "2h 24m", (38.375875, -77.71865)),
    ((40.6413, -73.7781, 33.9416, -118.4085), 3974.336200, 3974, "5h 28m", (38.531183, -96.0933)),
    ((40.6413, -73.7781, 40.7772, -73.8726), 17.082159, 17, "0h 31m", (40.709429, -73.82535)),
    ((42.3656, -71.0096, 42.3656, -71.0096), 0.0, 0, "0h 30m", (42.3656, -71.0096)),
    ((0.0, 0.0, 0.0, 10.77), 1197.569360, 1198, "1h 60m", (0.299167, 5.385)),
]


def test_geometry(spark):
    df = spark.createDataFrame([g[0] for g in GEOMETRY], "a double, b double, c double, d double")
    km = haversine_km("a", "b", "c", "d")
    rows = df.select(
        km.alias("km"),
        round_km(km).alias("rounded"),
        format_flight_time(estimated_flight_hours(km)).alias("time"),
        path_latitude("a", "b", "c", "d", km, F.lit(0.5)).alias("lat"),
        path_longitude("b", "d", F.lit(0.5)).alias("lon"),
    ).collect()
    for row, (_, km_value, rounded, time, (lat, lon)) in zip(rows, GEOMETRY):
        assert math.isclose(row.km, km_value, abs_tol=1e-6)
        assert row.rounded == rounded
        assert row.time == time
        assert math.isclose(row.lat, lat, abs_tol=1e-6)
        assert math.isclose(row.lon, lon, abs_tol=1e-6)


def test_distance_is_symmetric(spark):
    df = spark.createDataFrame([(33.64, -84.42, 42.36, -71.0)], "a double, b double, c double, d double")
    row = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).first()
    assert math.isclose(row.x, row.y, rel_tol=1e-12)


def test_unicode_strip_and_blank(spark):
    texts = [" \t　hi there\n ", "　 ", None, "x", "a  b", " tab\t"]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = df.select(strip_unicode_space("q").alias("s"), unicode_blank("q").alias("b")).collect()
    assert [r.s for r in got] == [t.strip() if t is not None else None for t in texts]
    assert [r.b for r in got] == [t is None or t.strip() == "" for t in texts]


def test_airport_code_cleaning(spark):
    codes = [" atl", "BOS\t", "ab", None, "JFK ", "a b", "ÄTL"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = df.select(clean_code("c").alias("n"), is_airport_code(clean_code("c")).alias("ok")).collect()
    assert [r.n for r in got] == ["ATL", "BOS", "AB", None, "JFK", "A B", "ÄTL"]
    assert [r.ok for r in got] == [True, True, False, False, True, False, False]


@pytest.mark.parametrize(
    "line, expected",
    [
        ('{"a":1}', '{"a":1}'),
        ('{"b":"x"}', '{"b":"x"}'),
        ("", None),
        ("bad", None),
        ("{", None),
        ('"code": "AAA",', None),
        ("{}", None),
        ("[]", None),
        ("null", None),
        ("false", None),
        ("0", None),
        ('""', None),
        ("7", None),
        ('[{"a":2},{"a":3}]', None),
        ('{"a":4} junk', None),
        (' {"z": 1, "a": [1, 2.50]}\r', '{"z":1,"a":[1,2.5]}'),
        ('{"a": NaN}', None),
    ],
)
def test_canonical_json_object(spark, line, expected):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(canonical_object("v").alias("c")).first().c == expected


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"choices":[{"message":{"content":"hi"}}]}', "hi"),
        ('{"choices":[]}', "No response received."),
        ('{"choices":[{"message":{"content":null}}]}', "No response received."),
        ('{"choices":[{"message":{"content":5}}]}', "No response received."),
        ("not json at all", "No response received."),
        ('{"choices":[{"message":{"content":"', "No response received."),
        ('{"choices":[{"message":{"content":""}}]}', ""),
    ],
)
def test_extract_answer(spark, body, expected):
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(extract_answer("b").alias("a")).first().a == expected


def test_labels_and_blank_defaults(spark):
    from farelens.functions.text import airport_label, default_if_blank, route_label

    df = spark.createDataFrame([("ATL", "BOS", "Atlanta", " \n"), ("JFK", "LAX", "Kennedy", " hi ")], "o string, d string, n string, a string")
    got = df.select(
        route_label("o", "d").alias("r"), airport_label("o", "n").alias("l"), default_if_blank("a", "I don't know.").alias("s")
    ).collect()
    assert [tuple(r) for r in got] == [("ATL → BOS", "ATL - Atlanta", "I don't know."), ("JFK → LAX", "JFK - Kennedy", " hi ")]


def test_first_segment_and_utc_day(spark):
    import datetime as dt

    from farelens.functions.dates import utc_day
    from farelens.functions.text import first_segment

    df = spark.createDataFrame(
        [("Harbor Jet||Delta", dt.datetime(2022, 5, 1, 23, 30, tzinfo=dt.timezone.utc)), ("Delta", None), (None, None)],
        "a string, t timestamp",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(first_segment("a").alias("s"), utc_day("t").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.s, r.d) for r in got] == [("Harbor Jet", dt.date(2022, 5, 1)), ("Delta", None), (None, None)]
