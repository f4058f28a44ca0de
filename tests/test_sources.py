"""Airport document and lookup sources, catalog scans and record unions."""

from __future__ import annotations

import json

from farelens.operators.sets import union_records
from farelens.sources.airports import airports_from_mapping, read_airport_document, scan_table


def test_airport_document_is_flattened(spark, tmp_path):
    # A made-up pretty-printed airport document.
    document = {
        "airports": [
            {"code": "ATL", "name": "Atlanta", "city": "Atlanta", "region": "GA", "latitude": 33.6407, "longitude": -84.4277},
            {"code": "BOS", "name": "Boston", "city": None, "region": "MA", "latitude": 42.3656, "longitude": -71.0096},
        ]
    }
    path = tmp_path / "airports.json"
    path.write_text(json.dumps(document, indent=2), encoding="utf-8")
    rows = read_airport_document(spark, str(path)).orderBy("code").collect()
    assert [(r.code, r.city, r.latitude) for r in rows] == [("ATL", "Atlanta", 33.6407), ("BOS", None, 42.3656)]


def test_lookup_mapping_and_catalog_scan(spark):
    points = airports_from_mapping(spark, {"SEA": (47.45, -122.31, 15, "Seattle", "United States")})
    points.createOrReplaceTempView("points_view")
    assert [tuple(r) for r in scan_table(spark, "points_view", ["code", "altitude"]).collect()] == [("SEA", 15)]


def test_union_keeps_duplicates_and_fills_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    b = spark.createDataFrame([(2,)], "a int")
    assert sorted(tuple(r) for r in union_records(a, b).collect()) == [(1, "x"), (1, "x"), (2, None)]
