"""Reports read from a clean table written once give the same rows as reports
that clean the raw table themselves."""

from __future__ import annotations

import pytest

from farelens.plans import ingest, insights, network, prediction
from farelens.sources.tables import read_table
from tests.compare import assert_same_rows

REPORTS = [
    insights.lead_time_fare_curve,
    insights.best_booking_lead,
    insights.weekday_fare_profile,
    insights.cheapest_day_per_route,
    insights.fare_history_by_search_day,
    insights.price_drops,
    insights.nonstop_premium,
    insights.basic_economy_discount,
    insights.refundable_premium,
    insights.airline_share_by_origin,
    insights.monthly_lowest_fare,
    insights.best_time_to_buy_all_routes,
    insights.cheapest_airline_wins,
    insights.origin_destination_fare_matrix,
    insights.seat_scarcity_fares,
    insights.fare_outliers,
    insights.connection_hubs,
    insights.route_fare_trend,
    network.cheapest_connections,
    prediction.fare_prediction,
    prediction.buy_or_wait,
]


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    raw = read_table(spark, sf0001, "itineraries")
    path = str(tmp_path_factory.mktemp("clean") / "itineraries")
    ingest.write_clean_itineraries(raw, path)
    return raw, spark.read.parquet(path)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_prepared_table_gives_the_same_rows(tables, report):
    raw, clean = tables
    assert_same_rows(report(clean, prepared=True).collect(), [tuple(r) for r in report(raw).collect()])
