"""Ingest law, fare prediction held-out accuracy and buy-or-wait advice."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelens.operators.cleaning import valid_rows
from farelens.plans import ingest, prediction
from farelens.sources.tables import read_table


def test_ingest_counts_add_up(spark, sf001):
    raw = read_table(spark, sf001, "itineraries")
    clean = ingest.itinerary_ingest(raw).count()
    rejects = ingest.itinerary_rejects(raw).count()
    valid = valid_rows(raw)
    repeats = valid.count() - valid.distinct().count()
    assert clean + rejects + repeats == raw.count()


def test_prediction_beats_route_means(spark, sf001):
    itineraries = read_table(spark, sf001, "itineraries")
    scored = prediction.fare_prediction(itineraries)
    assert scored.where(F.col("predictedFare").isNull() | (F.col("predictedFare") < 0)).count() == 0
    model = prediction.mean_absolute_error(scored).first()[0]
    baseline = prediction.mean_absolute_error(prediction.route_mean_baseline(itineraries)).first()[0]
    assert model < baseline
    assert scored.count() == prediction.route_mean_baseline(itineraries).count()


def test_buy_or_wait_covers_every_route_date(spark, sf001):
    itineraries = read_table(spark, sf001, "itineraries")
    advice = prediction.buy_or_wait(itineraries)
    keys = ["startingAirport", "destinationAirport", "flightDate"]
    assert advice.count() == advice.select(*keys).distinct().count()
    assert {r.advice for r in advice.select("advice").distinct().collect()} <= {"buy", "wait"}
    bad = advice.where((F.col("dropProbability") < 0) | (F.col("dropProbability") > 1))
    assert bad.count() == 0


def test_prediction_quality_per_route(spark, sf001):
    itineraries = read_table(spark, sf001, "itineraries")
    quality = prediction.fare_prediction_quality(itineraries)
    totals = quality.agg(F.sum("rows").alias("n"), F.sum(F.col("rows") * F.col("modelError")).alias("m"),
                         F.sum(F.col("rows") * F.col("baselineError")).alias("b")).first()
    assert totals.n == prediction.fare_prediction(itineraries).count()
    assert totals.m < totals.b


def test_route_fare_trend_weeks(spark, sf001):
    from farelens.operators.cleaning import clean_itineraries
    from farelens.plans import insights

    itineraries = read_table(spark, sf001, "itineraries")
    trend = insights.route_fare_trend(itineraries)
    assert trend.where(F.dayofweek("week") != 2).count() == 0
    assert trend.agg(F.sum("offers")).first()[0] == clean_itineraries(itineraries).count()
    first_weeks = trend.where(F.col("previousMedianFare").isNull()).select("startingAirport", "destinationAirport")
    assert first_weeks.count() == first_weeks.distinct().count()


def test_backtest_counts_each_later_flight_once(spark, sf001):
    from farelens.operators.cleaning import clean_itineraries

    itineraries = read_table(spark, sf001, "itineraries")
    backtest = prediction.buy_or_wait_backtest(itineraries)
    later = clean_itineraries(itineraries).where(F.col("flightDate") >= F.lit(prediction.TRAIN_BEFORE))
    flights = later.select("startingAirport", "destinationAirport", "flightDate").distinct().count()
    assert backtest.agg(F.sum("flights")).first()[0] == flights
    assert backtest.where(F.col("waits") > F.col("flights")).count() == 0
    assert backtest.where((F.col("waits") == 0) & (F.col("totalSaving") != 0)).count() == 0


def test_late_rows_do_not_depend_on_the_session_time_zone(spark, sf001):
    from farelens.plans import quality

    itineraries = read_table(spark, sf001, "itineraries")
    in_utc = sorted(map(tuple, quality.late_loaded_rows(itineraries).collect()))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = sorted(map(tuple, quality.late_loaded_rows(itineraries).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert elsewhere == in_utc
