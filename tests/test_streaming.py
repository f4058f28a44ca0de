"""Streaming reports: several micro-batches, a stop and a restart, compared
with the batch computation over the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_itineraries
from farelens.plans import fares
from farelens.sources.tables import read_table
from farelens.streaming import daily_merge, jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """Itinerary rows split into four files, with some rows repeated in a
    later file; files arrive in two waves."""
    itineraries = read_table(spark, sf001, "itineraries")
    source = tmp_path_factory.mktemp("source")
    parts = [itineraries.where(F.abs(F.hash("legId", "scrapedAt")) % 3 == i) for i in range(3)]
    parts.append(parts[0].limit(500))
    paths = []
    for i, part in enumerate(parts):
        path = str(source / f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(next(p for p in (os.path.join(path, f) for f in os.listdir(path)) if p.endswith(".parquet")))
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return paths, whole


def _arrive(paths, folder, indexes):
    for i in indexes:
        target = os.path.join(folder, f"batch{i}.parquet")
        with open(paths[i], "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())


def test_route_counts_survive_restart(spark, landing, tmp_path):
    paths, whole = landing
    folder, log, checkpoint = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "cp")
    os.makedirs(folder)
    _arrive(paths, folder, [0, 1])
    jobs.route_counts_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    _arrive(paths, folder, [2, 3])
    jobs.route_counts_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    again = jobs.route_counts_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    assert _rows(again) == _rows(fares.route_counts(whole))


def test_daily_lowest_fares_drop_repeats_across_batches(spark, landing, tmp_path):
    paths, whole = landing
    folder, log, checkpoint = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "cp")
    os.makedirs(folder)
    _arrive(paths, folder, [0, 1])
    jobs.daily_lowest_fares_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    _arrive(paths, folder, [2, 3])
    got = jobs.daily_lowest_fares_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    clean = clean_itineraries(whole)
    expected = clean.groupBy("startingAirport", "destinationAirport", "flightDate").agg(
        F.min("totalFare").alias("lowestFare"), F.count(F.lit(1)).alias("offers")
    )
    got = got.select("startingAirport", "destinationAirport", "flightDate", "lowestFare", "offers")
    assert _rows(got) == _rows(expected)


def test_on_time_counts_match_the_lateness_rule(spark, sf001, tmp_path):
    """Files holding later search days arrive first, one per micro-batch."""
    itineraries = read_table(spark, sf001, "itineraries")
    folder, log, checkpoint = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "cp")
    os.makedirs(folder)
    days = [r[0] for r in itineraries.select("searchDate").distinct().orderBy("searchDate").collect()]
    cut = days[len(days) // 2]
    late_days = itineraries.where(F.col("searchDate") >= cut)
    early_days = itineraries.where(F.col("searchDate") < cut)
    for i, part in enumerate([late_days, early_days]):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        source = next(f for f in os.listdir(tmp_path / f"part{i}") if f.endswith(".parquet"))
        os.rename(tmp_path / f"part{i}" / source, os.path.join(folder, f"batch{i}.parquet"))
        got = jobs.on_time_search_counts_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    deadline = (F.unix_date("searchDate").cast("long") + 4) * 86_400_000_000
    expected = (
        itineraries.where(F.unix_micros("scrapedAt") < deadline)
        .groupBy("startingAirport", "destinationAirport", "searchDate")
        .agg(F.count(F.lit(1)).alias("offers"))
    )
    assert _rows(got) == _rows(expected)


def test_daily_merge_replay_is_a_no_op(spark, sf001, tmp_path):
    itineraries = read_table(spark, sf001, "itineraries")
    store = str(tmp_path / "store")
    days = daily_merge.search_days(itineraries)[:6]
    for day in days:
        daily_merge.merge_search_days(spark, store, itineraries, [day])
    version = daily_merge.current_version(spark, store)
    assert daily_merge.merge_search_days(spark, store, itineraries, [days[2]]) == version
    got = daily_merge.read_store(spark, store)
    rows = clean_itineraries(itineraries.where(F.col("searchDate").isin(days)), distinct=False)
    expected = rows.groupBy("startingAirport", "destinationAirport", "flightDate").agg(
        F.min("totalFare").alias("lowestFare"), F.max("searchDate").alias("lastSearchDate")
    )
    assert _rows(got) == _rows(expected)


def test_daily_merge_ignores_an_unrecorded_snapshot(spark, sf001, tmp_path):
    itineraries = read_table(spark, sf001, "itineraries")
    store = str(tmp_path / "store")
    days = daily_merge.search_days(itineraries)[:3]
    daily_merge.merge_search_days(spark, store, itineraries, days[:1])
    # What a merge that died before its ledger entry leaves behind.
    spark.createDataFrame([("ZZZ", "ZZZ", None, 1.0, None)], daily_merge.STORE_SCHEMA).write.parquet(
        f"{store}/snapshots/00000002-interrupted"
    )
    daily_merge.merge_search_days(spark, store, itineraries, days[1:])
    got = daily_merge.read_store(spark, store)
    assert got.where("startingAirport = 'ZZZ'").count() == 0
    rows = clean_itineraries(itineraries.where(F.col("searchDate").isin(days)), distinct=False)
    expected = rows.groupBy("startingAirport", "destinationAirport", "flightDate").agg(
        F.min("totalFare").alias("lowestFare"), F.max("searchDate").alias("lastSearchDate")
    )
    assert _rows(got) == _rows(expected)


def test_compaction_keeps_the_table(spark, landing, tmp_path):
    from farelens.streaming.upsert_log import compact

    paths, whole = landing
    folder, log, checkpoint = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "cp")
    os.makedirs(folder)
    _arrive(paths, folder, [0, 1])
    jobs.route_counts_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    assert compact(spark, log, jobs.ROUTE_COUNT_SCHEMA, ["startingAirport", "destinationAirport"]) == 1
    _arrive(paths, folder, [2, 3])
    got = jobs.route_counts_stream(spark, folder, log, checkpoint, max_files_per_trigger=1)
    assert _rows(got) == _rows(fares.route_counts(whole))


def test_latest_answers_with_copies_across_batches(spark, sf001, tmp_path):
    from farelens.plans import chat

    responses = read_table(spark, sf001, "responses")
    questions = read_table(spark, sf001, "questions")
    folder, log, checkpoint = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "cp")
    os.makedirs(folder)
    parts = [responses.where(F.col("attempt") > 1), responses.where(F.col("attempt") == 1), responses.limit(40)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        source = next(f for f in os.listdir(tmp_path / f"part{i}") if f.endswith(".parquet"))
        os.rename(tmp_path / f"part{i}" / source, os.path.join(folder, f"batch{i}.parquet"))
    got = jobs.latest_answers_stream(spark, folder, questions, log, checkpoint, max_files_per_trigger=1)
    transcript = chat.chat_transcript(questions, responses).where(F.col("finalStatus").isNotNull())
    expected = transcript.select("question_id", "question", F.col("finalStatus").alias("status"), "answer")
    assert _rows(got) == _rows(expected)
