"""Chat reports: JSON Lines records and prompt context against brute force in
plain Python, and request bodies compared by JSON value."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.functions.jsontext import answer_text
from farelens.plans import chat


def _canonical(text):
    try:
        value = json.loads(text.strip())
    except ValueError:
        return None
    if isinstance(value, dict) and value:
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def expected_records(tables_dir):
    lines = pd.read_parquet(os.path.join(tables_dir, "export_lines.parquet"))
    records = {}
    for row in lines.itertuples():
        if row.file_name.endswith(".json"):
            record = _canonical(row.value)
            if record is not None:
                records[(row.file_name, row.line_number)] = record
    return records


def test_jsonl_records_brute_force(spark, tables_dir, expected_records):
    got = {(r.file_name, r.line_number): r.record for r in chat.run_jsonl_records(spark, tables_dir).collect()}
    assert got == expected_records


def _packs(records):
    packs, files = defaultdict(list), defaultdict(set)
    for (file_name, _), record in records.items():
        value = json.loads(record)
        origin, destination = value.get("startingAirport"), value.get("destinationAirport")
        if isinstance(origin, str) and isinstance(destination, str):
            key = (origin.upper(), destination.upper())
            packs[key].append(record)
            files[key].add(file_name)
    return {k: "[" + ",".join(sorted(v)) + "]" for k, v in packs.items()}, packs, files


def test_context_packs_and_sizes(spark, tables_dir, expected_records):
    texts, packs, files = _packs(expected_records)
    got = {(r.startingAirport, r.destinationAirport): (r.records, r.recordCount) for r in chat.run_context_packs(spark, tables_dir).collect()}
    assert got == {k: (texts[k], len(packs[k])) for k in texts}
    for k, text in texts.items():
        assert len(json.loads(text)) == len(packs[k])
    sizes = {(r.startingAirport, r.destinationAirport): (r.recordCount, r.contextChars, r.files) for r in chat.run_context_prompt_sizes(spark, tables_dir).collect()}
    assert sizes == {k: (len(packs[k]), len(texts[k]), len(files[k])) for k in texts}


def test_daily_fare_records_types(spark, tables_dir, expected_records):
    got = {(r.file_name, r.line_number): r for r in chat.run_daily_fare_records(spark, tables_dir).collect()}
    assert set(got) == set(expected_records)
    for key, record in expected_records.items():
        value, row = json.loads(record), got[key]
        fare = value.get("lowestFare")
        expected_fare = float(fare) if isinstance(fare, (int, float)) and not isinstance(fare, bool) else None
        assert row.lowestFare == expected_fare
        lead = value.get("bookingLeadTime")
        ok = isinstance(lead, int) and not isinstance(lead, bool) and -(2**31) <= lead < 2**31
        assert row.bookingLeadTime == (lead if ok else None)
        origin = value.get("startingAirport")
        assert row.startingAirport == (origin if isinstance(origin, str) else None)


def test_question_requests_by_value(spark, tables_dir, expected_records):
    texts, _, _ = _packs(expected_records)
    questions = pd.read_parquet(os.path.join(tables_dir, "questions.parquet"))
    expected = {}
    for q in questions.itertuples():
        if q.question is None:
            continue
        text = q.question.strip()
        if not text:
            continue
        if q.startingAirport is None or q.destinationAirport is None:
            expected[q.question_id] = [{"role": "user", "content": text}]
            continue
        key = (q.startingAirport.upper(), q.destinationAirport.upper())
        if key in texts:
            expected[q.question_id] = [
                {"role": "system", "content": chat.DEFAULT_SYSTEM_PROMPT},
                {"role": "user", "content": chat.CONTEXT_PREFIX + texts[key]},
                {"role": "user", "content": chat.QUESTION_PREFIX + text},
            ]
    got = {r.questionId: json.loads(r.requestJson) for r in chat.run_question_requests(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for question_id, body in got.items():
        assert body["model"] == chat.DEFAULT_MODEL
        assert body["messages"] == expected[question_id]


def test_requests_of_a_busy_route_are_dealt_over_tasks(spark, monkeypatch):
    """Made-up questions about one route, whose context goes into each request."""
    monkeypatch.setattr(chat, "TASK_LETTERS", 10_000, raising=False)
    record = '{"startingAirport":"ATL","destinationAirport":"BOS","lowestFare":%d}'
    lines = spark.createDataFrame([("a.json", n, record % n) for n in range(20)], "file_name string, line_number int, value string")
    rows = [(n, f"Fare {n}?", "atl", "BOS") for n in range(200)]
    questions = spark.createDataFrame(rows, "question_id long, question string, startingAirport string, destinationAirport string")
    requests = chat.question_requests(questions.coalesce(1), lines).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.questionId for row in requests) == list(range(200))
    assert all(row.requestJson.count("lowestFare") == 20 for row in requests)
    per_task = Counter(row.task for row in requests)
    assert max(per_task.values()) < 60


def test_question_route_mentions_brute_force(spark, tables_dir):
    import re

    questions = pd.read_parquet(os.path.join(tables_dir, "questions.parquet"))
    codes = set(pd.read_parquet(os.path.join(tables_dir, "airport_directory.parquet"))["code"])
    expected = {}
    for q in questions.itertuples():
        if q.question is None or not q.question.strip():
            continue
        text = q.question.strip()
        found = []
        for m in re.finditer(r"[A-Z]+", text):
            before = text[m.start() - 1] if m.start() > 0 else ""
            after = text[m.end()] if m.end() < len(text) else ""
            if len(m.group()) == 3 and not before.isalpha() and not after.isalpha() and m.group() in codes:
                if m.group() not in found:
                    found.append(m.group())
        if found:
            expected[q.question_id] = (found, "-".join(found[:2]) if len(found) >= 2 else None)
    got = {r.question_id: (list(r.codes), r.firstPair) for r in chat.run_question_route_mentions(spark, tables_dir).collect()}
    assert got == expected


def test_a_body_that_repeats_a_member_keeps_the_last(spark):
    repeated = '{"id":1,"id":2,"choices":[{"message":{"content":"old","content":%s}}]}'
    # Made-up model responses whose members repeat, one of them cut off.
    bodies = {1: repeated % '"new"', 2: repeated % "5", 3: (repeated % '"new"')[:-2], 4: repeated % '"new"' + " junk"}
    rows = spark.createDataFrame(list(bodies.items()), "id int, body string")
    got = {r.id: r.answer for r in rows.select("id", answer_text("body").alias("answer")).collect()}
    assert got == {1: "new", 2: None, 3: None, 4: None}


def test_answers_and_fallbacks(spark):
    questions = spark.createDataFrame(
        [(1, "q1"), (2, "q2"), (3, "q3"), (4, "q4")], "question_id long, question string"
    )
    # Made-up model responses: a retry, a blank answer, a failure.
    responses = spark.createDataFrame(
        [
            (10, 1, 1, 429, "slow down"),
            (11, 1, 2, 200, '{"choices":[{"message":{"content":"Fly Tuesday."}}]}'),
            (11, 1, 2, 200, '{"choices":[{"message":{"content":"Fly Tuesday."}}]}'),
            (20, 2, 1, 200, '{"choices":[{"message":{"content":"  \\n"}}]}'),
            (30, 3, 1, 500, "<html>error</html>"),
        ],
        "response_id long, question_id long, attempt int, status int, body string",
    )
    shown = {r.question_id: (r.shown, r.failed) for r in chat.displayed_answers(questions, responses).collect()}
    assert shown == {1: ("Fly Tuesday.", False), 2: ("I don't know.", False), 3: (None, True), 4: (None, True)}
    answers = {r.responseId: r for r in chat.response_answers(responses, questions).collect()}
    assert len(answers) == 4
    assert (answers[10].answer, answers[10].error, answers[10].details) == (None, chat.DEFAULT_ERROR, "slow down")
    assert answers[11].answer == "Fly Tuesday."
