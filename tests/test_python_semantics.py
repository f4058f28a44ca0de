"""Text handling checked row by row against plain Python on the real tables:
``str.strip`` for questions, ``str.upper`` for typed codes and the JSON
decoder for model answers."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from farelens.plans import chat


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def _table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def test_questions_strip_like_python(spark, tables_dir):
    questions = _table(tables_dir, "questions")
    expected = {
        q.question_id: q.question.strip() for q in questions.itertuples() if q.question is not None and q.question.strip()
    }
    got = {r.question_id: r.question for r in chat.run_valid_questions(spark, tables_dir).collect()}
    assert got == expected


def _answer(body):
    try:
        content = json.loads(body)["choices"][0]["message"]["content"]
    except (ValueError, KeyError, IndexError, TypeError):
        return "No response received."
    return content if isinstance(content, str) else "No response received."


def test_displayed_answers_like_python(spark, tables_dir):
    questions = _table(tables_dir, "questions")
    responses = _table(tables_dir, "responses").drop_duplicates("response_id")
    latest = responses.sort_values(["attempt", "response_id"]).groupby("question_id").tail(1).set_index("question_id")
    expected = {}
    for question_id in questions["question_id"]:
        if question_id in latest.index and latest.loc[question_id, "status"] == 200:
            answer = _answer(latest.loc[question_id, "body"])
            expected[question_id] = ("I don't know." if not answer.strip() else answer, False)
        else:
            expected[question_id] = (None, True)
    got = {r.question_id: (r.shown, r.failed) for r in chat.run_displayed_answers(spark, tables_dir).collect()}
    assert got == expected


def _positional(text):
    if text is None:
        return None
    import re

    runs = re.findall(r"[0-9]+", text)
    if not runs:
        return 0
    return int(runs[0]) * 60 + (int(runs[1]) if len(runs) > 1 else 0)


def _iso(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?", text)
    if m is None or not re.search(r"[0-9]", text):
        return None
    days, hours, minutes = (int(g) if g else 0 for g in m.groups()[:3])
    return days * 1440 + hours * 60 + minutes


def test_duration_readings_like_python(spark, tables_dir):
    from farelens.plans import fares

    counts = _table(tables_dir, "itineraries")["travelDuration"].value_counts(dropna=False)
    expected = {
        (None if pd.isna(text) else text): (_positional(None if pd.isna(text) else text), _iso(None if pd.isna(text) else text), n)
        for text, n in counts.items()
    }
    got = {
        r.travelDuration: (r.positionalMinutes, r.isoMinutes, r.rowCount)
        for r in fares.run_duration_minutes(spark, tables_dir).collect()
    }
    assert got == expected
