"""Reused answers, quoted fares and routes searched together, on made-up rows."""

from __future__ import annotations

import datetime as dt

from farelens.plans import answers

START = dt.datetime(2025, 1, 1, 12)
QUESTIONS = "question_id long, session_id string, asked_at timestamp, startingAirport string, destinationAirport string, question string"
RESPONSES = "response_id long, question_id long, attempt int, status int, body string, received_at timestamp"


def _answer(text):
    return '{"choices":[{"message":{"content":"%s"}}]}' % text


def test_the_latest_earlier_answer_to_another_question_is_reused(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    # Made-up chat questions: one text asked again and again, also on another route.
    questions = spark.createDataFrame(
        [
            (1, "s", at(0), "ATL", None, "When? "), (2, "s", at(10), "atl", None, "When?"), (3, "s", at(1441), "ATL", None, "When?"),
            (4, "s", at(1442), "ATL", None, "When?"), (5, "s", at(20), "ATL", "BOS", "When?"), (6, "s", at(20), "ATL", None, "when?"),
            (7, "s", at(30), "ATL", None, "When?"), (8, "s", at(5), "ATL", None, " "),
        ],
        QUESTIONS,
    )
    # Question 7 was answered before it was asked, by a clock that runs late.
    responses = spark.createDataFrame(
        [
            (10, 1, 1, 200, _answer("Monday"), at(1)), (10, 1, 1, 200, _answer("Monday"), at(1)), (11, 1, 2, 200, _answer(" "), at(2)),
            (12, 1, 3, 500, _answer("Error"), at(3)), (13, 7, 1, 200, _answer("Friday"), at(29)), (14, 7, 2, 200, _answer("Sunday"), at(29)),
        ],
        RESPONSES,
    )
    got = {r.question_id: (r.reusedResponseId, r.answer) for r in answers.reusable_answers(questions, responses).collect()}
    nothing = (None, None)
    assert got == {
        1: nothing, 2: (10, "Monday"), 3: (14, "Sunday"), 4: (14, "Sunday"), 5: nothing, 6: nothing, 7: (10, "Monday"),
    }


def test_quoted_fares_are_compared_in_exact_decimals(spark):
    questions = spark.createDataFrame([(1, "s", START, "atl", "BOS", "?")], QUESTIONS)
    # Made-up answers; the record below costs 80.10 dollars.
    texts = {20: "From $79.11, $79.10 or $81.10 to $1,250.50.", 21: "$80. $80.0 $ 5", 22: "no fares"}
    responses = spark.createDataFrame([(i, 1 if i < 22 else 9, 1, 200, _answer(t), START) for i, t in texts.items()], RESPONSES)
    lines = spark.createDataFrame(
        [("a.json", 1, '{"startingAirport":"ATL","destinationAirport":"bos","lowestFare":80.10}')],
        "file_name string, line_number int, value string",
    )
    got = {(r.response_id, r.amount): r.supported for r in answers.answer_fare_check(responses, questions, lines).collect()}
    assert got == {(20, 79.11): True, (20, 79.1): False, (20, 81.1): False, (20, 1250.5): False, (21, 80.0): True}
