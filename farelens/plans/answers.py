"""Checks on chat answers: reuse of recent ones, quoted fares, and facts that answer
a question from the fare table itself.

Common questions are asked again and again, so none of these jobs pairs questions
with each other: an earlier answer is found by one ordered pass, a quoted fare by a
lookup in whole dollars, and the facts by one aggregation per route and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.dates import MICROS_PER_DAY, weekday_number
from farelens.functions.jsontext import answer_text
from farelens.functions.text import UNICODE_SPACE_CLASS, clean_code, unicode_blank
from farelens.operators.cleaning import valid_rows
from farelens.operators.fares import fare_parts
from farelens.operators.lookups import airport_codes, bounded_broadcast
from farelens.operators.routes import DESTINATION, ORIGIN, ROUTE
from farelens.plans.chat import (
    ANSWER_TEXT_SQL,
    UNANSWERED_QUESTIONS_SQL,
    VALID_QUESTIONS_SQL,
    distinct_responses,
    routed_records,
    unanswered_questions,
    valid_questions,
)
from farelens.plans.sql_fragments import CLEAN_ITINERARIES_SQL, SPACE_CLASS_SQL, clean_code_sql, strip_space_sql
from farelens.sources.tables import read_table

MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
FARE_TYPE = "decimal(38,12)"


# -- reuse -------------------------------------------------------------------------

def _usable_answers(responses: DataFrame) -> DataFrame:
    """``response_id, question_id, received_at, answer`` of successful responses
    whose content has more than white space."""
    answered = responses.where("status = 200").select("response_id", "question_id", "received_at", answer_text("body").alias("answer"))
    return answered.where(~unicode_blank("answer"))


def reusable_answers(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Per valid question, the latest answer that another question with the same
    text and route got in the 24 hours before it was asked.

    Questions and answers of one text and route are ordered together, day by day;
    an answer stands in its own day and the next, which covers 24 hours.  So a task
    sees one day of a common question, not its whole history.  Every question takes
    the last answer before it, or, when that is its own, the last one to another
    question."""
    asked = valid_questions(questions).select(
        "question_id", F.sha2("question", 256).alias("text"), F.upper(ORIGIN).alias("origin"),
        F.upper(DESTINATION).alias("destination"), F.unix_micros("asked_at").alias("asked"),
    )
    subject = ["text", "origin", "destination"]
    answers = _usable_answers(responses)
    received = answers.select("question_id", "response_id", F.unix_micros("received_at").alias("at"))
    day = F.floor(F.col("at") / F.lit(MICROS_PER_DAY))
    given = asked.join(received, "question_id").select(
        *subject, "at", "question_id", "response_id", F.explode(F.array(day, day + 1)).alias("day")
    )
    events = given.unionByName(
        asked.withColumnRenamed("asked", "at").withColumn("day", day).withColumn("response_id", F.lit(None).cast("long"))
    )
    # At the same instant questions come first: an answer must be strictly earlier.
    before = (
        Window.partitionBy(*subject, "day")
        .orderBy("at", F.col("response_id").isNotNull(), "response_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    answer = F.when(F.col("response_id").isNotNull(), F.struct("at", "question_id", "response_id"))
    events = events.withColumn("last", F.last(answer, ignorenulls=True).over(before))
    turn = F.when(F.col("response_id").isNotNull() & (F.col("last.question_id") != F.col("question_id")), F.col("last"))
    events = events.withColumn("turn", turn).withColumn("other", F.last("turn", ignorenulls=True).over(before))
    found = F.when(F.col("last.question_id") != F.col("question_id"), F.col("last")).otherwise(F.col("other"))
    reused = events.where("response_id is null").withColumn("found", found).select(
        "question_id", F.when(F.col("at") - F.col("found.at") <= MICROS_PER_DAY, F.col("found.response_id")).alias("reusedResponseId")
    )
    texts = answers.select(F.col("response_id").alias("reusedResponseId"), "answer").dropDuplicates(["reusedResponseId"])
    return reused.join(texts, "reusedResponseId", "left").select("question_id", "reusedResponseId", "answer")


# -- quoted fares ------------------------------------------------------------------

def answer_fare_check(responses: DataFrame, questions: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Every distinct dollar amount in an answer, and whether a fare record of the
    question's route lies less than a dollar from it.

    Records are reduced to the least and greatest fare per route and whole dollar.
    An amount can only be near fares of its own dollar, the greatest of the dollar
    below and the least of the one above."""
    answered = distinct_responses(responses).where("status = 200").select("response_id", "question_id", answer_text("body").alias("answer"))
    quoted = F.regexp_extract_all("answer", F.lit(r"\$([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"), F.lit(1))
    amounts = answered.select("response_id", "question_id", F.explode(quoted).alias("quoted")).withColumn(
        "quoted", F.replace("quoted", F.lit(","), F.lit(""))
    )
    amounts = amounts.select(
        "response_id", "question_id", F.col("quoted").cast("double").alias("amount"), F.col("quoted").try_cast(FARE_TYPE).alias("exact")
    ).dropDuplicates(["response_id", "amount"])
    routes = questions.select("question_id", F.upper(ORIGIN).alias(ORIGIN), F.upper(DESTINATION).alias(DESTINATION))
    amounts = amounts.join(routes, "question_id", "left")

    fare = F.try_variant_get(F.try_parse_json("record"), "$.lowestFare", "variant")
    number = F.schema_of_variant(fare).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$")
    fares = routed_records(export_lines).select(*ROUTE, F.when(number, F.try_variant_get(fare, "$", FARE_TYPE)).alias("fare"))
    dollars = fares.where("fare is not null").groupBy(*ROUTE, F.floor("fare").alias("dollar")).agg(
        F.min("fare").alias("least"), F.max("fare").alias("greatest")
    )
    nearby = amounts.withColumn("dollar", F.explode_outer(F.array(*(F.floor("exact") + step for step in (-1, 0, 1)))))
    compared = nearby.join(dollars, [*ROUTE, "dollar"], "left")
    one = F.lit(1).cast(FARE_TYPE)
    near = (F.abs(F.col("least") - F.col("exact")) < one) | (F.abs(F.col("greatest") - F.col("exact")) < one)
    return compared.groupBy("response_id", "amount").agg(
        F.first("question_id").alias("question_id"), F.first(ORIGIN).alias(ORIGIN), F.first(DESTINATION).alias(DESTINATION),
        F.coalesce(F.bool_or(near), F.lit(False)).alias("supported"),
    )


# -- facts -------------------------------------------------------------------------

def asked_routes(questions: DataFrame, directory: DataFrame) -> DataFrame:
    """``question_id, startingAirport, destinationAirport, month`` of every valid
    question about a route: the first two airports it names, else the route the page
    was showing; ``month`` is null unless the text names one."""
    alone = lambda pattern, marks: rf"(?<![{marks}]){pattern}(?![{marks}])"
    words = F.regexp_extract_all("question", F.lit(alone("([A-Z]{3})", "A-Za-z0-9")), F.lit(1))
    named = F.array_intersect(words, airport_codes(directory))
    month = F.regexp_extract("question", alone(f"({'|'.join(MONTHS)})", "A-Za-z"), 1)
    asked = valid_questions(questions).withColumn("named", named)
    end = lambda place, shown: F.when(F.size("named") >= 2, F.get("named", F.lit(place))).otherwise(clean_code(shown))
    routed = asked.select(
        "question_id",
        end(0, ORIGIN).alias(ORIGIN),
        end(1, DESTINATION).alias(DESTINATION),
        F.nullif(F.array_position(F.array(*map(F.lit, MONTHS)), month), F.lit(0)).cast("int").alias("month"),
    )
    return routed.where(F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull())


def route_facts(offers: DataFrame) -> DataFrame:
    """Facts per route and month of flight, and with ``month`` 0 for all months:
    offers, lowest fare and its first date, and the weekday and the booking lead with
    the least mean fare.

    Offers are reduced to one row per flight and search day first; weekdays and lead
    times are two groupings of those rows, summed up side by side."""
    daily = offers.groupBy(*ROUTE, "flightDate", "searchDate").agg(*fare_parts())
    grouping = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("int").alias("value"))
    both = F.array(grouping("weekday", weekday_number("flightDate")), grouping("lead", F.datediff("flightDate", "searchDate")))
    scoped = daily.withColumn("month", F.explode(F.array(F.lit(0), F.month("flightDate")))).withColumn("group", F.explode(both))
    means = scoped.groupBy(*ROUTE, "month", "group.kind", "group.value").agg(
        F.sum("_n").alias("offers"), (F.sum("_cents") / F.sum("_n")).alias("mean"), F.min(F.struct("_min", "flightDate")).alias("lowest")
    )
    best = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("mean", "value")))["value"]
    return means.groupBy(*ROUTE, "month").agg(
        F.sum(F.when(F.col("kind") == "weekday", F.col("offers"))).alias("offers"),
        F.min("lowest").alias("lowest"),
        best("weekday").alias("weekday"),
        best("lead").alias("bestLeadDays"),
    )


def question_fare_facts(questions: DataFrame, directory: DataFrame, itineraries: DataFrame) -> DataFrame:
    """The facts of its route, and of its month if it names one, per question."""
    asked = asked_routes(questions, directory).withColumn("scope", F.coalesce("month", F.lit(0)))
    wanted = bounded_broadcast(asked.select(*ROUTE).distinct())
    facts = route_facts(valid_rows(itineraries).join(wanted, ROUTE, "left_semi").dropDuplicates())
    joined = asked.join(facts.withColumnRenamed("month", "scope"), [*ROUTE, "scope"], "left")
    return joined.select(
        "question_id",
        *ROUTE,
        "month",
        F.coalesce("offers", F.lit(0)).alias("offers"),
        F.col("lowest._min").alias("lowestFare"),
        F.col("lowest.flightDate").alias("flightDate"),
        F.get(F.array(*map(F.lit, WEEKDAYS)), F.col("weekday") - 1).alias("bestWeekday"),
        "bestLeadDays",
    )


# -- what people ask ---------------------------------------------------------------

def question_pattern(question: str, codes: str) -> Column:
    """The text with airports, months, weekdays and numbers replaced by their kind,
    and the rest in lower case with single spaces."""
    listed = lambda names: F.array(*map(F.lit, names))
    part = (
        lambda text: F.when(F.array_contains(codes, text), "{AIRPORT}")
        .when(F.array_contains(listed(MONTHS), text), "{MONTH}")
        .when(F.array_contains(listed(WEEKDAYS), text), "{WEEKDAY}")
        .when(text.rlike("^[0-9]"), "{NUMBER}")
        .otherwise(F.lower(F.regexp_replace(text, f"{UNICODE_SPACE_CLASS}+", " ")))
    )
    return F.array_join(F.transform(F.regexp_extract_all(question, F.lit("[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0)), part), "")


def frequent_questions(questions: DataFrame, responses: DataFrame, directory: DataFrame) -> DataFrame:
    """Questions, their sessions, and how many were never answered, per pattern."""
    asked = valid_questions(questions).withColumn("codes", airport_codes(directory))
    patterns = asked.select("question_id", "session_id", question_pattern("question", "codes").alias("pattern"))
    open_ids = unanswered_questions(questions, responses).select("question_id", F.lit(True).alias("open"))
    return patterns.join(open_ids, "question_id", "left").groupBy("pattern").agg(
        F.count("*").alias("questions"), F.count_distinct("session_id").alias("sessions"), F.count("open").alias("unanswered")
    )


# -- jobs --------------------------------------------------------------------------

def run_reusable_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reusable_answers(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "responses"))


def run_answer_fare_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_fare_check(*(read_table(spark, tables_dir, name) for name in ("responses", "questions", "export_lines")))


def run_question_fare_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_fare_facts(*(read_table(spark, tables_dir, name) for name in ("questions", "airport_directory", "itineraries")))


def run_frequent_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_questions(*(read_table(spark, tables_dir, name) for name in ("questions", "responses", "airport_directory")))


# -- the same results stated as DuckDB SQL -----------------------------------------

_KEYED_QUESTIONS_SQL = f"""
SELECT v.question_id, v.question, q.asked_at, upper(q.startingAirport) AS o, upper(q.destinationAirport) AS d
FROM ({VALID_QUESTIONS_SQL}) v JOIN questions q USING (question_id)
"""

REUSABLE_ANSWERS_SQL = f"""
WITH asked AS ({_KEYED_QUESTIONS_SQL}),
given AS (
  SELECT DISTINCT response_id, question_id, received_at, {ANSWER_TEXT_SQL} AS answer FROM responses WHERE status = 200),
found AS (
  SELECT a.question_id, g.response_id, g.answer,
    row_number() OVER (PARTITION BY a.question_id ORDER BY g.received_at DESC, g.response_id DESC) AS place
  FROM asked a JOIN asked b ON a.question = b.question AND a.question_id <> b.question_id
    AND a.o IS NOT DISTINCT FROM b.o AND a.d IS NOT DISTINCT FROM b.d
  JOIN given g ON g.question_id = b.question_id AND g.received_at < a.asked_at
    AND g.received_at >= a.asked_at - INTERVAL 24 HOUR
  WHERE length({strip_space_sql('g.answer')}) > 0)
SELECT a.question_id, f.response_id AS reusedResponseId, f.answer
FROM asked a LEFT JOIN (SELECT * FROM found WHERE place = 1) f USING (question_id)
"""

_RECORDS_SQL = """
SELECT upper(value->>'startingAirport') AS o, upper(value->>'destinationAirport') AS d,
  CASE WHEN json_type(value->'lowestFare') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN TRY_CAST(value->>'lowestFare' AS DECIMAL(38, 12)) END AS fare
FROM (SELECT trim(value, ' ' || chr(9) || chr(13)) AS value FROM export_lines WHERE file_name LIKE '%.json')
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value->'startingAirport') = 'VARCHAR' AND json_type(value->'destinationAirport') = 'VARCHAR'
"""

ANSWER_FARE_CHECK_SQL = f"""
WITH answered AS (
  SELECT DISTINCT response_id, question_id, {ANSWER_TEXT_SQL} AS answer FROM responses WHERE status = 200),
amounts AS (
  SELECT DISTINCT response_id, question_id, CAST(replace(quoted, ',', '') AS DECIMAL(38, 12)) AS amount
  FROM (SELECT *, unnest(regexp_extract_all(answer, '[$]([0-9]+(?:,[0-9]+)*(?:[.][0-9]+)?)', 1)) AS quoted FROM answered))
SELECT a.response_id, CAST(a.amount AS DOUBLE) AS amount, a.question_id, upper(q.startingAirport), upper(q.destinationAirport),
  EXISTS (SELECT 1 FROM ({_RECORDS_SQL}) r WHERE r.o = upper(q.startingAirport) AND r.d = upper(q.destinationAirport)
          AND abs(r.fare - a.amount) < 1) AS supported
FROM amounts a LEFT JOIN questions q USING (question_id)
"""

_SCOPED_OFFERS_SQL = f"""
SELECT startingAirport AS o, destinationAirport AS d, unnest([0, month(flightDate)]) AS scope, totalFare, flightDate,
  CAST(round(totalFare * 100) AS BIGINT) AS cents, isodow(flightDate) AS weekday, CAST(flightDate - searchDate AS INTEGER) AS lead
FROM ({CLEAN_ITINERARIES_SQL})
"""

QUESTION_FARE_FACTS_SQL = f"""
WITH words AS (
  SELECT question_id, question, known AS named FROM (
    SELECT question_id, question, list_filter(parts, lambda p, i: list_position(parts, p) = i AND list_contains(codes, p)) AS known
    FROM (SELECT question_id, question, regexp_split_to_array(question, '[^A-Za-z0-9]+') AS parts FROM ({VALID_QUESTIONS_SQL})),
         (SELECT list(code) AS codes FROM airport_directory))),
asked AS (
  SELECT w.question_id, CASE WHEN len(named) >= 2 THEN named[1] ELSE {clean_code_sql('q.startingAirport')} END AS o,
    CASE WHEN len(named) >= 2 THEN named[2] ELSE {clean_code_sql('q.destinationAirport')} END AS d,
    nullif(list_position({list(MONTHS)}, regexp_extract(w.question, '(?:^|[^A-Za-z])({"|".join(MONTHS)})(?:[^A-Za-z]|$)', 1)), 0) AS month
  FROM words w JOIN questions q USING (question_id)),
offers AS ({_SCOPED_OFFERS_SQL}),
lowest AS (SELECT o, d, scope, count(*) AS offers, min(totalFare) AS fare, arg_min(flightDate, (totalFare, flightDate)) AS day FROM offers GROUP BY ALL),
weekdays AS (SELECT o, d, scope, arg_min(weekday, (mean, weekday)) AS weekday FROM (
  SELECT o, d, scope, weekday, sum(cents) / count(*) AS mean FROM offers GROUP BY ALL) GROUP BY ALL),
leads AS (SELECT o, d, scope, arg_min(lead, (mean, lead)) AS lead FROM (
  SELECT o, d, scope, lead, sum(cents) / count(*) AS mean FROM offers GROUP BY ALL) GROUP BY ALL)
SELECT a.question_id, a.o, a.d, a.month, coalesce(l.offers, 0), l.fare, l.day, {list(WEEKDAYS)}[w.weekday], e.lead
FROM asked a
LEFT JOIN lowest l ON (l.o, l.d, l.scope) = (a.o, a.d, coalesce(a.month, 0))
LEFT JOIN weekdays w ON (w.o, w.d, w.scope) = (l.o, l.d, l.scope)
LEFT JOIN leads e ON (e.o, e.d, e.scope) = (l.o, l.d, l.scope)
WHERE a.o IS NOT NULL AND a.d IS NOT NULL
"""

FREQUENT_QUESTIONS_SQL = f"""
WITH asked AS (
  SELECT v.question_id, q.session_id, array_to_string(list_transform(
    regexp_extract_all(v.question, '[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+'),
    lambda part: CASE WHEN list_contains(codes, part) THEN '{{AIRPORT}}' WHEN list_contains({list(MONTHS)}, part) THEN '{{MONTH}}'
      WHEN list_contains({list(WEEKDAYS)}, part) THEN '{{WEEKDAY}}' WHEN regexp_matches(part, '^[0-9]') THEN '{{NUMBER}}'
      ELSE lower(regexp_replace(part, '{SPACE_CLASS_SQL}+', ' ', 'g')) END), '') AS pattern
  FROM ({VALID_QUESTIONS_SQL}) v JOIN questions q USING (question_id), (SELECT list(code) AS codes FROM airport_directory))
SELECT pattern, count(*) AS questions, count(DISTINCT session_id) AS sessions, count(u.question_id) AS unanswered
FROM asked a LEFT JOIN ({UNANSWERED_QUESTIONS_SQL}) u ON u.question_id = a.question_id GROUP BY pattern
"""
