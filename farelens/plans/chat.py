"""Fare chat reports: questions, stored model responses and prompt context.

The chat page answers questions with a hosted language model and the fare
records exported by the daily-fare reports as context.  The call itself is an
external service; these jobs prepare its request bodies and read back what it
returned.  Bodies are parsed with Spark's variant functions, JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.jsontext import NO_RESPONSE, answer_text, extract_answer
from farelens.functions.text import default_if_blank, strip_unicode_space
from farelens.operators.lookups import bounded_broadcast
from farelens.operators.routes import DESTINATION, ORIGIN, ROUTE
from farelens.sources.jsonlines import jsonl_records, record_routes
from farelens.plans.sql_fragments import SPACE_CLASS_SQL, strip_space_sql
from farelens.sources.tables import read_table
from farelens.workspace import materialize

# Request parameters of the chat page: model name and system prompt.
DEFAULT_MODEL = "fare-assistant"
DEFAULT_SYSTEM_PROMPT = (
    "Answer questions about flight fares from the fare records in this conversation. Name the fare, the flight "
    "date and the route you rely on. If the records do not hold the answer, say so and do not guess."
)
# Message prefixes of the two user messages that carry context and question.
CONTEXT_PREFIX = "Here is some background knowledge you can use to assist: \n"
QUESTION_PREFIX = "Now, answer this question in a natural way: "

DEFAULT_ERROR = "Failed to get a response from the model service."
BLANK_ANSWER = "I don't know."

# Letters of request bodies that one task writes, about.  File writers hold a hundred
# rows before they look at their size, and a body may have millions of letters.
TASK_LETTERS = 16_000_000


# -- questions -------------------------------------------------------------------

def valid_questions(questions: DataFrame) -> DataFrame:
    """Questions stripped of edge white space, without absent or blank ones;
    the other question columns are kept."""
    stripped = questions.withColumn("question", strip_unicode_space("question"))
    return stripped.where(F.length("question") > 0)


# -- responses -------------------------------------------------------------------

def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response id (double-logged rows are identical copies)."""
    return responses.dropDuplicates(["response_id"])


def latest_response(responses: DataFrame, fields: list[str]) -> DataFrame:
    """Per question: the response with the highest attempt, ties by highest
    response id, as columns ``fields``.  A max over a struct aggregates
    partially in every map task, so a question with many rows is no hot spot."""
    order = F.struct("attempt", "response_id", *[c for c in fields if c not in ("attempt", "response_id")])
    best = responses.groupBy("question_id").agg(F.max(order).alias("_latest"))
    return best.select("question_id", *[F.col(f"_latest.{c}").alias(c) for c in fields])


def response_answers(responses: DataFrame, questions: DataFrame, error_text: str = DEFAULT_ERROR) -> DataFrame:
    """Answer or error per distinct response, with the question text."""
    rows = distinct_responses(responses)
    texts = questions.select(F.col("question_id").alias("_qid"), "question")
    joined = rows.join(texts, F.col("question_id") == F.col("_qid"), "left")
    ok = F.col("status") == 200
    return joined.select(
        F.col("question_id").alias("questionId"),
        F.col("response_id").alias("responseId"),
        "question",
        "status",
        F.when(ok, extract_answer("body")).alias("answer"),
        F.when(~ok, F.lit(error_text)).alias("error"),
        F.when(~ok, F.col("body")).alias("details"),
    )


def displayed_answers(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """What the page shows per question: the latest answer, ``I don't know.``
    for a blank one, NULL (failed) without a successful latest response."""
    latest = latest_response(responses, ["attempt", "response_id", "status", "body"])
    joined = questions.select("question_id").join(latest, "question_id", "left")
    answer = extract_answer("body")
    shown = F.when(F.col("status") == 200, default_if_blank(answer, BLANK_ANSWER))
    return joined.select("question_id", shown.alias("shown"), shown.isNull().alias("failed"))


def chat_transcript(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Per question: distinct attempts, final status, wait and answer."""
    order = F.struct("attempt", "response_id", "status", "body", "received_at")
    per_question = responses.groupBy("question_id").agg(
        F.max(order).alias("_latest"), F.count_distinct("response_id").alias("attempts")
    )
    latest = per_question.select(
        "question_id",
        "attempts",
        *[F.col(f"_latest.{c}").alias(c) for c in ("attempt", "response_id", "status", "body", "received_at")],
    )
    joined = questions.select("question_id", "question", "asked_at").join(latest, "question_id", "left")
    wait = (F.unix_micros("received_at") - F.unix_micros("asked_at")) / F.lit(1_000_000.0)
    return joined.select(
        "question_id",
        "question",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("status").alias("finalStatus"),
        wait.alias("waitSeconds"),
        F.when(F.col("status") == 200, extract_answer("body")).alias("answer"),
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Distinct calls, questions and usable answers per status and attempt."""
    rows = distinct_responses(responses)
    usable = (F.col("status") == 200) & answer_text("body").isNotNull()
    return rows.groupBy("status", "attempt").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("question_id").alias("questions"),
        F.count(F.when(usable, F.lit(1))).alias("usable"),
    )


def unanswered_questions(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid questions without any usable, non-empty answer, with the status
    of their latest response."""
    usable = (F.col("status") == 200) & F.coalesce(F.length(answer_text("body")) > 0, F.lit(False))
    per_question = responses.groupBy("question_id").agg(
        F.max(F.struct("attempt", "response_id", "status")).alias("_latest"),
        F.max(usable).alias("_answered"),
    )
    joined = valid_questions(questions).join(per_question, "question_id", "left")
    still_open = joined.where(~F.coalesce(F.col("_answered"), F.lit(False)))
    return still_open.select("question_id", "question", F.col("_latest.status").alias("lastStatus"))


# -- export records and context --------------------------------------------------

def daily_fare_records(export_lines: DataFrame) -> DataFrame:
    """Records typed into the daily-fare schema."""
    return typed_records(jsonl_records(export_lines))


def typed_records(records: DataFrame) -> DataFrame:
    """``record`` texts as columns of the daily-fare schema; a missing or wrongly
    typed field is NULL in its column only."""
    records = records.withColumn("_v", F.try_parse_json("record"))

    def field(name: str) -> Column:
        return F.try_variant_get(F.col("_v"), f"$.{name}", "variant")

    def kind(name: str) -> Column:
        return F.schema_of_variant(field(name))

    def text(name: str) -> Column:
        return F.when(kind(name) == "STRING", F.variant_get(field(name), "$", "string"))

    numeric = kind("lowestFare").rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$")
    integral = kind("bookingLeadTime").rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$")
    date_text = text("flightDate")
    return records.select(
        "file_name",
        "line_number",
        text("startingAirport").alias(ORIGIN),
        text("destinationAirport").alias(DESTINATION),
        F.when(numeric, F.try_variant_get(field("lowestFare"), "$", "double")).alias("lowestFare"),
        F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date_text, "yyyy-MM-dd")).alias(
            "flightDate"
        ),
        text("dayOfWeek").alias("dayOfWeek"),
        F.when(integral, F.try_variant_get(field("bookingLeadTime"), "$", "int")).alias("bookingLeadTime"),
    )


def routed_records(export_lines: DataFrame) -> DataFrame:
    """Records with a string origin and destination, upper-cased."""
    records = record_routes(jsonl_records(export_lines))
    return records.where(F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull())


def context_packs(export_lines: DataFrame) -> DataFrame:
    """One JSON array per route of its records, ordered by their text.

    The whole array is one value by definition, so each route's records are
    gathered by one task; the exported records are daily aggregates (one per
    route, flight date and export), which bounds a route's pack."""
    records = routed_records(export_lines)
    packs = records.groupBy(*ROUTE).agg(
        F.sort_array(F.collect_list("record")).alias("_records"), F.count(F.lit(1)).alias("recordCount")
    )
    return packs.select(
        *ROUTE,
        F.concat(F.lit("["), F.array_join("_records", ","), F.lit("]")).alias("records"),
        "recordCount",
    )


def context_prompt_sizes(export_lines: DataFrame) -> DataFrame:
    """Size of each route's packed context without building it: brackets,
    record lengths and the commas between records."""
    records = routed_records(export_lines)
    sizes = records.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("recordCount"),
        F.sum(F.length("record")).alias("_chars"),
        F.count_distinct("file_name").alias("files"),
    )
    chars = F.col("_chars") + F.col("recordCount") - 1 + 2
    return sizes.select(*ROUTE, "recordCount", chars.cast("long").alias("contextChars"), "files")


def _message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def question_requests(
    questions: DataFrame,
    export_lines: DataFrame,
    model: str = DEFAULT_MODEL,
    system_prompt: str = DEFAULT_SYSTEM_PROMPT,
) -> DataFrame:
    """One chat-completion request body per valid question.

    A question showing a route gets the route's records as context (system
    prompt, context message, question message); a route without records gives
    no request.  A question without a route is sent alone.

    Every request holds its route's whole context.  The questions of a route are dealt
    into parts of about ``TASK_LETTERS``, each joined to its own copy of the context,
    so no task holds or writes all requests of a busy route."""
    asked = valid_questions(questions).select(
        "question_id",
        "question",
        F.upper(ORIGIN).alias("_o"),
        F.upper(DESTINATION).alias("_d"),
    )
    packs = context_packs(export_lines).select(F.col(ORIGIN).alias("_o"), F.col(DESTINATION).alias("_d"), "records")
    packs = materialize(packs)
    routed = asked.where(F.col("_o").isNotNull() & F.col("_d").isNotNull())
    letters = routed.groupBy("_o", "_d").agg(F.count("*").alias("_n")).join(
        packs.select("_o", "_d", F.length("records").alias("_size")), ["_o", "_d"]
    )
    parts = F.ceil(F.col("_n") * F.col("_size") / TASK_LETTERS).cast("int").alias("_parts")
    parts = materialize(letters.select("_o", "_d", parts))
    tasks = parts.agg(F.sum("_parts")).first()[0] or 1
    part = ["_o", "_d", "_part"]
    dealt = routed.join(parts, ["_o", "_d"]).withColumn("_part", F.pmod(F.xxhash64("question_id"), "_parts").cast("int"))
    copies = packs.join(parts, ["_o", "_d"]).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    with_context = dealt.repartition(tasks, *part).join(copies.repartition(tasks, *part).hint("merge"), part)
    with_context = with_context.select(
        "question_id",
        F.array(
            _message("system", F.lit(system_prompt)),
            _message("user", F.concat(F.lit(CONTEXT_PREFIX), F.col("records"))),
            _message("user", F.concat(F.lit(QUESTION_PREFIX), F.col("question"))),
        ).alias("messages"),
    )
    alone = asked.where(F.col("_o").isNull() | F.col("_d").isNull()).select(
        "question_id", F.array(_message("user", F.col("question"))).alias("messages")
    )
    bodies = with_context.unionByName(alone)
    return bodies.select(
        F.col("question_id").alias("questionId"),
        F.to_json(F.struct(F.lit(model).alias("model"), F.col("messages"))).alias("requestJson"),
    )


def question_route_mentions(questions: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory codes a question names: runs of exactly three capitals not
    touching another letter.  Matches are exploded with their position, kept
    when they are directory codes (broadcast lookup) and regrouped per question
    in order of first appearance."""
    pattern = r"(?<!\p{L})[A-Z]{3}(?!\p{L})"
    asked = valid_questions(questions).select(
        "question_id", F.regexp_extract_all("question", F.lit(pattern), 0).alias("_m")
    )
    mentions = asked.select("question_id", F.posexplode("_m").alias("_pos", "_code"))
    codes = bounded_broadcast(directory.select(F.col("code").alias("_code")))
    known = mentions.join(codes, "_code")
    grouped = known.groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_code"))).alias("_found")
    )
    ordered = F.array_distinct(F.transform("_found", lambda m: m["_code"]))
    result = grouped.select("question_id", ordered.alias("codes"))
    first_pair = F.when(
        F.size("codes") >= 2, F.concat(F.get("codes", 0), F.lit("-"), F.get("codes", 1))
    )
    return result.withColumn("firstPair", first_pair)


# -- jobs ------------------------------------------------------------------------

def run_valid_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_questions(read_table(spark, tables_dir, "questions")).select("question_id", "question")


def run_response_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_answers(read_table(spark, tables_dir, "responses"), read_table(spark, tables_dir, "questions"))


def run_displayed_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return displayed_answers(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "responses"))


def run_chat_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat_transcript(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "responses"))


def run_response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_status_summary(read_table(spark, tables_dir, "responses"))


def run_unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unanswered_questions(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "responses"))


def run_jsonl_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jsonl_records(read_table(spark, tables_dir, "export_lines"))


def run_daily_fare_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_fare_records(read_table(spark, tables_dir, "export_lines"))


def run_context_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context_packs(read_table(spark, tables_dir, "export_lines"))


def run_context_prompt_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context_prompt_sizes(read_table(spark, tables_dir, "export_lines"))


def run_question_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_requests(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "export_lines"))


def run_question_route_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_route_mentions(
        read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "airport_directory")
    )


# -- the same results stated as DuckDB SQL ---------------------------------------

# Content string of a body, NULL unless the body is JSON and the content a string.
ANSWER_TEXT_SQL = """
CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.choices[0].message.content')) = 'VARCHAR'
     THEN json_extract_string(body, '$.choices[0].message.content') END
"""

_LATEST_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY attempt DESC, response_id DESC) AS rn
  FROM responses) WHERE rn = 1
"""

VALID_QUESTIONS_SQL = f"""
SELECT question_id, {strip_space_sql('question')} AS question FROM questions
WHERE length({strip_space_sql('question')}) > 0
"""

RESPONSE_ANSWERS_SQL = f"""
SELECT r.question_id AS questionId, r.response_id AS responseId, q.question, r.status,
  CASE WHEN r.status = 200 THEN coalesce({ANSWER_TEXT_SQL}, '{NO_RESPONSE}') END AS answer,
  CASE WHEN r.status <> 200 THEN '{DEFAULT_ERROR}' END AS error,
  CASE WHEN r.status <> 200 THEN r.body END AS details
FROM (SELECT DISTINCT * FROM responses) r LEFT JOIN questions q USING (question_id)
"""

DISPLAYED_ANSWERS_SQL = f"""
SELECT question_id, shown, shown IS NULL AS failed FROM (
  SELECT q.question_id,
    CASE WHEN l.status = 200 THEN
      CASE WHEN regexp_full_match(coalesce({ANSWER_TEXT_SQL}, '{NO_RESPONSE}'), '{SPACE_CLASS_SQL}*')
           THEN 'I don''t know.' ELSE coalesce({ANSWER_TEXT_SQL}, '{NO_RESPONSE}') END END AS shown
  FROM questions q LEFT JOIN ({_LATEST_SQL}) l USING (question_id))
"""

CHAT_TRANSCRIPT_SQL = f"""
SELECT q.question_id, q.question, coalesce(a.attempts, 0) AS attempts, l.status AS finalStatus,
  (epoch_us(l.received_at) - epoch_us(q.asked_at)) / 1000000.0 AS waitSeconds,
  CASE WHEN l.status = 200 THEN coalesce({ANSWER_TEXT_SQL}, '{NO_RESPONSE}') END AS answer
FROM questions q
LEFT JOIN ({_LATEST_SQL}) l USING (question_id)
LEFT JOIN (SELECT question_id, count(DISTINCT response_id) AS attempts FROM responses GROUP BY 1) a USING (question_id)
"""

RESPONSE_STATUS_SUMMARY_SQL = f"""
SELECT status, attempt, count(*) AS calls, count(DISTINCT question_id) AS questions,
  count(*) FILTER (WHERE status = 200 AND {ANSWER_TEXT_SQL} IS NOT NULL) AS usable
FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL
"""

UNANSWERED_QUESTIONS_SQL = f"""
SELECT v.question_id, v.question, l.status AS lastStatus
FROM ({VALID_QUESTIONS_SQL}) v LEFT JOIN ({_LATEST_SQL}) l USING (question_id)
WHERE v.question_id NOT IN (
  SELECT question_id FROM responses WHERE status = 200 AND length({ANSWER_TEXT_SQL}) > 0)
"""
