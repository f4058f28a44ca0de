"""Streaming reports over arriving itinerary and response files.

``source_dir`` is a folder that receives Parquet files; ``glob`` restricts which
file names belong to the table.  ``max_files_per_trigger`` sizes micro-batches.
State lives in Spark's state store below ``checkpoint_dir``; for very large
state configure the RocksDB state store provider on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens import workspace
from farelens.functions.dates import MICROS_PER_DAY, utc_midnight_micros, weekday_name
from farelens.functions.jsontext import NO_RESPONSE, extract_answer
from farelens.plans.sql_fragments import CLEAN_ITINERARIES_SQL
from farelens.operators.cleaning import valid_rows
from farelens.operators.routes import DESTINATION, ORIGIN, ROUTE
from farelens.sources.tables import ITINERARIES, RESPONSES, SCHEMAS, read_table, table_path
from farelens.streaming.upsert_log import batch_writer, current_table, run_to_completion

ROUTE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField("numFlights", T.LongType()),
    ]
)

DAILY_FARE_SCHEMA = T.StructType(
    [
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField("flightDate", T.DateType()),
        T.StructField("lowestFare", T.DoubleType()),
        T.StructField("offers", T.LongType()),
    ]
)

SEARCH_COUNT_SCHEMA = T.StructType(
    [
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField("searchDate", T.DateType()),
        T.StructField("offers", T.LongType()),
    ]
)

LATEST_ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("answer", T.StringType()),
    ]
)


def _stream(spark: SparkSession, schema: T.StructType, source_dir: str, glob: str | None, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def route_counts_stream(
    spark: SparkSession,
    source_dir: str,
    log_path: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running row count per stored route; returns the current table."""
    rows = _stream(spark, ITINERARIES, source_dir, glob, max_files_per_trigger)
    counts = rows.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("numFlights"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    run_to_completion(writer.foreachBatch(batch_writer(log_path)))
    return current_table(spark, log_path, ROUTE_COUNT_SCHEMA, ROUTE)


def daily_lowest_fares_stream(
    spark: SparkSession,
    source_dir: str,
    log_path: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily lowest fare and distinct clean offers per route and flight date.

    Exact repeats are dropped across batches by a streaming de-duplication
    (its state remembers every clean row seen); late rows always count, so no
    watermark limits that state.  Changed route-dates are upserted."""
    rows = valid_rows(_stream(spark, ITINERARIES, source_dir, glob, max_files_per_trigger)).dropDuplicates()
    daily = rows.groupBy(*ROUTE, "flightDate").agg(
        F.min("totalFare").alias("lowestFare"), F.count(F.lit(1)).alias("offers")
    )
    writer = daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    run_to_completion(writer.foreachBatch(batch_writer(log_path)))
    table = current_table(spark, log_path, DAILY_FARE_SCHEMA, [*ROUTE, "flightDate"])
    return table.withColumn("dayOfWeek", weekday_name("flightDate"))


def on_time_search_counts_stream(
    spark: SparkSession,
    source_dir: str,
    log_path: str,
    checkpoint_dir: str,
    allowed_lateness_days: int = 3,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Offers per stored route and search day, counting rows loaded before
    ``searchDate + allowed_lateness_days + 1`` days (midnight UTC).

    The allowance is a rule on each row's own load time, so the result does
    not depend on the order in which files arrive.  No event-time watermark is
    used: a watermark would also drop rows within the allowance that arrive
    after later search days, and the state it would bound holds just one
    count per route and search day."""
    rows = _stream(spark, ITINERARIES, source_dir, glob, max_files_per_trigger)
    deadline = utc_midnight_micros("searchDate") + F.lit((allowed_lateness_days + 1) * MICROS_PER_DAY)
    on_time = rows.where(F.unix_micros("scrapedAt") < deadline)
    counts = on_time.groupBy(*ROUTE, "searchDate").agg(F.count(F.lit(1)).alias("offers"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    run_to_completion(writer.foreachBatch(batch_writer(log_path)))
    return current_table(spark, log_path, SEARCH_COUNT_SCHEMA, [*ROUTE, "searchDate"])


def latest_answers_stream(
    spark: SparkSession,
    source_dir: str,
    questions: DataFrame,
    log_path: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Latest response per question (highest attempt, then highest response
    id).  A maximum is unchanged by double-logged copies, so no
    de-duplication state is needed.  Answers are parsed per batch, only for
    the questions that changed."""
    rows = _stream(spark, RESPONSES, source_dir, glob, max_files_per_trigger)
    latest = rows.groupBy("question_id").agg(F.max(F.struct("attempt", "response_id", "status", "body")).alias("_l"))

    def answers(updates: DataFrame) -> DataFrame:
        return updates.select(
            "question_id",
            F.col("_l.status").alias("status"),
            F.when(F.col("_l.status") == 200, extract_answer(F.col("_l.body"))).alias("answer"),
        )

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    run_to_completion(writer.foreachBatch(batch_writer(log_path, answers)))
    table = current_table(spark, log_path, LATEST_ANSWER_SCHEMA, ["question_id"])
    texts = questions.select(F.col("question_id").alias("_qid"), "question")
    joined = table.join(texts, F.col("question_id") == F.col("_qid"), "left")
    return joined.select("question_id", "question", "status", "answer")


# -- jobs over a tables folder ---------------------------------------------------

def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = workspace.new_folder(spark, purpose)
    return f"{base}/table", f"{base}/checkpoint"


def _source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream table ``name`` from, and the file name to keep to when
    the table is one file among others instead of a folder of part files."""
    path = table_path(tables_dir, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if any(file.endswith(f"/{name}.parquet") for file in files):
        return tables_dir, f"{name}.parquet"
    return path, None


def run_streaming_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, checkpoint = _folders(spark, "streaming_route_counts")
    source, glob = _source(spark, tables_dir, "itineraries")
    return route_counts_stream(spark, source, log, checkpoint, glob=glob)


def run_streaming_daily_lowest_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, checkpoint = _folders(spark, "streaming_daily_lowest_fares")
    source, glob = _source(spark, tables_dir, "itineraries")
    table = daily_lowest_fares_stream(spark, source, log, checkpoint, glob=glob)
    return table.select(*ROUTE, "flightDate", "lowestFare", "offers", "dayOfWeek")


def run_on_time_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, checkpoint = _folders(spark, "on_time_search_counts")
    source, glob = _source(spark, tables_dir, "itineraries")
    return on_time_search_counts_stream(spark, source, log, checkpoint, glob=glob)


def run_streaming_latest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, checkpoint = _folders(spark, "streaming_latest_answers")
    source, glob = _source(spark, tables_dir, "responses")
    questions = read_table(spark, tables_dir, "questions")
    return latest_answers_stream(spark, source, questions, log, checkpoint, glob=glob)


# -- the same results stated as DuckDB SQL ---------------------------------------

STREAMING_ROUTE_COUNTS_SQL = """
SELECT startingAirport, destinationAirport, count(*) AS numFlights FROM itineraries GROUP BY ALL
"""

STREAMING_DAILY_LOWEST_FARES_SQL = f"""
SELECT startingAirport, destinationAirport, flightDate, min(totalFare) AS lowestFare, count(*) AS offers,
  dayname(flightDate) AS dayOfWeek
FROM ({CLEAN_ITINERARIES_SQL}) GROUP BY ALL
"""

ON_TIME_SEARCH_COUNTS_SQL = """
SELECT startingAirport, destinationAirport, searchDate, count(*) AS offers
FROM itineraries
WHERE epoch_us(scrapedAt) < (CAST(searchDate - DATE '1970-01-01' AS BIGINT) + 4) * 86400000000
GROUP BY ALL
"""

STREAMING_LATEST_ANSWERS_SQL = f"""
SELECT l.question_id, q.question, l.status,
  CASE WHEN l.status = 200 THEN coalesce(
    CASE WHEN json_valid(l.body) AND json_type(json_extract(l.body, '$.choices[0].message.content')) = 'VARCHAR'
         THEN json_extract_string(l.body, '$.choices[0].message.content') END, '{NO_RESPONSE}') END AS answer
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY attempt DESC, response_id DESC) AS rn
  FROM responses) WHERE rn = 1) l
LEFT JOIN questions q USING (question_id)
"""
