"""Append-only upsert log: the sink side of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


def append_batch(updates: DataFrame, log_path: str, batch_id: int) -> None:
    """Append one micro-batch of changed rows to the log under its batch id."""
    updates.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(
        log_path
    )


def batch_writer(log_path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending (optionally transformed) updates."""

    def write(updates: DataFrame, batch_id: int) -> None:
        append_batch(transform(updates) if transform else updates, log_path, batch_id)

    return write


COMPACTIONS = "_compactions"


def _log(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).parquet(log_path)


def _compacted_at(spark: SparkSession, log_path: str) -> int | None:
    """Batch id of the latest compaction, if any."""
    try:
        marks = spark.read.schema(T.StructType([T.StructField(BATCH, T.LongType())])).parquet(
            f"{log_path}/{COMPACTIONS}"
        )
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    return marks.agg(F.max(BATCH)).first()[0]


def current_table(spark: SparkSession, log_path: str, schema: T.StructType, keys: Iterable[str]) -> DataFrame:
    """The latest row per key of the log (rows of one batch are identical
    when a batch was replayed).  Keys may be NULL.  After a compaction only
    the batches from the compacted one on are read (partition pruning)."""
    keys = list(keys)
    values = [f.name for f in schema.fields if f.name not in keys]
    log = _log(spark, log_path, schema)
    since = _compacted_at(spark, log_path)
    if since is not None:
        log = log.where(F.col(BATCH) >= since)
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(v) for v in values])).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def compact(spark: SparkSession, log_path: str, schema: T.StructType, keys: Iterable[str]) -> int | None:
    """Append the whole current table under the latest batch id and record
    that id, so readers skip every older batch.  Nothing is deleted: older
    batches stay until the table's owner removes them.  Rows appended here
    equal the latest rows of their keys, so a stream replaying that batch
    later leaves the table unchanged."""
    latest_batch = _log(spark, log_path, schema).agg(F.max(BATCH)).first()[0]
    if latest_batch is None:
        return None
    table = current_table(spark, log_path, schema, keys)
    append_batch(table, log_path, latest_batch)
    mark = spark.createDataFrame([(latest_batch,)], T.StructType([T.StructField(BATCH, T.LongType())]))
    mark.write.mode("append").parquet(f"{log_path}/{COMPACTIONS}")
    return latest_batch


def run_to_completion(stream_writer) -> None:
    """Start an ``availableNow`` query, wait for it and surface its error."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
