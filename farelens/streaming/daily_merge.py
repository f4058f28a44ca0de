"""Daily lowest-fare store, merged one batch of search days at a time.

Layout below ``store_path``:

* ``snapshots/<id>/`` -- the whole table after one merge (Parquet), in a folder
  of its own for every merge attempt;
* ``ledger/`` -- append-only rows ``(searchDate, version, snapshot)`` naming,
  for each merged day, the merge version and the snapshot folder it produced.

A merge reads the latest snapshot, folds in the clean offers of search days not
yet in the ledger (lowest fare: the lesser; ``lastSearchDate``: the later), and
writes the next snapshot and ledger rows.  Days already in the ledger are
skipped, so replaying a merged day changes nothing; a crashed merge leaves an
unreferenced snapshot that the next merge simply writes past.  Each snapshot is
read back from storage, which cuts the lineage between merges.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens import workspace
from farelens.operators.cleaning import clean_itineraries
from farelens.operators.routes import DESTINATION, ORIGIN, ROUTE
from farelens.plans.sql_fragments import VALID_ITINERARIES_SQL
from farelens.sources.tables import read_table

KEY = [*ROUTE, "flightDate"]

STORE_SCHEMA = T.StructType(
    [
        T.StructField(ORIGIN, T.StringType()),
        T.StructField(DESTINATION, T.StringType()),
        T.StructField("flightDate", T.DateType()),
        T.StructField("lowestFare", T.DoubleType()),
        T.StructField("lastSearchDate", T.DateType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("searchDate", T.DateType()),
        T.StructField("version", T.LongType()),
        T.StructField("snapshot", T.StringType()),
    ]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def _ledger(spark: SparkSession, store_path: str) -> DataFrame | None:
    return _read_or_none(spark, f"{store_path}/ledger", LEDGER_SCHEMA)


def _latest(spark: SparkSession, store_path: str) -> tuple[int, str | None]:
    ledger = _ledger(spark, store_path)
    if ledger is None:
        return 0, None
    row = ledger.agg(F.max(F.struct("version", "snapshot")).alias("_l")).first()["_l"]
    return (0, None) if row is None else (row["version"], row["snapshot"])


def current_version(spark: SparkSession, store_path: str) -> int:
    """Version of the latest merge (0 before the first one)."""
    return _latest(spark, store_path)[0]


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The table as of the latest merge (empty before the first one)."""
    _, snapshot = _latest(spark, store_path)
    if snapshot is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(snapshot)


def _pending(spark: SparkSession, store_path: str, days: Iterable[dt.date]) -> tuple[list[dt.date], int, str | None]:
    """Days not yet in the ledger (ascending), the current version and its snapshot."""
    days = sorted(set(days))
    ledger = _ledger(spark, store_path)
    if ledger is None:
        return days, 0, None
    summary = ledger.agg(
        F.max(F.struct("version", "snapshot")).alias("latest"),
        F.collect_set(F.when(F.col("searchDate").isin(days), F.col("searchDate"))).alias("done"),
    ).first()
    done = set(summary["done"])
    latest = summary["latest"]
    version, snapshot = (0, None) if latest is None else (latest["version"], latest["snapshot"])
    return [day for day in days if day not in done], version, snapshot


def _merge(
    spark: SparkSession,
    store_path: str,
    itineraries: DataFrame,
    days: list[dt.date],
    version: int,
    snapshot: str | None,
) -> tuple[int, str]:
    offers = clean_itineraries(itineraries.where(F.col("searchDate").isin(days)), distinct=False)
    batch = offers.groupBy(*KEY).agg(F.min("totalFare").alias("_fare"), F.max("searchDate").alias("_last"))
    if snapshot is None:
        old = spark.createDataFrame([], STORE_SCHEMA)
    else:
        old = spark.read.schema(STORE_SCHEMA).parquet(snapshot)
    merged = old.join(batch, KEY, "full_outer").select(
        *KEY,
        F.least("lowestFare", "_fare").alias("lowestFare"),
        F.greatest("lastSearchDate", "_last").alias("lastSearchDate"),
    )
    new_version = version + 1
    # A fresh folder per attempt: a merge that died before its ledger entry
    # leaves an unreferenced folder and never blocks the next attempt.
    new_snapshot = f"{store_path}/snapshots/{new_version:08d}-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(new_snapshot)
    entries = spark.createDataFrame([(day, new_version, new_snapshot) for day in days], LEDGER_SCHEMA)
    entries.write.mode("append").parquet(f"{store_path}/ledger")
    return new_version, new_snapshot


def merge_search_days(
    spark: SparkSession, store_path: str, itineraries: DataFrame, days: Iterable[dt.date]
) -> int:
    """Merge the clean offers of ``days`` into the store; returns the version
    now current.  Days already merged are skipped."""
    pending, version, snapshot = _pending(spark, store_path, days)
    if not pending:
        return version
    return _merge(spark, store_path, itineraries, pending, version, snapshot)[0]


def search_days(itineraries: DataFrame) -> list[dt.date]:
    """Distinct non-null search days in ascending order (one small row each)."""
    rows = itineraries.select("searchDate").where(F.col("searchDate").isNotNull()).distinct().orderBy("searchDate")
    return [row[0] for row in rows.collect()]


def merge_all_days(
    spark: SparkSession, store_path: str, itineraries: DataFrame, days_per_merge: int = 1
) -> DataFrame:
    """Merge every search day in ascending order, ``days_per_merge`` days per
    merge (1 is the daily job; a backfill may take several days at once, which
    gives the same table because both merge rules are order-free)."""
    pending, version, snapshot = _pending(spark, store_path, search_days(itineraries))
    for start in range(0, len(pending), days_per_merge):
        chunk = pending[start : start + days_per_merge]
        version, snapshot = _merge(spark, store_path, itineraries, chunk, version, snapshot)
    return read_store(spark, store_path)


def run_daily_fare_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = workspace.new_folder(spark, "daily_fare_upsert")
    return merge_all_days(spark, store, read_table(spark, tables_dir, "itineraries"), days_per_merge=30)


DAILY_FARE_UPSERT_SQL = f"""
SELECT startingAirport, destinationAirport, flightDate, min(totalFare) AS lowestFare, max(searchDate) AS lastSearchDate
FROM ({VALID_ITINERARIES_SQL}) GROUP BY ALL
"""
