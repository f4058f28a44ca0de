"""Validation and normalisation of raw itinerary rows.

Rules, checked in this order (the first failure names the reject reason):

1. ``bad_origin`` / ``bad_destination``: the code, with ASCII spaces and tabs
   stripped and upper-cased, is not three letters A-Z (or is NULL);
2. ``no_flight_date``, ``no_search_date``, ``no_fare``;
3. ``negative_fare``.

Clean rows carry the normalised codes.  Exact repeats are removed *after*
normalisation, over every source column, so two loads of the same offer count
once.  The repeat removal is a full-row hash aggregate: Spark removes repeats
inside each map task before the shuffle and again after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.durations import iso_minutes
from farelens.functions.text import clean_code, is_airport_code
from farelens.operators.routes import DESTINATION, ORIGIN

REJECT_REASONS = (
    "bad_origin",
    "bad_destination",
    "no_flight_date",
    "no_search_date",
    "no_fare",
    "negative_fare",
)


def normalize_codes(df: DataFrame) -> DataFrame:
    """Both airport codes stripped of ASCII spaces and tabs and upper-cased."""
    return df.withColumns({ORIGIN: clean_code(ORIGIN), DESTINATION: clean_code(DESTINATION)})


def reject_reason(origin: Column, destination: Column) -> Column:
    """First failed rule for a row whose codes are ``origin``/``destination``
    after normalisation; NULL for a valid row."""
    fare = F.col("totalFare")
    return (
        F.when(~is_airport_code(origin), F.lit("bad_origin"))
        .when(~is_airport_code(destination), F.lit("bad_destination"))
        .when(F.col("flightDate").isNull(), F.lit("no_flight_date"))
        .when(F.col("searchDate").isNull(), F.lit("no_search_date"))
        .when(fare.isNull(), F.lit("no_fare"))
        .when(fare < 0, F.lit("negative_fare"))
    )


def is_valid(df_origin: Column, df_destination: Column) -> Column:
    """True when a row passes every ingest rule."""
    return reject_reason(df_origin, df_destination).isNull()


def valid_rows(raw: DataFrame) -> DataFrame:
    """Normalised rows passing every rule, repeats kept."""
    normalized = normalize_codes(raw)
    # The explicit NOT NULL terms are implied by the rules; stating them keeps
    # the optimizer from inferring them again in only some branches of a
    # plan, so a report using clean rows twice reuses one shuffle.
    keys_present = F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull()
    dates_present = F.col("flightDate").isNotNull() & F.col("searchDate").isNotNull()
    fare_present = F.col("totalFare").isNotNull() & (F.col("totalFare") >= 0)
    rules = is_valid(F.col(ORIGIN), F.col(DESTINATION))
    return normalized.where(keys_present & dates_present & fare_present & rules)


def clean_itineraries(raw: DataFrame, distinct: bool = True, prepared: bool = False) -> DataFrame:
    """Normalised valid rows; with ``distinct`` exact repeats count once.

    Pass ``distinct=False`` for reports that only take minima or distinct
    counts, where repeats cannot change the result: that skips a full-row
    shuffle.  Pass ``prepared=True`` when ``raw`` already is a clean table
    written by :func:`farelens.plans.ingest.write_clean_itineraries`: it is
    used as it is, so a pipeline removes repeats once for all reports."""
    if prepared:
        return raw
    rows = valid_rows(raw)
    return rows.dropDuplicates() if distinct else rows
