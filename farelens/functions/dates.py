"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions._util import as_col

MICROS_PER_DAY = 86_400_000_000


def weekday_name(date) -> Column:
    """Full English weekday name (``Sunday``); ``dayname`` only gives ``Sun``."""
    return F.date_format(as_col(date), "EEEE")


def weekday_number(date) -> Column:
    """1 for Monday ... 7 for Sunday."""
    return F.weekday(as_col(date)) + 1


def to_date_column(as_of) -> Column:
    """A date Column from a Column, a date, ISO text, or None (today)."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    return F.to_date(F.lit(str(as_of)))


def booking_lead_days(date, as_of=None) -> Column:
    """Signed days from ``as_of`` (default: today) to ``date``."""
    return F.datediff(as_col(date), to_date_column(as_of))


def utc_day(timestamp) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(timestamp))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of ``date``."""
    return F.unix_date(as_col(date)).cast("long") * F.lit(MICROS_PER_DAY)
