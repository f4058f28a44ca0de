"""Travel-duration text to minutes.

Two readings exist:

* ``positional_minutes`` is the legacy reading of the fare reports: it ignores the
  unit letters and reads the first run of digits as hours and the second as
  minutes.  ``PT45M`` therefore becomes 2,700 and ``P1DT2H30M`` becomes 62.
  Text without digits gives 0, NULL stays NULL.
* ``iso_minutes`` is the strict reading of ``P[nD][T[nH][nM][nS]]``: days, hours
  and minutes are added up, seconds are dropped, anything else gives NULL.

A duration beyond the range of an int gives NULL under both readings.

Both are native expressions, so a filter on them stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions._util import as_col

# Strict ISO-8601 duration: optional days, then an optional time part.
ISO_DURATION_PATTERN = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?\z"


def _number(digits: Column) -> Column:
    """Digits as a long: 0 when absent, NULL when out of range."""
    return F.when(digits.isNull(), F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def _total(*parts: tuple[Column, int]) -> Column:
    """Sum of amounts times minutes, as an int; NULL when out of range."""
    total = F.lit(0).cast("long")
    for amount, minutes in parts:
        total = F.try_add(total, F.try_multiply(amount, F.lit(minutes).cast("long")))
    return total.try_cast("int")


def positional_minutes(text) -> Column:
    """First digit run * 60 + second digit run (0 if absent); 0 without digits."""
    text = as_col(text)
    runs = F.regexp_extract_all(text, F.lit("[0-9]+"), 0)
    return F.when(text.isNotNull(), _total((_number(F.get(runs, 0)), 60), (_number(F.get(runs, 1)), 1)))


def iso_minutes(text) -> Column:
    """days*1440 + hours*60 + minutes for strict ISO durations, else NULL."""
    text = as_col(text)

    def part(group: int) -> Column:
        return _number(F.nullif(F.regexp_extract(text, ISO_DURATION_PATTERN, group), F.lit("")))

    valid = text.rlike(ISO_DURATION_PATTERN) & text.rlike("[0-9]")
    return F.when(valid, _total((part(1), 1440), (part(2), 60), (part(3), 1)))


def duration_minutes(text, mode: str = "iso") -> Column:
    """Minutes under the chosen reading: ``"iso"`` (default) or ``"positional"``."""
    if mode == "iso":
        return iso_minutes(text)
    if mode == "positional":
        return positional_minutes(text)
    raise ValueError(f"unknown duration mode {mode!r}; use 'iso' or 'positional'")
