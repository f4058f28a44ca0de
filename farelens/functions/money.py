"""Exact fare arithmetic.

Fares are dollars with whole cents stored as doubles.  Summing doubles depends on
the order rows reach each task, so means are computed from integer cents: the sum
is exact and the single final division is correctly rounded.  The result is the
double nearest the true mean on every cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions._util import as_col


def cents(fare) -> Column:
    """Whole cents of a fare as a long (NULL stays NULL)."""
    return F.round(as_col(fare) * 100).cast("long")


def mean_from_parts(cent_sum, count) -> Column:
    """Mean from a cents sum and a row count computed earlier."""
    return F.try_divide(as_col(cent_sum).cast("double"), as_col(count) * F.lit(100.0))
