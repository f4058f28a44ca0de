"""Text normalisation for codes, questions and answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions._util import as_col

# Unicode white space as Python's str.isspace() defines it: ASCII controls
# \t \n \x0b \x0c \r \x1c-\x1f, NEL (\x85) and every separator (\p{Z}: Zs, Zl, Zp,
# which covers no-break, ideographic and the other wide spaces).
UNICODE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"

_EDGE_SPACE = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def strip_unicode_space(text) -> Column:
    """Remove leading and trailing Unicode white space; Spark's ``trim`` only
    removes the ASCII space."""
    return F.regexp_replace(as_col(text), _EDGE_SPACE, "")


def unicode_blank(text) -> Column:
    """True when ``text`` is NULL or has no character other than white space."""
    text = as_col(text)
    return text.isNull() | text.rlike(rf"^{UNICODE_SPACE_CLASS}*$")


def clean_code(code) -> Column:
    """Ingest normalisation of an airport code: drop ASCII spaces and tabs at
    both ends, then upper-case."""
    return F.upper(F.btrim(as_col(code), F.lit(" \t")))


def is_airport_code(code) -> Column:
    """Exactly three letters A-Z (NULL is not a code)."""
    code = as_col(code)
    return F.coalesce(code.rlike(r"^[A-Z]{3}\z"), F.lit(False))


def first_segment(text, separator: str = "||") -> Column:
    """Text up to the first ``separator``; all of it when there is none."""
    return F.substring_index(as_col(text), separator, 1)


def default_if_blank(text, default: str) -> Column:
    """``text`` unless it is NULL or only white space, else ``default``; other
    text is kept untrimmed."""
    text = as_col(text)
    return F.when(unicode_blank(text), F.lit(default)).otherwise(text)


def route_label(origin, destination) -> Column:
    """``ATL → BOS``."""
    return F.concat(as_col(origin), F.lit(" → "), as_col(destination))


def airport_label(code, name) -> Column:
    """``ATL - Name`` as the map's airport popups show it."""
    return F.concat(as_col(code), F.lit(" - "), as_col(name))
