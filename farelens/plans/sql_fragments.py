"""DuckDB SQL fragments shared by the SQL statements of the reports.

Each report module states its results a second time as DuckDB SQL over views
named after the input tables; the tests run both and compare."""

from __future__ import annotations


def positional_minutes_sql(text: str) -> str:
    """SQL for the legacy positional reading of a duration text."""
    runs = f"regexp_extract_all({text}, '[0-9]+')"
    return (
        f"CASE WHEN {text} IS NULL THEN NULL ELSE "
        f"coalesce(TRY_CAST({runs}[1] AS INTEGER), 0) * 60 + coalesce(TRY_CAST({runs}[2] AS INTEGER), 0) END"
    )


ISO_PATTERN_SQL = r"'^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$'"


def iso_minutes_sql(text: str) -> str:
    """SQL for the strict ISO reading of a duration text."""
    def part(group: int) -> str:
        return f"coalesce(TRY_CAST(nullif(regexp_extract({text}, {ISO_PATTERN_SQL}, {group}), '') AS BIGINT), 0)"

    return (
        f"CASE WHEN regexp_full_match({text}, {ISO_PATTERN_SQL}) AND regexp_matches({text}, '[0-9]') "
        f"THEN CAST({part(1)} * 1440 + {part(2)} * 60 + {part(3)} AS INTEGER) END"
    )


def exact_mean_sql(fare: str) -> str:
    """SQL for the exact mean of whole-cent fares."""
    return f"(sum(CAST(round({fare} * 100) AS BIGINT))::DOUBLE / (count({fare}) * 100.0))"


def clean_code_sql(code: str) -> str:
    """SQL normalising an airport code as ingest does."""
    return f"upper(regexp_replace({code}, '^[ \\t]+|[ \\t]+$', '', 'g'))"


def is_code_sql(code: str) -> str:
    """SQL testing for exactly three letters A-Z."""
    return f"coalesce(regexp_full_match({code}, '[A-Z]{{3}}'), false)"


# Clean itinerary rows: normalised codes, rules passed, repeats kept.
VALID_ITINERARIES_SQL = f"""
SELECT * REPLACE ({clean_code_sql('startingAirport')} AS startingAirport,
                  {clean_code_sql('destinationAirport')} AS destinationAirport)
FROM itineraries
WHERE {is_code_sql(clean_code_sql('startingAirport'))}
  AND {is_code_sql(clean_code_sql('destinationAirport'))}
  AND flightDate IS NOT NULL AND searchDate IS NOT NULL
  AND totalFare IS NOT NULL AND totalFare >= 0
"""

# The same rows with exact repeats counted once.
CLEAN_ITINERARIES_SQL = f"SELECT DISTINCT * FROM ({VALID_ITINERARIES_SQL})"

HAVERSINE_TERM_SQL = """
(pow(sin(radians({lat2} - {lat1}) / 2), 2)
 + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))
"""

# least/greatest skip NULLs in DuckDB too, so the clamp is guarded.
HAVERSINE_SQL = """
(CASE WHEN {term} IS NOT NULL THEN
  6371.0 * 2 * atan2(sqrt(least(greatest({term}, 0.0), 1.0)), sqrt(1 - least(greatest({term}, 0.0), 1.0))) END)
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL for the great-circle distance in km, NULL without a position."""
    term = HAVERSINE_TERM_SQL.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)
    return HAVERSINE_SQL.format(term=term)


# Python's str.isspace() set, as an RE2 class.
SPACE_CLASS_SQL = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def strip_space_sql(text: str) -> str:
    """SQL stripping edge white space as Python's ``str.strip`` does."""
    return f"regexp_replace({text}, '^{SPACE_CLASS_SQL}+|{SPACE_CLASS_SQL}+$', '', 'g')"
