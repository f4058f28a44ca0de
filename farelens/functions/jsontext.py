"""JSON text helpers.

``canonical_object`` is the one Python helper of the package.  The export files
must be read the way a strict line-by-line decoder reads them: a line counts only
when it is exactly one JSON object with at least one member, so an object
followed by junk is rejected.  Spark's JSON readers are lenient here
(``try_parse_json`` accepts trailing text, ``from_json`` stops after the first
value) and variant re-orders members, so the check runs as an Arrow-batched pandas
UDF.  Cheap JVM-side filters run first so that only candidate lines reach Python.
"""

from __future__ import annotations

import json
import math
import re
import uuid

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions._util import as_col
from farelens.functions.text import strip_unicode_space

NO_RESPONSE = "No response received."
ANSWER_PATH = "$.choices[0].message.content"
_COMPLETIONS = "array<struct<choices array<struct<message struct<content variant>>>>>"


def _canonical(line):
    if line is None:
        return None
    try:
        value = json.loads(line, parse_constant=_reject_constant, parse_float=_number, parse_int=_number)
        if not isinstance(value, dict) or not value:
            return None
        text = json.dumps(value, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
        text = _KEPT_NUMBER.sub(r"\1", text)
        return _LONE_SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)
    except (ValueError, RecursionError):
        return None


# Numbers beyond Python's range are carried as marked text and written as they were.
# The mark is drawn anew in every process, so no text value can hold it.
_NUMBER_MARK = uuid.uuid4().hex
_KEPT_NUMBER = re.compile(f'"{_NUMBER_MARK}([-+.0-9eE]+)"')
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _number(text):
    if len(text) > 4000:
        return _NUMBER_MARK + text
    value = float(text) if set(text) & set(".eE") else int(text)
    return value if value not in (math.inf, -math.inf) else _NUMBER_MARK + text


def _reject_constant(name):
    # NaN and Infinity are not JSON.
    raise ValueError(name)


@F.pandas_udf(T.StringType())
def _canonical_udf(lines: pd.Series) -> pd.Series:
    return lines.map(_canonical, na_action="ignore")


def canonical_object(line) -> Column:
    """Canonical text (original member order, no spaces) of a line that is one
    non-empty JSON object after stripping white space; NULL otherwise."""
    stripped = strip_unicode_space(as_col(line))
    candidate = stripped.startswith("{") & stripped.endswith("}")
    return F.when(candidate, _canonical_udf(stripped))


def answer_variant(body) -> Column:
    """The value at ``choices[0].message.content`` of a JSON body, as a variant
    (NULL when the body is not JSON or the path is missing).

    The parser stops after the first value.  A body that also parses inside an
    array and inside an object has nothing behind that value.  Variants refuse an
    object that repeats a member name; such a body is read by its schema, where the
    last member counts, as the single element of an array."""
    body = as_col(body)
    repeated = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _COMPLETIONS, {"allowNonNumericNumbers": "false"})
    last_members = F.get(F.get(repeated, F.lit(0))["choices"], F.lit(0))["message"]["content"]
    alone = (
        F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    )
    return F.when(alone, F.try_variant_get(F.try_parse_json(body), ANSWER_PATH, "variant")).when(
        F.try_parse_json(body).isNull() & (F.size(repeated) == 1), last_members
    )


def answer_text(body) -> Column:
    """The content string of a chat completion body, NULL unless it is a string."""
    value = answer_variant(body)
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def extract_answer(body, default: str = NO_RESPONSE) -> Column:
    """Content string of the first choice, or ``default`` when the body is not
    JSON or the content is missing, null or not a string.  An empty string stays."""
    return F.coalesce(answer_text(body), F.lit(default))


def json_field_string(record, field: str) -> Column:
    """A string member of a JSON object text; NULL for other types."""
    value = F.try_variant_get(F.try_parse_json(as_col(record)), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))
