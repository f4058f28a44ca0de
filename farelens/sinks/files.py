"""Report folders.

All writers refuse an existing output path (save mode ``errorifexists``) and
write in parallel, one part file per task; ``single_file=True`` adds a shuffle
to one partition only for callers that really need one file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _prepare(df: DataFrame, single_file: bool) -> DataFrame:
    # repartition(1), not coalesce(1): coalesce would pull the upstream
    # aggregation into a single task as well.
    return df.repartition(1) if single_file else df


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """One JSON object per line; NULL fields are omitted; doubles keep their
    shortest round-trip text, so reading back gives the same values."""
    _prepare(df, single_file).write.mode("errorifexists").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a JSON Lines folder read with an explicit schema."""
    return spark.read.schema(schema).json(path)


def write_csv_by_origin(df: DataFrame, path: str, origin: str = "startingAirport") -> None:
    """One CSV report with header per origin, in ``origin=XXX/`` folders; the
    origin is carried only by the folder name.  Rows are clustered by origin
    first so each origin is written by one task (one file per origin)."""
    (
        df.repartition(origin)
        .write.mode("errorifexists")
        .partitionBy(origin)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_reports(
    spark: SparkSession, path: str, schema: T.StructType, origin: str = "startingAirport"
) -> DataFrame:
    """Reads every per-origin report below ``path`` and takes the origin from
    the folder name (``origin=ATL``) or, for flat folders, the file name
    (``ATL.csv``).  The origin is parsed as text, never inferred."""
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # The writer leaves NULL unquoted-empty and writes "" for an empty
        # string; a NUL marker keeps the reader from folding "" into NULL.
        .option("nullValue", "\u0000")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
    )
    frame = reader.csv(path)
    file_path = F.col("_metadata.file_path")
    from_folder = F.regexp_extract(file_path, rf"/{re.escape(origin)}=([^/]+)/[^/]*$", 1)
    from_file = F.regexp_extract(file_path, r"/([^/=]+)\.csv$", 1)
    decoded = F.url_decode(F.when(from_folder != "", from_folder).otherwise(from_file))
    return frame.select(decoded.alias(origin), *schema.fieldNames())


_IDENTIFIER = re.compile(r"[A-Za-z0-9_]+")


def check_identifier(name: str) -> str:
    """Return ``name`` if it is letters, digits and underscores; raise otherwise."""
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"invalid SQL identifier {name!r}: use letters, digits and underscores")
    return name


def sql_literal(column: Column, data_type: T.DataType) -> Column:
    """SQL text of a value: quoted strings and dates (quotes doubled), bare
    numbers, NULL for NULL.  Doubles use their shortest round-trip text."""
    if isinstance(data_type, (T.StringType, T.DateType, T.TimestampType)):
        text = column.cast("string")
        if isinstance(data_type, T.DateType):
            text = F.date_format(column, "yyyy-MM-dd")
        rendered = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(data_type, T.BooleanType):
        rendered = F.when(column, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(data_type, T.NumericType):
        rendered = column.cast("string")
    else:
        raise TypeError(f"no SQL literal for {data_type.simpleString()}")
    return F.coalesce(rendered, F.lit("NULL"))


def sql_insert_statements(df: DataFrame, table: str, keep: list[str] | None = None) -> DataFrame:
    """``statement``: ``INSERT INTO table (cols) VALUES (...);`` per row, built
    from the schema.  ``keep`` columns are carried next to it."""
    check_identifier(table)
    fields = df.schema.fields
    for field in fields:
        check_identifier(field.name)
    head = f"INSERT INTO {table} ({', '.join(f.name for f in fields)}) VALUES ("
    values = F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType) for f in fields])
    statement = F.concat(F.lit(head), values, F.lit(");"))
    return df.select(*(keep or []), statement.alias("statement"))


def write_text(df: DataFrame, column: str, path: str, single_file: bool = False) -> None:
    """Write one text line per row of ``column`` to the new folder ``path``."""
    _prepare(df.select(column), single_file).write.mode("errorifexists").text(path)
