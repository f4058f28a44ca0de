"""Writers for report folders: JSON Lines, per-origin CSV and SQL text."""

from farelens.sinks.files import (
    read_csv_reports,
    read_json_lines,
    sql_insert_statements,
    write_csv_by_origin,
    write_json_lines,
    write_text,
)

__all__ = [
    "read_csv_reports",
    "read_json_lines",
    "sql_insert_statements",
    "write_csv_by_origin",
    "write_json_lines",
    "write_text",
]
