"""Readers.  Every table is read with an explicit schema, so no file is opened
for inference and a changed upstream schema fails loudly at the scan."""

from farelens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
