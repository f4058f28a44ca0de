"""Columns and readers of the text tables, and storage of shared intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import table_path
from farelens.workspace import new_folder

COLUMNS: dict[str, dict[str, str]] = {
    "documents": {"doc_id": "long", "text": "string", "lang": "string", "source": "string", "n_chars": "long"},
    "labels": {"doc_id": "long", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "long", "text": "string"},
    "conversations": {"conv_id": "long", "turn": "int", "role": "string", "text": "string"},
}


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Text table ``name`` of ``tables_dir`` with its declared column types,
    whatever width of number the files store."""
    table = spark.read.parquet(table_path(tables_dir, name))
    return table.select(*(F.col(column).cast(kind) for column, kind in COLUMNS[name].items()))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Later steps then start from storage: they don't repeat the work behind
    ``df``, read only the columns they need, and survive lost executors."""
    folder = new_folder(df.sparkSession, f"llm-{purpose}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
