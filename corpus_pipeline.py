"""Training corpus from raw documents: filter, de-duplicate, decontaminate, pack.

Every stage takes the documents that the one before it kept, is written as
Parquet to the shared folder, and can be rerun from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.decontamination import remove_contaminated
from farelens.llm.line_dedup import remove_repeated_lines
from farelens.llm.packing import default_tokenizer, pack_documents
from farelens.llm.quality_rules import keep_good_documents
from farelens.llm.tables import read_text_table, stored
from farelens.llm.weighted_minhash import remove_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the weighted quality rules reject."""
    return keep_good_documents(docs).select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts repeated lines, and drops documents of which no word is left."""
    cleaned = remove_repeated_lines(docs)
    kept = cleaned.where("n_removed_lines = 0 or text rlike '[\\\\p{L}\\\\p{M}\\\\p{Nd}]'")
    size = F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", size).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return remove_near_duplicates(docs).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    return remove_contaminated(docs, read_text_table(spark, sf_dir, "benchmark")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
