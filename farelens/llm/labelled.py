"""Bounded training samples and held-out folds for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 50_000


def held_out(folds: int, fold: int) -> Column:
    """Whether a row's ``doc_id`` falls into the fold kept from training; a
    missing id never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_documents(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """``doc_id, text, label`` of labelled documents outside the held-out fold.

    Of more than ``max_rows`` labels, an even sample of about that many is used,
    picked by a hash of the id.  Ids with a null or contradictory label don't
    count.  The sample is bounded, so it is sent to the documents instead of
    moving their texts."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(folds, fold))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .where("label = _other")
    )
    share = min(1.0, max_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000))
    sample = known.where(place < int(share * 1_000_000)).select("doc_id", F.col("label").cast("double").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def constant_score(train: DataFrame) -> float | None:
    """The score that an unfit model gives every text: when ``train`` holds one
    class only, that class; when it is empty, 0.5; otherwise None."""
    classes = sorted(row.label for row in train.select("label").distinct().collect())
    return None if len(classes) > 1 else (classes or [0.5])[0]
