"""Quality score of a text by a factorisation machine.

Inputs are hashed words, structure statistics and the text's size.  The machine
weighs every input and every pair of inputs, a pair by the product of two short
vectors, and sums all pairs in linear time as half the difference between the
square of the sum and the sum of the squares."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.labelled import constant_score, held_out, training_documents
from farelens.llm.tables import read_text_table, stored

FOLDS, HELD_OUT_FOLD = 5, 0
MIN_SCORE = 0.3
HASHED_WORDS = 2048
STATISTICS = ("signs", "capitals", "digits", "new_words", "word_length", "line_length", "size")


def text_features(docs: DataFrame) -> DataFrame:
    """``docs`` with lower-case ``words`` and the structure ``STATISTICS``, each
    between 0 and about 1.  A null text is empty."""
    text = docs.withColumn("text", F.coalesce("text", F.lit("")))
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", -1), lambda word: word != "")
    only = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    counted = text.select(
        "*", words.alias("words"), F.length("text").alias("_chars"), only(r"[\p{L}\p{M}\p{N}\s.,;:'\"?-]+").alias("_signs"),
        only(r"\P{Lu}+").alias("_capitals"), only(r"\P{Nd}+").alias("_digits"), only(r"[^\n]+").alias("_breaks"),
    )
    chars, count = F.greatest("_chars", F.lit(1)), F.greatest(F.size("words"), F.lit(1))
    return counted.select(
        *docs.columns,
        "words",
        F.sqrt(F.col("_signs") / chars).alias("signs"),
        (F.col("_capitals") / chars).alias("capitals"),
        (F.col("_digits") / chars).alias("digits"),
        (F.size(F.array_distinct("words")) / count).alias("new_words"),
        F.least(F.lit(1.0), chars / count / 20).alias("word_length"),
        F.least(F.lit(1.0), F.log1p(chars / (F.col("_breaks") + 1)) / 12).alias("line_length"),
        F.least(F.lit(1.0), F.log1p("_chars") / 16).alias("size"),
    )


def _machine() -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS),
        Normalizer(inputCol="counts", outputCol="hashed"),
        VectorAssembler(inputCols=["hashed", *STATISTICS], outputCol="features"),
        FMClassifier(factorSize=4, maxIter=40, stepSize=0.15, regParam=1e-4, initStd=0.05, seed=7),
    ])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the probability of ``labels.quality`` 1, learned from at most
    ``MAX_TRAINING_ROWS`` labelled rows outside the held-out fold.  The text is
    the only input.  Without labels of both classes every score is the same."""
    train = text_features(training_documents(docs, labels, "quality", FOLDS, HELD_OUT_FOLD))
    train = stored(train.select("label", "words", *STATISTICS), "quality-training")
    same = constant_score(train)
    if same is None:
        scored = _machine().fit(train).transform(text_features(docs.select("doc_id", "text")))
        score = vector_to_array("probability")[1]
    else:
        scored, score = docs, F.lit(same)
    result = scored.select("doc_id", held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"), score.alias("score"))
    return result.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "labels"))
