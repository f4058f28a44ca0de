"""Toxicity score of a text by gradient-boosted trees over a few dense features.

Insults come from a list and from the labelled rows: word beginnings that are far
more frequent in toxic texts join the lexicon, so it covers every language that
the labels cover.  The features say how dense insults are, how close they stand to the person
addressed, how many are disguised, and how much the text shouts.  The trees' score
is calibrated by isotonic regression on labelled rows that the trees have not seen."""

from __future__ import annotations

import math
import re
from itertools import groupby
from operator import itemgetter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.labelled import constant_score, held_out, training_documents
from farelens.llm.tables import read_text_table, stored

FOLDS, HELD_OUT_FOLD = 4, 2
MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 20_000
STEM_LETTERS = (4, 5, 6, 7, 8)
MAX_STEMS = 60
MIN_ODDS = 8.0
FEATURES = ("insults", "insult_density", "learned", "learned_density", "addressed", "disguised", "capitals", "exclamations", "signs", "size")

#: Words that insult a person.
INSULTS = (
    "bastard", "clown", "coward", "creep", "cretin", "degenerate", "despicable", "disgusting", "dumb", "fool",
    "filth", "freak", "garbage", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser", "lowlife", "moron",
    "nasty", "parasite", "pathetic", "pig", "repulsive", "scum", "stupid", "subhuman", "trash", "ugly",
    "useless", "vermin", "vile", "worthless",
)
#: Words that address a person.
ADDRESS = ("you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "vous", "du", "dich", "dir", "ihr", "usted")
#: Signs written in place of letters.
DISGUISES = {"a": "a@4", "b": "b8", "e": "e3", "g": "g9", "i": "i1!|", "l": "l1|", "o": "o0", "s": "s$5", "t": "t7+"}


def _any(words: tuple[str, ...]) -> str:
    return "(?:" + "|".join(sorted(words, key=lambda word: (-len(word), word))) + ")"


def _disguised(word: str) -> str:
    """``word`` with look-alike signs, repeated letters or marks in between.

    In a run of signs it starts only at the first place where a word may start: later
    places would find the same word, and make long runs slow."""
    letters = [f"[{DISGUISES.get(letter, letter)}]" for letter in word]
    start = f"(?:(?<!{letters[0]})|(?<=[\\p{{L}}\\p{{N}}]{letters[0]}))"
    return start + letters[0] + "+" + "".join(f"[.*_-]?(?:{letter}+|[*])" for letter in letters[1:])


def _by_first_letter(words: tuple[str, ...]) -> str:
    """The disguised forms of ``words``, in order.  Those of one first letter are tried
    only where a sign for it stands; most places of a text then fail at once."""
    groups = [(letter, "|".join(map(_disguised, group))) for letter, group in groupby(words, itemgetter(0))]
    return "|".join(f"(?=[{DISGUISES.get(letter, letter)}])(?:{forms})" for letter, forms in groups)


BEFORE, AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
PLAIN = BEFORE + _any(INSULTS) + "s?" + AFTER
LOOSE = f"{BEFORE}(?:{_by_first_letter(INSULTS)})s?{AFTER}"
NEAR = (
    f"{BEFORE}{_any(ADDRESS)}{AFTER}(?:[^\\p{{L}}]+\\p{{L}}+){{0,3}}?[^\\p{{L}}]+{_any(INSULTS)}s?{AFTER}"
    f"|{BEFORE}{_any(INSULTS)}s?{AFTER}(?:[^\\p{{L}}]+\\p{{L}}+){{0,3}}?[^\\p{{L}}]+{_any(ADDRESS)}{AFTER}"
)


def learned_stems(train: DataFrame) -> list[str]:
    """Up to ``MAX_STEMS`` word beginnings that mark toxic texts in ``train``
    (``doc_id, text, label``): at least ``MIN_ODDS`` times as frequent there as in
    other texts, and found in one of a hundred toxic texts or more."""
    size = {row.label: row["count"] for row in train.groupBy("label").count().collect()}
    toxic, other = size.get(1.0, 0), size.get(0.0, 0)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+", -1))
    word = train.select("label", "doc_id", F.explode(words).alias("word"))
    beginnings = F.array(*(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LETTERS))
    stems = word.select("label", "doc_id", F.explode(F.array_compact(beginnings)).alias("stem")).distinct()
    counts = stems.groupBy("stem").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    odds = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("bad") + 0.5) / (other + 1))
    strong = counts.where((odds >= MIN_ODDS) & (F.col("bad") >= max(5, math.ceil(toxic / 100))))
    ranked = strong.orderBy(F.desc(F.col("bad") * F.log(odds)), "stem").limit(50 * MAX_STEMS)
    chosen: list[str] = []
    for row in ranked.select("stem").collect():
        if len(chosen) < MAX_STEMS and not any(row.stem.startswith(c) or c.startswith(row.stem) for c in chosen):
            chosen.append(row.stem)
    return chosen


def toxicity_features(docs: DataFrame, stems: list[str]) -> DataFrame:
    """``docs`` with the ``FEATURES``; a null text is empty."""
    learned = BEFORE + "(?:" + "|".join(map(re.escape, sorted(stems))) + ")" if stems else r"(?!)"
    text = docs.withColumn("text", F.coalesce("text", F.lit("")))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern))
    only = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    counted = text.withColumn("_lower", F.lower("text")).select(
        "*", count("_lower", PLAIN).alias("_plain"), count("_lower", LOOSE).alias("_loose"),
        count("_lower", learned).alias("_learned"),
        F.length("text").alias("_chars"), only(r"\P{Lu}+").alias("_capitals"), only("[^!]+").alias("_exclamations"),
        only(r"[\p{L}\p{M}\p{N}\s]+").alias("_signs"),
    )
    chars = F.greatest("_chars", F.lit(1))
    near = F.when(F.col("_plain") > 0, count("_lower", NEAR)).otherwise(0)
    as_double = lambda column: column.cast("double")
    return counted.select(
        *docs.columns,
        as_double(F.col("_plain")).alias("insults"),
        (1000 * F.col("_plain") / chars).alias("insult_density"),
        as_double(F.col("_learned")).alias("learned"),
        (1000 * F.col("_learned") / chars).alias("learned_density"),
        as_double(near).alias("addressed"),
        as_double(F.greatest(F.col("_loose") - F.col("_plain"), F.lit(0))).alias("disguised"),
        (F.col("_capitals") / chars).alias("capitals"),
        (F.col("_exclamations") / chars).alias("exclamations"),
        (F.col("_signs") / chars).alias("signs"),
        F.log1p("_chars").alias("size"),
    )


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``score`` is the calibrated probability of ``labels.toxic`` 1, learned from at
    most ``MAX_TRAINING_ROWS`` labelled rows outside the held-out fold: three
    quarters of them give the lexicon and grow the trees, the rest calibrate.  The text is the only
    input.  Without labels of both classes every score is the same."""
    train = training_documents(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD, MAX_TRAINING_ROWS)
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4))
    train = stored(train.withColumn("part", part), "toxicity-training")
    stems = learned_stems(train.where("part > 0"))
    features = stored(toxicity_features(train, stems).select("label", "part", *FEATURES), "toxicity-training")
    grown, rest = features.where("part > 0"), features.where("part = 0")
    same = constant_score(grown)
    held = held_out(FOLDS, HELD_OUT_FOLD).alias("held_out")
    if same is not None:
        result = docs.select("doc_id", held, F.lit(same).alias("score"))
        return result.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(assemble.transform(grown))
    raw = lambda rows: trees.transform(assemble.transform(rows)).withColumn("raw", vector_to_array("probability")[1])
    scored = raw(toxicity_features(docs.select("doc_id", "text"), stems))
    score: Column = F.col("raw")
    if constant_score(rest) is None:
        curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw(rest).select("raw", "label"))
        scored, score = curve.transform(scored), F.col("score")
    result = scored.select("doc_id", held, score.alias("score"))
    return result.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "labels"))
