"""Text blocks that carry a license notice, by an exact set-similarity join.

A template is the set of words of a known notice.  A block of text matches when
it contains at least a given share of them.  Words are ordered by how many
documents hold them, rarest first; a matching block must then share one of the
template's first words (prefix filter), hold enough template words at all
(length filter) and have enough of them left behind the first shared one
(positional filter).  Only survivors are compared in full."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import read_text_table

MIN_CONTAINMENT = 0.8
LEAST_OVERLAP = 32
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license when their words stand side by side.
PHRASES: dict[str, str] = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Standard notices, found by their words in any order and also when edited.
NOTICES: dict[str, str] = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "apache-2-text": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
    "with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "gpl": "the GNU General Public License, version",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "Copyright all rights reserved",
}


def _template_words(text: str) -> list[str]:
    return [word for word in re.split(NOT_IN_WORDS, text.lower()) if word]


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _documents(docs: DataFrame) -> DataFrame:
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_IN_WORDS, -1)
    words = F.filter(words, lambda word: word != "")
    return docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", words.alias("words"))


def _frequency_order(documents: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` with the words of the fewest documents first."""
    held = documents.select(F.explode(F.array_intersect(_texts(vocabulary), "words")).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def license_blocks(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """One row per block of ``docs`` and matching template, and one with null
    ``label`` per block without any: ``_row`` (a number of the document row),
    ``doc_id, n_words, block, label, containment, places``.

    Blocks share at least 32 words with the next, and more for a longer template,
    so any run as long as a template lies whole in one.  ``places`` are the word positions where a phrase stands; a
    phrase without one does not match, and a place counts in one block only.
    Templates are few and short: their words are part of the query plan."""
    documents = _documents(docs)
    templates = [(label, _template_words(text), True) for label, text in phrases.items()]
    templates += [(label, _template_words(text), False) for label, text in notices.items()]
    overlap = max([LEAST_OVERLAP, *(len(words) for _, words, _ in templates)])
    step = 2 * overlap
    order = _frequency_order(documents, sorted({word for _, words, _ in templates for word in words}))
    rank = {word: position for position, word in enumerate(order)}

    index, fewest = [], len(order)
    for label, sequence, is_phrase in templates:
        words = sorted(set(sequence), key=rank.__getitem__)
        needed = max(1, -int(-min_containment * len(words) // 1))
        fewest = min(fewest, needed)
        for place, word in enumerate(words[: len(words) - needed + 1]):
            index.append(F.struct(
                F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(place).alias("place"),
                F.lit(needed).alias("needed"), _texts(words).alias("template"),
                _texts(sequence if is_phrase else []).cast("array<string>").alias("phrase"),
            ))
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
    blocks = documents.select(
        "_row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.explode(F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, step + overlap).alias("text")))).alias("block"),
    )
    blocks = blocks.withColumn("shared", F.array_intersect(_texts(order), "block.text"))
    first_words = F.slice("shared", 1, F.greatest(F.size("shared") - fewest + 1, F.lit(0)))
    seeds = blocks.select("*", F.posexplode_outer(first_words).alias("shared_place", "word"))

    common = F.array_intersect("template", "shared")
    enough = (
        (F.least(F.size("shared") - F.col("shared_place"), F.size("template") - F.col("place")) >= F.col("needed"))
        & (common[0] == F.col("word"))
        & (F.size(common) >= F.col("needed"))
    )
    text, phrase = F.col("block.text"), F.col("phrase")
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.size(text), F.lit(step)) - 1),
        lambda at: F.slice(text, at + 1, F.size(phrase)) == phrase,
    )
    matches = (
        seeds.join(F.broadcast(prefixes), "word", "left")
        .withColumn("places", F.when(enough & (F.size("phrase") > 0), F.transform(places, lambda at: at + F.col("block.start"))))
        .withColumn("matches", F.coalesce(enough & ((F.size("phrase") == 0) | (F.size("places") > 0)), F.lit(False)))
    )
    matched = lambda value: F.when(F.col("matches"), value)
    return matches.select(
        "_row", "doc_id", "n_words", F.col("block.start").alias("block"),
        matched(F.col("label")).alias("label"),
        matched(F.size(common) / F.size("template")).alias("containment"),
        matched(F.col("places")).alias("places"),
    )


def license_labels(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licenses named in every row of ``docs`` (``doc_id, text``).

    ``n_base``, ``first_word`` and ``last_word`` describe the places of phrases,
    ``base_labels`` their labels, ``labels`` those of notices too, and ``score``
    is the best containment found.  A null text is empty.  Repeated rows and
    null ids give a row each; other columns are ignored."""
    found = license_blocks(docs, phrases, notices)
    is_phrase = F.col("label").isin(list(phrases))
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return found.groupBy("_row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.size("places").cast("long")), F.lit(0)).alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(is_phrase, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
    ).drop("_row")


def run_license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return license_labels(read_text_table(spark, tables_dir, "documents"))
