"""Spelling variants: words that differ by one letter from a much more common one.

The dictionary is kept as a trie of its words and a trie of the reversed words.
Leaving out one letter of a word gives a pair of trie nodes, that of the letters
before and that of the letters after; so does a place between two letters.  Words
that differ by one letter meet in such a pair: with a letter left out on both sides
if one letter is another, on one side if a letter is missing.  Nodes are numbered by
a 64-bit hash of their path, which needs no shared counter; two numbers would have to
collide at once to join unlike words.

At most one word per letter meets in a pair, so no pair is ever large, however many
words the dictionary holds."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.hashing import mix, powers
from farelens.llm.tables import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_OCCURRENCES = 5
MIN_RATIO = 5

# How a word stands in a pair of nodes.  Leaving out any letter of a run of equal
# letters gives the same word; only the first of the run counts as a missing letter.
BETWEEN, REPEATED, LEFT_OUT = 0, 1, 2


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """``word, n`` of all words of at least ``min_letters`` letters that stand at
    least ``min_occurrences`` times in ``docs``.

    A word is a longest run of Latin letters; only A-Z are put in lower case.  Null
    texts have no words, repeated rows count each time, other columns are ignored."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                if text:
                    # On bytes, lower() knows the letters A-Z only.
                    counts.update(LETTERS.findall(text.encode().lower().decode()))
            kept = {word: n for word, n in counts.items() if len(word) >= min_letters}
            if kept:
                yield pd.DataFrame({"word": list(kept), "n": np.fromiter(kept.values(), np.int64, len(kept))})

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences)


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(word index, prefix node, suffix node, standing)`` of every letter left out
    and every place between letters, in time proportional to the letters."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    power, inverse = powers(max(10, int(codes.size).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64)) * power[: codes.size])))

    def node(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    letter = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(codes.size)
    first, last = (ends - lengths)[letter], ends[letter]
    repeated = (place > first) & (codes == np.roll(codes, 1))
    gap = np.repeat(np.arange(len(words)), lengths + 1)
    between = np.arange(gap.size) - gap
    return (
        np.concatenate((letter, gap)),
        np.concatenate((node(first, place), node((ends - lengths)[gap], between))),
        np.concatenate((node(place + 1, last), node(between, ends[gap]))),
        np.concatenate((np.where(repeated, REPEATED, LEFT_OUT), np.full(gap.size, BETWEEN))),
    )


def _dictionary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        word, prefix, suffix, standing = node_pairs(batch["word"].tolist())
        yield pd.DataFrame({
            "prefix": prefix.view(np.int64), "suffix": suffix.view(np.int64), "id": batch["id"].to_numpy()[word],
            "n": batch["n"].to_numpy()[word], "standing": standing.astype(np.int32),
        })


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, near_n, near_id`` of every word of ``words`` (``id, word, n``)
    that has a near word: how many, and the most common one, of equal ones that with
    the smallest id."""
    pairs = words.mapInPandas(_dictionary, "prefix long, suffix long, id long, n long, standing int")
    met = pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("id", "n", "standing")).alias("met")).where(F.size("met") > 1)

    def near(word):
        others = F.filter("met", lambda other: (other["id"] != word["id"]) & (other["standing"] + word["standing"] != BETWEEN + REPEATED))
        order = F.transform(others, lambda other: F.struct((-other["n"]).alias("less"), other["id"].alias("id")))
        return F.struct(word["id"].alias("id"), F.size(others).alias("n_near"), F.array_min(order).alias("best"))

    each = met.select(F.inline(F.transform("met", near)))
    best = each.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).where("n_near > 0")
    return best.select("id", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.id").alias("near_id"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``id, root_id``: where each word's chain of forms (``id, form_id``) ends.

    Every step doubles the length followed.  A form is ``MIN_RATIO`` times as common
    as its word, which bounds the chain by the logarithm of the highest count."""
    roots = forms.select("id", F.col("form_id").alias("root_id"))
    followed = 1
    while followed < math.log(max(most, 1), MIN_RATIO):
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        roots = stored(roots.join(further, "root_id", "left").select("id", F.coalesce("further", "root_id").alias("root_id")), "roots")
        followed *= 2
    return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``counts`` (``word, n``,
    each word once).

    Two words are near if one letter inserted, deleted or replaced makes them equal.
    A word's ``form`` is its most common near word, of equally common ones the first
    in code point order, if that is at least ``MIN_RATIO`` times as common; else null.
    ``root`` follows the forms to the last.  An empty table gives an empty result."""
    # Sorted by range, so the ids follow the order of the words.
    numbered = stored(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = stored(near_words(numbered), "near-words")
    known = numbered.join(near, "id", "left")
    forms = stored(known.where(F.col("near_n") >= MIN_RATIO * F.col("n")).select("id", F.col("near_id").alias("form_id"), "near_n"), "forms")
    roots = _roots(forms, numbered.agg(F.max("n")).first()[0] or 1)
    spelled = numbered.select("id", "word")
    named = forms.join(roots, "id").join(spelled.toDF("form_id", "form"), "form_id").join(spelled.toDF("root_id", "root"), "root_id")
    result = known.select("id", "word", "n", "n_near").join(named.select("id", "form", "root", F.col("near_n").alias("form_n")), "id", "left")
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
