"""Insults written with signs for letters; the texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelens.llm.toxicity import AFTER, BEFORE, INSULTS, LOOSE, _by_first_letter, _disguised


def test_disguised_words_in_runs_of_signs(spark):
    texts = {"!!diot": 1, "x!!diot": 1, "x!diot": 0, "$$tup1d $cum": 2, "a clear day": 0, "!" * 50_000: 0, "!" * 50_000 + "diot": 1}
    rows = spark.createDataFrame(list(texts.items()), "text string, expected long")
    found = rows.select("expected", F.regexp_count("text", F.lit(LOOSE)).alias("n")).collect()
    assert [row.n for row in found] == [row.expected for row in found]


def test_disguises_sorted_by_first_letter_match_the_same(spark):
    alternatives = "|".join(map(_disguised, INSULTS))
    texts = ["1diot, !d.i.o.t and |iar", "l1ar $tupid s*upid", "8astard bast4rd garb@ge 9arbage", "ttrash +rash tr@sh", "a plain day"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select(*(F.regexp_extract_all("text", F.lit(f"{BEFORE}({forms}){AFTER}"), 1) for forms in (alternatives, _by_first_letter(INSULTS)))).collect()
    assert [row[0] for row in found] == [row[1] for row in found] and found[0][0]
