"""Spelling variants against all pairs of a small dictionary, on made-up words."""

from __future__ import annotations

import random

from farelens.llm.spelling import spelling_variants, word_counts


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if _one_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 5 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def test_matches_a_comparison_of_all_pairs(spark):
    random.seed(3)
    words = {"".join(random.choices("abé", k=random.randint(6, 8))) for _ in range(400)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    # Counts far apart, so that some forms have a form of their own.
    counts = {word: 5 ** random.randint(1, 7) for word in words}
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    assert set(map(tuple, rows)) == _expected(counts)
    assert any(row.form and row.form != row.root for row in rows)


def test_counts_cover_whole_texts_and_skip_nulls(spark):
    texts = ["Straße ÉTUDES études 7signal8" * 5, None, "", "signal " * 3, "x" * 200_000]
    docs = spark.createDataFrame([(text, "extra") for text in texts], "text string, n string")
    assert {row.word: row.n for row in word_counts(docs).collect()} == {"straße": 5, "Études": 5, "études": 5, "signal": 8}


def test_very_long_words_and_an_empty_table(spark):
    rows = [("b" * 50_000, 9), ("b" * 49_999 + "c", 50), ("other", 1)]
    got = {len(r.word): (r.n_near, r.form and r.form[-1]) for r in spelling_variants(spark.createDataFrame(rows[1:], "word string, n long")).collect()}
    assert got == {50_000: (0, None), 5: (0, None)}
    near = spelling_variants(spark.createDataFrame(rows, "word string, n long")).where("form is not null").collect()
    assert [(r.form[-1], r.n_near) for r in near] == [("c", 1)]
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
