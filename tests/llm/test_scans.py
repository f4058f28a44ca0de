"""Secret, license, quality and toxicity operators on small rows made up for the
tests, odd ones included.  The credentials are invented."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

from farelens import workspace
from farelens.llm import decontamination, licenses, preferences, quality_model, quality_rules, secrets, toxicity

KEY = "AKIA" + "Z9" * 10
TEXTS = [
    (1, f'x password = "hunter22"; id {KEY} token: abc'),
    (2, f'x password = "hunter22"; id {KEY} token: abc'),
    (3, "Released under the MIT License. Licensed under the Apache License, Version 2.0."),
    (4, "one two three one two three\n\nsame line here\nsame line here\n # | $"),
    (5, ""),
    (6, None),
    (None, "no id"),
    (7, "word " * 3000),
    (7, "word " * 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return rows.withColumn("row", F.lit("x")).withColumn("words", F.lit(1)).withColumn("label", F.lit(None).cast("string"))


def test_secret_report(docs):
    rows = {row.doc_id: row for row in secrets.secret_report(docs).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 1, 0)
    assert rows[1].spans == rows[2].spans == "assign:2:22,access:28:52"
    assert rows[5].spans == rows[6].spans == ""
    assert secrets.secret_report(docs).count() == len(TEXTS)
    assert secrets.secret_report(docs.limit(0)).count() == 0


def test_long_password_in_a_url():
    # A made-up user name and token.
    url = "https://" + "user" * 40 + ":" + "t0ken" * 300 + "@"
    rule = next(rule for rule in secrets.RULES if rule.kind == "url_password")
    assert rule.spans(f"see {url}host") == [(4, 4 + len(url))]


def test_ledger_scans_only_unseen_pairs(spark):
    versions = lambda *texts: spark.createDataFrame([(t,) for t in texts], "text string").withColumn("blob", F.unhex(F.sha2("text", 256)))
    folders = [workspace.new_folder(spark, "ledger") for _ in range(4)]
    rules = secrets.BASE_RULES
    secrets.update_ledger(versions("a", KEY), None, folders[0], rules)
    secrets.update_ledger(versions("a", KEY, "new"), folders[0], folders[1], rules)
    assert spark.read.parquet(folders[1]).count() == len(rules)
    changed = (secrets.Rule("assign", "a"), *rules[1:])
    secrets.update_ledger(versions("a", KEY), folders[0], folders[2], changed)
    assert spark.read.parquet(folders[2]).select("rule").distinct().count() == 1
    assert spark.read.parquet(folders[2]).count() == 2


def test_license_labels(docs):
    rows = {row.doc_id: row for row in licenses.license_labels(docs).collect()}
    assert (rows[3].base_labels, rows[3].n_base, rows[3].first_word, rows[3].last_word) == ("apache-2,mit", 2, 1, 8)
    assert (rows[5].n_words, rows[5].first_word, rows[5].labels, rows[5].score) == (0, None, "", 0.0)
    assert rows[7].n_words == 3000
    assert licenses.license_labels(docs).count() == len(TEXTS)
    assert licenses.license_labels(docs.limit(0)).count() == 0


def test_long_license_notice(spark):
    """A notice of 200 different words, at a place that is no block's start."""
    notice = " ".join(f"term{place}" for place in range(200))
    docs = spark.createDataFrame([(1, "other " * 350 + notice)], "doc_id long, text string")
    assert licenses.license_labels(docs, notices={"long": notice}).first().score == 1.0


def test_license_phrases_across_blocks(spark):
    places = [0, 61, 63, 64, 95, 200]
    words = ["filler"] * 300
    for place in places:
        words[place : place + 3] = ["cc", "by", "nc"]
    words[63:66], places = ["cc", "by", "nc"], [0, 63, 95, 200]
    row = licenses.license_labels(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert (row.n_base, row.first_word, row.last_word) == (len(places), 0, 200)


def test_quality_counts_match_plain_python(docs):
    for row in quality_rules.quality_verdicts(docs).collect():
        text = next(text for doc_id, text in TEXTS if doc_id == row.doc_id) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed and not row.kept
    assert quality_rules.keep_good_documents(docs.limit(0)).columns == docs.columns


def test_votes_find_the_unreliable_rule():
    """Rules that agree outweigh one that votes by chance."""
    count = len(quality_rules.RULES)
    good, bad = "1" * count, "0" * count
    model = quality_rules.VoteModel({good: 400, "0" + good[1:]: 400, bad: 100, "1" + bad[1:]: 100})
    assert model.posterior("0" + good[1:]) > 0.9 > 0.1 > model.posterior("1" + bad[1:])


@pytest.mark.parametrize("scores", [quality_model.quality_scores, toxicity.toxicity_scores])
def test_scores_without_labels(spark, docs, scores):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = scores(docs, labels).collect()
    assert len(rows) == len(TEXTS) and {row.score for row in rows} == {0.5}


def test_toxicity_on_held_out_rows(spark):
    """The texts and their labels are made up for the test."""
    insult = lambda i: ("you are an idiot", "what a stupid moron you are", "pathetic loser")[i % 3]
    texts = [(i, f"some plain words number {i} " * 3 + (insult(i) if i % 3 == 0 or i % 7 == 0 else "fine"),) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (~F.col("text").endswith("fine")).cast("int").alias("toxic"))
    rows = toxicity.toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert rows and all(row.predicted == row.toxic for row in rows)


def test_benchmark_passages(spark):
    """An exact copy, an edited copy and an unrelated text."""
    item = "the quick brown fox jumps over the lazy dog near a quiet river bank at dawn"
    edited = item.replace("lazy", "sleepy").replace("quiet", "calm")
    rows = [(1, "before " + item + " after"), (2, edited), (3, "the dog is lazy and the river is quiet"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, "too short"), (None, None)], "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1].score == 1.0 and found[1].last_word == 16
    assert found[2].score == pytest.approx((16 - 2 - 2 * 0.5) / 16)
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_edited_benchmark_copy_in_many_documents(spark):
    """Every fourth word is changed, so most word triples of the item are gone."""
    item = [f"word{place}" for place in range(32)]
    edited = " ".join("changed" if place % 4 == 3 else word for place, word in enumerate(item))
    docs = spark.createDataFrame([(number, edited) for number in range(12)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {row.doc_id for row in found} == set(range(12))


def test_preference_rows(spark):
    """The conversations are made up for the test."""
    turns = [
        (1, "chosen", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"),
        (1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", "bad"),
        (2, "chosen", 0, None, None), (2, "rejected", 0, None, None),
    ]
    frame = spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")
    rows = {row.pair_id: row for row in preferences.preference_rows(frame).collect()}
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n"
    start, end = rows[1].chosen_spans[0]
    assert rows[1].chosen[start:end] == "good<|end|>\n" and rows[1].rejected.endswith("bad<|end|>\n")
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("<|user|>\n<|end|>\n", "", "")
    assert preferences.preference_rows(frame.limit(0)).count() == 0
