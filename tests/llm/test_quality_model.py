"""The factorisation machine: its pair sum against a double loop, and held-out texts."""

from __future__ import annotations

import math
import random

from farelens.llm import quality_model


def _table(spark):
    """Made-up texts: plain sentences are good, shouted fragments with signs are bad."""
    random.seed(6)
    words = "river stone market garden winter letter silver morning paper window".split()
    rows = []
    for doc_id in range(200):
        picked = random.choices(words, k=25)
        good = doc_id % 2
        text = " ".join(picked) + "." if good else " ".join(f"{word.upper()}!!$" for word in picked[:12])
        rows.append((doc_id, text, good))
    docs = spark.createDataFrame([(doc_id, text) for doc_id, text, _ in rows] + [(None, None), (5000, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(doc_id, good) for doc_id, _, good in rows], "doc_id long, quality int")


def test_held_out_texts(spark):
    docs, labels = _table(spark)
    rows = quality_model.quality_scores(docs, labels).collect()
    assert len(rows) == 202 and all(0 <= row.score <= 1 for row in rows)
    held = [row for row in rows if row.held_out and row.doc_id < 200]
    assert len(held) > 20 and sum(row.predicted == row.doc_id % 2 for row in held) >= 0.95 * len(held)


def test_pair_sum_matches_a_double_loop(spark):
    docs, labels = _table(spark)
    train = quality_model.text_features(docs.join(labels, "doc_id")).withColumn("label", labels.quality.cast("double"))
    fitted = quality_model._machine().fit(train)
    machine, factors = fitted.stages[-1], fitted.stages[-1].factors.toArray()
    for row in fitted.transform(train.limit(5)).collect():
        values = {int(place): row.features[int(place)] for place in row.features.toArray().nonzero()[0]}
        total = machine.intercept + sum(machine.linear[i] * x for i, x in values.items())
        total += sum(float(factors[i] @ factors[j]) * x * y for i, x in values.items() for j, y in values.items() if i < j)
        assert math.isclose(row.probability[1], 1 / (1 + math.exp(-total)), abs_tol=1e-6)
