"""Line and document de-duplication and packing, against brute force."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelens.llm import hashing, linking, packing, weighted_minhash
from farelens.llm.linking import connected_groups


def _prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    left = rng.integers(0, 12, 300)
    right = np.where(rng.random(300) < 0.6, left, rng.integers(0, 12, 300))
    items = hashing.mix(np.arange(1, 301, dtype=np.uint64))
    owner = np.repeat([0, 1], [(left > 0).sum(), (right > 0).sum()])
    signature = weighted_minhash.signatures(
        owner, np.concatenate((items[left > 0], items[right > 0])), np.concatenate((left[left > 0], right[right > 0])), 2, 4000
    )
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signature[0] == signature[1]).mean() == pytest.approx(true, abs=0.04)


def test_near_duplicate_classes(spark):
    """Exact and near copies, a related but different text, and odd rows."""
    base, other = _prose(1, 200), _prose(2, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base)), (4, " ".join(base[:100] + other[:100])),
            (7, ""), (8, None), (None, " ".join(base)), (10, "one two"), (11, "One, two!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {row.doc_id: row.class_id for row in weighted_minhash.near_duplicate_classes(docs).collect()}
    assert classes == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 7, None: None, 10: 10, 11: 10}
    assert weighted_minhash.near_duplicate_classes(docs.limit(0)).count() == 0


def test_connected_groups(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 102), (101, 102), (102, 100)]
    groups = {row.id: row.group_id for row in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert groups == {i: 0 for i in range(21)} | {i: 100 for i in (100, 101, 102)}


def test_short_lines_are_removed_when_equal(spark):
    """A document of repeated short lines is dropped; other numbers are no copy."""
    rows = [(1, "Page 1\n---\nThe end", "en", "web", 18), (2, "The end\n---\n Page 1", "en", "web", 19), (3, "Page 2\n---\nThe end", "en", "web", 18)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {row.doc_id: row.text for row in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert kept == {1: rows[0][1], 3: "Page 2\n---"}


def test_keys_are_shuffled_once(spark):
    members = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 5), (3, 7), (1, 6)], "bucket long, id long")
    assert {tuple(row) for row in linking.shared_buckets(members).collect()} == {(1, 5, 3), (1, 6, 3)}


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    rows = [(1, "A short text, isn't it?"), (2, None), (3, ""), (4, "émigré İstanbul a1b2 日本 <|endoftext|>\t ok " * 40), (4, "again"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = packing.pack_documents(docs, path, 64).collect()
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), 64):
            expected[doc_id, start, zlib.crc32(np.array(ids[start : start + 64], "<u4").tobytes())] += 1
    assert Counter((row.doc_id, row.start, row.ids_crc32) for row in placed) == expected
    ends = Counter()
    for row in sorted(placed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_local_search_empties_a_bin():
    """No more bins than the total length needs."""
    lengths = np.random.default_rng(5).integers(1, 60, 200)
    bins = packing.pack(lengths, 100)
    assert np.bincount(bins, weights=lengths).max() <= 100
    assert len(set(bins.tolist())) == -(-int(lengths.sum()) // 100)


def test_profiles_keep_every_similar_pair(spark):
    # Word sequences made up for the test: copies of one text with more and more words replaced.
    words = [f"w{place}" for place in range(120)]
    texts = [" ".join(f"x{copy}" if copy and place % 60 < copy // 2 else word for place, word in enumerate(words)) for copy in range(16)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = weighted_minhash._shared_mass(docs)
    possible = known.alias("x").join(known.alias("y"), F.expr("x.id < y.id") & weighted_minhash._may_overlap("x", "y", 0.8))
    found = {tuple(row) for row in possible.select("x.id", "y.id").collect()}

    def shingles(text):
        parts = text.split()
        return {tuple(parts[start : start + 5]) for start in range(len(parts) - 4)}

    sets = [shingles(text) for text in texts]
    pairs = [(a, b) for a in range(16) for b in range(a + 1, 16)]
    similar = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert similar and similar <= found and len(found) < len(pairs)
