"""Token alignment against a comparison of all token pairs by their byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from farelens.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, aligned_documents, token_alignment

TEXTS = [
    "The cat sat.", "  two  spaces\n\nand lines ", "Ünïcödé naïve 日本語 🙂🙂", "a<|endoftext|>b <s> </s> <0x41>", "", None, "x", "a▁b",
    "word " * 3000, "\t" * 9000 + "x", "abcdefgh" * 4000, "The cat sat.", "\x00\x01", "ﬁ ligature", " nbsp",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _ranges(spelled, ids):
    end, ranges = 0, []
    for number in ids:
        ranges.append((end, end + len(spelled[number]), number))
        end = ranges[-1][1]
    return ranges


def _expected(text, left, right):
    a, b = left.slow.encode(" " + (text or ""), add_special_tokens=False).ids, right.encode(text or "")
    joined = [b"".join(side.spelled[number] for number in ids) for side, ids in ((left, a), (right, b))]
    if not text or joined != [(" " + text).encode()] * 2:
        return 0, 0, 0, "", []
    a, b = _ranges(left.spelled, a), _ranges(right.spelled, b)
    cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
    groups, links = [], []
    for start, end in zip([0, *cuts], cuts):
        in_a, in_b = ([item for item in ranges if start <= item[0] and item[1] <= end] for ranges in (a, b))
        groups.append("|".join(",".join(str(number) for *_, number in side) for side in (in_a, in_b)))
        links += [(x, y) for s, e, x in in_a for t, f, y in in_b if s < f and t < e]
    return len(a), len(b), len(groups), ";".join(groups), links


def test_matches_a_comparison_of_all_tokens(spark, paths):
    left, right = ByteLevelTokenizer(paths[0]), PieceTokenizer(paths[1])
    random.seed(4)
    alphabet = "ab éß日 .,1\n'"
    texts = [text for text in TEXTS if len(text or "") < 1000] + ["".join(random.choices(alphabet, k=60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = [_expected(text, left, right) for text in texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {row.doc_id: tuple(row)[1:] for row in token_alignment(docs, *paths).collect()}
    for doc_id, (n_a, n_b, n_groups, groups, links) in enumerate(expected):
        best, total = sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links)
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        assert got[doc_id] == (n_a, n_b, n_groups, len(links), best, total, digest), texts[doc_id]
    assert sum(1 for *_, groups, _ in expected if groups) > 100


def test_both_ways_to_encode_give_the_same_ids(paths):
    tokenizer = ByteLevelTokenizer(paths[0])
    for text in TEXTS:
        if text:
            assert tokenizer.encode(" " + text) == tokenizer.slow.encode(" " + text, add_special_tokens=False).ids


def test_long_texts_repeats_and_missing_ids(spark, paths):
    rows = [(1, "x", text) for text in TEXTS] + [(None, "x", "word word")]
    docs = spark.createDataFrame(rows, "doc_id long, links string, text string")
    found = aligned_documents(docs, *paths).collect()
    assert len(found) == len(rows)
    long = next(row for row in found if row.n_groups >= 3000)
    assert sum(long.counts) == long.n_links and long.groups.count("|") == long.n_groups
    assert token_alignment(docs, *paths).where("doc_id is null").first().n_a == 2
    assert token_alignment(docs.limit(0), *paths).count() == 0
