"""Training passages copied from a benchmark, also when edited.

The word triples of the benchmark items are the seeds.  A place in a document
that holds a seed is aligned with the seed's item by the Smith-Waterman method
on words, and its score says how much of the item the passage repeats.  Common
triples are seeds too: an edited copy that stands in many documents may have
kept no others."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.hashing import ngrams, text_chunks, words
from farelens.llm.tables import read_text_table

SEED_WORDS = 3
MIN_SCORE = 0.4
ITEMS_PER_BLOCK = 20_000
GAP = MISMATCH = 0.5
_ALIGNED_CELLS = 4_000_000


@dataclass
class Seeds:
    """Item words, and for every seed its hash, item and place in the item.
    Seeds are sorted by hash."""

    item_words: list[np.ndarray]
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Seeds":
        owner, hashes, _ = words(texts)
        starts = np.searchsorted(owner, np.arange(len(texts) + 1))
        items, seeds, first = ngrams(owner, hashes, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        item_words = [hashes[a:b] for a, b in zip(starts[:-1], starts[1:])]
        return cls(item_words, seeds[order], items[order], (first - starts[items])[order])

    def hits(self, owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(text, word index, item, place in item)`` of all seeds in texts."""
        texts, grams, first = ngrams(owner, hashes, SEED_WORDS)
        left = np.searchsorted(self.hashes, grams, side="left")
        found = np.flatnonzero(self.hashes[np.minimum(left, self.hashes.size - 1)] == grams) if self.hashes.size else left[:0]
        count = np.searchsorted(self.hashes, grams[found], side="right") - left[found]
        hit = np.repeat(found, count)
        seed = np.repeat(left[found], count) + np.arange(hit.size) - np.repeat(np.cumsum(count) - count, count)
        return texts[hit], first[hit], self.items[seed], self.places[seed]


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of every item against its passage, over the item's
    length (1: the whole item, word for word), and where the alignment ends."""
    rows, columns = max(map(len, items)), max(map(len, passages))
    item = np.zeros((len(items), rows), np.uint64)
    passage = np.ones((len(items), columns), np.uint64)
    for index, (left, right) in enumerate(zip(items, passages)):
        item[index, : len(left)] = left
        passage[index, : len(right)] = right
    slope = GAP * np.arange(1, columns + 1)
    before = np.zeros((len(items), columns + 1))
    best, end = np.zeros(len(items)), np.zeros(len(items), np.int64)
    for row in range(rows):
        step = np.where(passage == item[:, row, None], 1.0, -MISMATCH)
        here = np.maximum(np.maximum(before[:, :-1] + step, before[:, 1:] - GAP), 0.0)
        here = np.maximum.accumulate(here + slope, axis=1) - slope
        at = here.argmax(axis=1)
        top = here[np.arange(len(items)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
        before[:, 1:] = here
    return best / np.array([len(left) for left in items]), end


def _passages(texts: list[str], seeds: Seeds) -> Iterator[tuple[int, int, float, int]]:
    """``(text, item, score, last word)`` of every place around a seed."""
    owner, hashes, _ = words(texts)
    text, word, item, place = seeds.hits(owner, hashes)
    if not text.size:
        return
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    size = np.array([len(w) for w in seeds.item_words])[item]
    slack = size // 4 + 2
    start = word - place
    order = np.lexsort((start, item, text))
    text, item, start, size, slack = (values[order] for values in (text, item, start, size, slack))
    new = np.ones(text.size, bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > slack[1:])
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [text.size])) - 1
    low = np.maximum(start[first] - slack[first], bounds[text[first]])
    high = np.minimum(start[last] + size[last] + slack[last], bounds[text[first] + 1])
    cells = np.cumsum((high - low) * size[first])
    for block in np.split(np.arange(first.size), np.searchsorted(cells, np.arange(_ALIGNED_CELLS, cells[-1], _ALIGNED_CELLS))):
        if block.size:
            chosen = first[block]
            score, end = align(
                [seeds.item_words[i] for i in item[chosen]], [hashes[a:b] for a, b in zip(low[block], high[block])]
            )
            yield from zip(text[chosen], item[chosen], score, low[block] + end - bounds[text[chosen]])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, last_word``: documents that repeat at least the
    share ``min_score`` of a benchmark item, with the best place of each pair.

    An exact copy scores 1.  A changed word costs 1.5 words of the item, an added
    or left-out one 0.5 more than itself.  Null texts are empty.  Items under
    three words cannot prove a leak and match nothing; equal rows of the
    benchmark count once.  Every document row is judged by itself, so repeated
    rows give repeated results.  The benchmark is read in blocks of
    ``ITEMS_PER_BLOCK`` items, one search of the documents each."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    count = items.count()
    blocks = max(1, -(-count // ITEMS_PER_BLOCK))
    docs = docs.select("doc_id", "text")
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = _search(docs, [row.item_id for row in rows], Seeds.of([row.text for row in rows]), min_score)
        found = part if found is None else found.union(part)
    return found


def _search(docs: DataFrame, item_ids: list[int | None], seeds: Seeds, min_score: float) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for start, texts in text_chunks(batch["text"].tolist()):
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for text, item, score, end in _passages(texts, seeds):
                    if score >= min_score and score > best.get((text, item), (0.0, 0))[0]:
                        best[text, item] = (score, end)
                yield pd.DataFrame({
                    "doc_id": ids.iloc[[start + text for text, _ in best]].to_numpy(),
                    "item_id": pd.array([item_ids[item] for _, item in best], "Int64"),
                    "score": [score for score, _ in best.values()],
                    "last_word": [end for _, end in best.values()],
                })

    return docs.mapInPandas(search, "doc_id long, item_id long, score double, last_word long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a benchmark item.  Rows without a
    ``doc_id`` cannot be named by the search and stay."""
    leaking = benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti")


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with their alignment scores."""
    return benchmark_passages(
        read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "benchmark")
    )
