"""Near-duplicate documents by weighted Jaccard similarity (BagMinHash).

A document is the multiset of its five-word shingles.  Every shingle owns
Poisson processes on a hierarchy of weight intervals (0,1], (1,2], (2,4],
(4,8], ...; a point of a process carries a time, a signature register and a
weight level, all derived from the shingle's hash.  A document sees the points
whose level its shingle count reaches, and each register keeps the earliest
point seen.  Two documents then agree in a register with exactly the
probability of their weighted Jaccard similarity (Ertl, "BagMinHash", 2018).

Signatures are cut into bands; documents that share a band become candidates
and are verified on their real multisets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.hashing import mix, shingle_counts, text_chunks
from farelens.llm.linking import linked_groups, shared_buckets
from farelens.llm.tables import read_text_table, stored
from farelens.operators.lookups import bounded_broadcast

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 20
ROWS_PER_BAND = 5
PROFILE_PARTS = 32
BROADCAST_IDS = 1_000_000


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, size: int, registers: int) -> np.ndarray:
    """``size`` x ``registers`` signatures of the multisets given as parallel
    arrays (set index, item hash, count).  Rows of empty sets are zero."""
    result = np.zeros((size, registers), np.uint64)
    total = np.bincount(owner, weights=counts, minlength=size)
    horizon = np.divide(registers * (np.log(registers) + 3.0), total, out=np.zeros(size), where=total > 0)

    depth = np.ceil(np.log2(counts)).astype(np.int64) + 1
    entry = np.repeat(np.arange(owner.size), depth)
    level = np.arange(entry.size) - np.repeat(np.cumsum(depth) - depth, depth)
    lower = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(lower, 1)
    seed = mix(items[entry] + mix(level.astype(np.uint64)))
    weight, of_set = counts[entry], owner[entry]

    pending = total > 0
    while pending.any():
        live = np.flatnonzero(pending[of_set])
        time, point = np.zeros(live.size), seed[live]
        slots, times, names = [], [], []
        while live.size:
            point = mix(point + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_uniform(point)) / width[live]
            near = time <= horizon[of_set[live]]
            live, time, point = live[near], time[near], point[near]
            mark = mix(point ^ np.uint64(0x5851F42D4C957F2D))
            reached = lower[live] + ((mark >> np.uint64(32)) % width[live].astype(np.uint64)).astype(np.int64) < weight[live]
            register = (mark & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            slots.append((of_set[live] * registers + register.astype(np.int64))[reached])
            times.append(time[reached])
            names.append(point[reached])
        slot, when, name = np.concatenate(slots), np.concatenate(times), np.concatenate(names)
        earliest = np.full(size * registers, np.inf)
        np.minimum.at(earliest, slot, when)
        won = when == earliest[slot]
        result.reshape(-1)[slot[won]] = name[won]
        # A register without any point needs a longer look at its set.
        pending &= np.isinf(earliest.reshape(size, registers)).any(axis=1)
        horizon[pending] *= 2.0
    return result


def _band_keys(batches: Iterator[pd.DataFrame], bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, texts in text_chunks(batch["text"].tolist()):
            owner, items, counts = shingle_counts(texts, SHINGLE_WORDS)
            signature = signatures(owner, items, counts, len(texts), bands * rows).reshape(len(texts), bands, rows)
            keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), (len(texts), bands))
            for row in range(rows):
                keys = mix(keys + signature[:, :, row])
            filled = np.bincount(owner, minlength=len(texts)) > 0
            part = batch.iloc[start : start + len(texts)]
            yield pd.DataFrame({
                "doc_id": part["doc_id"],
                "content": part["content"],
                "bands": [row if full else row[:0] for row, full in zip(keys.view(np.int64), filled)],
            })


def _overlaps(batches: Iterator[pd.DataFrame], min_similarity: float) -> Iterator[pd.DataFrame]:
    """Pairs whose multisets overlap enough: sum of minima over sum of maxima."""
    for batch in batches:
        left, right = batch["text_a"].tolist(), batch["text_b"].tolist()
        both = [text or "" for pair in zip(left, right) for text in pair]
        similar = np.zeros(len(batch), bool)
        for start, texts in _pair_chunks(both):
            owner, items, counts = shingle_counts(texts, SHINGLE_WORDS)
            pair = owner // 2
            key = mix(items ^ mix(pair.astype(np.uint64) + np.uint64(1)))
            order = np.argsort(key)
            key, sorted_counts, sorted_pair = key[order], counts[order], pair[order]
            shared = np.flatnonzero(key[1:] == key[:-1])
            minima = np.minimum(sorted_counts[shared], sorted_counts[shared + 1])
            pairs = len(texts) // 2
            common = np.bincount(sorted_pair[shared], weights=minima, minlength=pairs)
            total = np.bincount(pair, weights=counts, minlength=pairs) - common
            similar[start // 2 : start // 2 + pairs] = (total > 0) & (common >= min_similarity * total - 1e-9)
        yield batch.loc[similar, ["a", "b"]]


def _pair_chunks(both: list[str]) -> Iterator[tuple[int, list[str]]]:
    """As ``text_chunks``, with the two texts of a pair kept together."""
    joined = [left + right for left, right in zip(both[::2], both[1::2])]
    for start, chunk in text_chunks(joined):
        yield 2 * start, both[2 * start : 2 * (start + len(chunk))]


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, texts in text_chunks(batch["text"].tolist()):
            owner, items, counts = shingle_counts(texts, SHINGLE_WORDS)
            ids = batch["doc_id"].to_numpy()[start + owner]
            yield pd.DataFrame({"id": ids, "item": items.view(np.int64), "n": counts})


def _shared_mass(texts: DataFrame) -> DataFrame:
    """``id, size, part0, ...``: how many shingles a document has, and how many of
    them, by part of the hash range, another document of ``texts`` has as well."""
    shingles = stored(texts.mapInPandas(_shingle_rows, "id long, item long, n long"), "shingles")
    owners = shingles.groupBy("item").agg(F.min("id").alias("id"), F.max("id").alias("other"), F.sum("n").alias("n"))
    unshared = owners.where("id = other").select("id", "item", F.lit(0).alias("size"), (-F.col("n")).alias("n"))
    counted = shingles.select("id", "item", F.col("n").alias("size"), "n").union(unshared)
    parts = counted.groupBy("id", F.pmod("item", F.lit(PROFILE_PARTS)).alias("part")).agg(
        F.sum("size").alias("size"), F.sum("n").alias("n")
    )
    masses = [F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"part{part}") for part in range(PROFILE_PARTS)]
    return parts.groupBy("id").agg(F.sum("size").alias("size"), *masses)


def _may_overlap(left: str, right: str, min_similarity: float) -> Column:
    """Whether two documents can reach the similarity: in every part of the hash
    range they share at most the smaller of their two masses."""
    common = sum(F.least(f"{left}.part{part}", f"{right}.part{part}") for part in range(PROFILE_PARTS))
    sizes = F.col(f"{left}.size") + F.col(f"{right}.size")
    return common * (1 + min_similarity) >= min_similarity * sizes - 1e-6


def near_duplicate_classes(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, bands: int = BANDS, rows: int = ROWS_PER_BAND
) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    Documents whose shingle multisets have a weighted Jaccard similarity of
    ``min_similarity`` or more are linked; a class is a connected group of
    linked documents, named by its smallest ``doc_id``.  Equal texts are one
    document to the search, so copies cost no comparisons.

    A null text is empty.  Texts without words are equal to each other, not
    similar to anything else.  Rows without a ``doc_id`` come back with a null
    class; rows that repeat a ``doc_id`` count as one document.  Other columns
    are ignored.  With the default bands a pair at similarity 0.8 is missed
    with probability 0.0004."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("content", F.unhex(F.md5("text")))
    marked = stored(
        keyed.mapInPandas(lambda it: _band_keys(it, bands, rows), "doc_id long, content binary, bands array<long>"),
        "signatures",
    )
    contents = marked.where("doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")
    )
    contents = stored(contents, "contents")
    members = shared_buckets(contents.select(F.explode("bands").alias("bucket"), "id"))
    # Only texts that share a band with another are ever compared; they are fetched once.
    candidates = bounded_broadcast(members.select(F.col("id").alias("doc_id")).distinct(), BROADCAST_IDS)
    found = stored(texts.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    def verify(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(found.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
            found.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
        )
        return joined.mapInPandas(lambda it: _overlaps(it, min_similarity), "a long, b long")

    groups = linked_groups(
        members,
        verify,
        lambda ids: _shared_mass(found.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")),
        lambda left, right: _may_overlap(left, right, min_similarity),
    )
    classes = contents.join(groups, "id", "left").select("content", F.coalesce("group_id", "id").alias("class_id"))
    return (
        marked.select("doc_id", "content")
        .join(classes, "content", "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))
    )


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with
    the smallest ``doc_id``.  Rows without a ``doc_id`` stay."""
    classes = near_duplicate_classes(docs)
    copies = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def run_near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_text_table(spark, tables_dir, "documents"))
