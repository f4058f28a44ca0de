"""Packing of tokenised documents into sequences of a fixed length.

Documents are tokenised, ended with one end id and, when longer than a
sequence, cut into pieces.  Pieces are dealt at random into groups of bounded
size, and every group is packed by itself: best fit first, then a local search
over the sequences that are not full."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import read_text_table, stored

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_GROUP = 20_000
_CACHED_CHUNKS = 500_000
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(_MARKS)}]*)")


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its space-separated chunks one after the other, and most
    chunks have been seen before.  An unseen chunk that is a plain word with
    closing punctuation goes straight to the vocabulary's merge step."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.chunks: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}
        letters = [chr(c) for c in range(0x100) if _WORD.fullmatch(chr(c)) and chr(c).isalpha()]
        self.spelling = str.maketrans({c: self._spelled(c) for c in [*letters, *_MARKS]})

    def _spelled(self, character: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(character)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _part(self, part: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(part.translate(self.spelling))
        ids = self.parts[part] = _id_bytes([token.id for token in tokens])
        return ids

    def _chunk(self, chunk: str) -> bytes:
        word = _WORD.fullmatch(chunk)
        if word:
            letters, marks = word.groups()
            known = self.parts
            return (known.get(letters) or self._part(letters)) + (known.get(marks) or self._part(marks) if marks else b"")
        return _id_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        for chunk in set(chunks).difference(self.chunks):
            self.chunks[chunk] = self._chunk(chunk)
        ids = b"".join(map(self.chunks.__getitem__, chunks))
        if len(self.chunks) > _CACHED_CHUNKS:
            self.chunks, self.parts = {"": b""}, {}
        return ids


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer, with what it has seen, for all tasks of a Python worker."""
    return ChunkTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the documents' token ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  Every document ends
    with id 0; one longer than a sequence is cut into full sequences and a rest.
    A null or empty text gives the end id alone.  Repeated rows and rows without
    a ``doc_id`` are documents like any other; further columns are ignored."""
    step = 4 * sequence_tokens

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        end = _id_bytes([END_ID])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = tokenizer.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start : start + step]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids binary")


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of every item, with as few bins as the search finds.

    Items are placed longest first into the fullest bin that still holds them.
    Then the emptiest underfull bin gives its items away: each moves to a bin
    with room, or changes places with one or two shorter items there.  Every
    step takes tokens from an emptier bin to a fuller one, so the sum of squared
    fills grows and the search ends; a bin left empty is saved."""
    order = np.argsort(-lengths, kind="stable")
    bins: list[list[int]] = []
    fill: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in order.tolist():
        size = int(lengths[item])
        able = rooms >> size
        if able:
            room = size + (able & -able).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            target = len(bins)
            bins.append([])
            fill.append(0)
        bins[target].append(item)
        fill[target] += size
        room = capacity - fill[target]
        if room:
            by_room[room].append(target)
            rooms |= 1 << room
    _empty_bins(bins, fill, lengths, capacity)
    result = np.empty(lengths.size, np.int64)
    for number, items in enumerate(bins):
        result[items] = number
    return result


def _empty_bins(bins: list[list[int]], fill: list[int], lengths: np.ndarray, capacity: int) -> None:
    """The local search of ``pack``, over the bins that are not full."""
    least = -(-int(lengths.sum()) // capacity)
    used = sum(1 for items in bins if items)
    underfull = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    for source in underfull:
        if used <= least:
            return
        targets = [b for b in underfull if b != source and fill[source] <= fill[b] < capacity]
        while bins[source] and _improve(source, targets, bins, fill, lengths, capacity):
            pass
        used -= not bins[source]


def _improve(source: int, targets: list[int], bins: list[list[int]], fill: list[int], lengths: np.ndarray, capacity: int) -> bool:
    """Moves the most tokens that one exchange can bring from ``source`` into
    ``targets``: an item for nothing, for one shorter item, or two items for one."""
    if not targets:
        return False
    given = [[item] for item in bins[source]]
    given += [[a, b] for i, a in enumerate(bins[source]) for b in bins[source][i + 1 :]] if len(bins[source]) <= 40 else []
    there = np.array([(b, item) for b in targets for item in [-1, *bins[b]]], np.int64)
    size = np.where(there[:, 1] < 0, 0, lengths[there[:, 1]])
    room = capacity - np.array(fill)[there[:, 0]]
    best, move = 0, None
    for items in given:
        gain = int(lengths[items].sum()) - size
        gain[gain > room] = 0
        at = int(gain.argmax())
        if gain[at] > best:
            best, move = int(gain[at]), (items, *there[at].tolist())
    if move is None:
        return False
    items, target, back = move
    for item in items:
        bins[source].remove(item)
    bins[target].extend(items)
    if back >= 0:
        bins[target].remove(back)
        bins[source].append(back)
    fill[source] -= best
    fill[target] += best
    return True


def packed_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_size: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    ``pieces`` holds ``doc_id, piece, length`` and may hold more.  A piece of
    full length is a sequence of its own.  The others are dealt by hash into
    groups of about ``group_size``, so no task packs more than that whatever the
    input's size; each group wastes less than one sequence.  Sequences have no
    gaps: a piece starts where the one before it ends."""
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.where(F.col("length") < sequence_tokens).count() // group_size))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        lengths = group["length"].to_numpy()
        sequence = pack(lengths, sequence_tokens)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate(([True], np.diff(sequence[order]) > 0))
        offset = np.empty(lengths.size, np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return group.assign(sequence_id=group["_group"] + groups * sequence, offset=offset)

    columns = [f"`{name}`" for name in pieces.columns]
    schema = ", ".join(f"{column} {kind}" for column, (_, kind) in zip(columns, pieces.dtypes))
    short = pieces.where(F.col("length") < sequence_tokens).withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    placed = short.groupBy("_group").applyInPandas(place, f"{schema}, _group long, sequence_id long, offset long").drop("_group")
    full = pieces.where(F.col("length") == sequence_tokens)
    full = full.withColumn("sequence_id", -1 - F.col("_row")).withColumn("offset", F.lit(0).cast("long"))
    return placed.unionByName(full).drop("_row")


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_path, sequence_tokens)
    return packed_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_tokens)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_text_table(spark, tables_dir, "documents"), default_tokenizer())
