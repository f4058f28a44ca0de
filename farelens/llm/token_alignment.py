"""Which tokens of two tokenizers cover the same text, and how often corpus-wide.

Both tokenizers cut a text into tokens; their bytes spell the same text, so tokens can
be laid side by side by byte offset.  Most tokens that begin with a space begin at the
same offset in both.  These places are anchors: between two of them lies a window of a
few token ids on either side, usually one word, whose alignment depends on nothing
else.  Windows repeat as words do, so each is aligned once per worker and remembered by
its ids.

Every text is tokenised as a whole, with a space before it."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.hashing import text_chunks
from farelens.llm.tables import read_text_table, stored
from farelens.operators.lookups import bounded_broadcast

BROADCAST_LINKS = 1_000_000
KNOWN_WINDOWS = 400_000
_BETWEEN = b"\xff\xff\xff\xff"
# How the first vocabulary's tokenizer splits a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{5000}")


def byte_symbols() -> dict[str, int]:
    """Byte of every symbol in a byte-level vocabulary: printable Latin-1 characters
    stand for themselves, the other bytes, in order, for the characters from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [value for value in range(0x100) if value not in set(printable)]
    return {chr(value): value for value in printable} | {chr(0x100 + place): value for place, value in enumerate(others)}


class ByteLevelTokenizer:
    """Token ids of a byte-level BPE vocabulary, given as ``tokenizers`` JSON.

    Ids follow the order of the merges, so they serve as ranks for the faster merge of
    ``tiktoken``.  Its pattern matcher can't take very long runs of white space; texts
    that hold one go through ``tokenizers``, which gives the same ids."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(path)
        # Special tokens' names inside a text are plain text.
        self.slow.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {token["id"] for token in vocabulary["added_tokens"]}
        symbols = byte_symbols()
        ranks = {
            bytes(symbols[symbol] for symbol in token): number
            for token, number in vocabulary["model"]["vocab"].items()
            if number not in special
        }
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.spelled[number] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """Token ids of a SentencePiece model, which puts a space before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.encode = self.model.encode
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.spelled = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(pieces)
        ]


class Side:
    """One tokenizer with the length of its tokens and whether they begin with a space."""

    def __init__(self, tokenizer: ByteLevelTokenizer | PieceTokenizer):
        self.tokenizer, self.spelled = tokenizer, tokenizer.spelled
        self.sizes = list(map(len, self.spelled))
        self.lengths = np.array(self.sizes)
        self.marked = np.fromiter((token.startswith(b" ") for token in self.spelled), bool, len(self.spelled))


def align(left: Sequence[int], right: Sequence[int], left_lengths: list[int], right_lengths: list[int]) -> tuple[str, list[int]]:
    """The groups of two token sequences with the same bytes, as ``a1,a2|b1;a3|b2,b3``,
    and their links: pairs of tokens that share a byte, as ``a * 2**32 + b``.

    A group ends where tokens of both sides end at the same byte."""
    text, links = f"{left[0]}", []
    others, rest = iter(right), 0
    for place, token in enumerate(left):
        length = left_lengths[token]
        if not rest:
            # The group before is complete on both sides.
            if place:
                text += f"|{group};{token}"
            other = next(others)
            rest, group = right_lengths[other], f"{other}"
        else:
            text += f",{token}"
        links.append((token << 32) + other)
        while rest < length:
            length -= rest
            other = next(others)
            rest = right_lengths[other]
            group += f",{other}"
            links.append((token << 32) + other)
        rest -= length
    return f"{text}|{group}", links


class Aligner:
    """Aligns texts window by window and remembers windows by their token ids.

    What it remembers are strings of bytes, which the garbage collector does not scan:
    a window's ids of both sides with ``_BETWEEN`` in the middle, and its links."""

    def __init__(self, left: Side, right: Side):
        self.left, self.right = left, right
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []

    def _window(self, key: bytes) -> int:
        ids = array("i", key)
        middle = ids.index(-1)
        groups, links = align(ids[:middle], ids[middle + 1 :], self.left.sizes, self.right.sizes)
        self.groups.append(groups)
        self.links.append(array("q", links).tobytes())
        # A new window may stand in a text more than once.
        return self.numbers.setdefault(key, len(self.groups) - 1)

    def text(self, text: str) -> tuple[int, int, int, str, np.ndarray] | None:
        """Tokens of either side, groups, their text and the links of ``text``; None if
        it is empty or a tokenizer does not spell it out."""
        spaced = " " + text
        data = spaced.encode()
        a, b = self.left.tokenizer.encode(spaced), self.right.tokenizer.encode(text)
        # The byte-level tokenizer keeps every byte; the other one may normalise.
        if not text or b"".join(map(self.right.spelled.__getitem__, b)) != data:
            return None
        if len(self.numbers) > KNOWN_WINDOWS:
            self._forget()
        ids_a, ids_b = np.array(a, np.int32), np.array(b, np.int32)
        starts_a = np.cumsum(self.left.lengths[ids_a]) - self.left.lengths[ids_a]
        starts_b = np.cumsum(self.right.lengths[ids_b]) - self.right.lengths[ids_b]
        anchored = np.zeros(len(data), bool)
        anchored[starts_b[self.right.marked[ids_b]]] = True
        cuts_a = np.flatnonzero(self.left.marked[ids_a] & anchored[starts_a])
        cuts_b = np.searchsorted(starts_b, starts_a[cuts_a])
        if not cuts_a.size or cuts_a[0] or cuts_b[0]:
            cuts_a, cuts_b = np.append(0, cuts_a), np.append(0, cuts_b)
        bytes_a, bytes_b = ids_a.tobytes(), ids_b.tobytes()
        edges_a, edges_b = [*(4 * cuts_a).tolist(), len(bytes_a)], [*(4 * cuts_b).tolist(), len(bytes_b)]
        keys = [
            bytes_a[from_a:to_a] + _BETWEEN + bytes_b[from_b:to_b]
            for from_a, to_a, from_b, to_b in zip(edges_a, edges_a[1:], edges_b, edges_b[1:])
        ]
        windows = [self._window(key) if number is None else number for key, number in zip(keys, map(self.numbers.get, keys))]
        groups = ";".join(map(self.groups.__getitem__, windows))
        links = np.frombuffer(b"".join(map(self.links.__getitem__, windows)), np.int64)
        return len(a), len(b), groups.count(";") + 1, groups, links


@lru_cache(maxsize=1)
def _aligner(left_path: str, right_path: str) -> Aligner:
    """One aligner, with what it has seen, for all tasks of a Python worker."""
    return Aligner(Side(ByteLevelTokenizer(left_path)), Side(PieceTokenizer(right_path)))


def aligned_documents(docs: DataFrame, left_path: str, right_path: str, hashed: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links, counts`` for every row of
    ``docs`` (``doc_id, text``): numbers of tokens, groups and links, the groups' text
    (``hashed``: its SHA-256 in its place), and the distinct links with their counts.

    A null or empty text, and one that a tokenizer changes (by normalising it, for
    instance), has no tokens: zeros, and an empty ``groups``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(left_path, right_path)
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "counts"]
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for start, texts in text_chunks(batch["text"].tolist()):
                found = []
                for doc_id, text in zip(ids[start : start + len(texts)], texts):
                    n_a, n_b, n_groups, groups, links = aligner.text(text) or (0, 0, 0, "", np.empty(0, np.int64))
                    if hashed and groups:
                        groups = sha256(groups.encode()).hexdigest()
                    found.append((doc_id, n_a, n_b, n_groups, links.size, groups, *np.unique(links, return_counts=True)))
                yield pd.DataFrame(found, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, counts array<long>"
    return docs.select("doc_id", "text").mapInPandas(rows, schema)


def token_alignment(docs: DataFrame, left_path: str, right_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for
    every row of ``docs``.

    A pair of token ids counts as often as tokens of these ids are linked anywhere.
    ``n_best`` counts the links whose pair is the most frequent one of its right-hand
    token, ``count_sum`` adds up the links' counts.  Repeated rows and rows without a
    ``doc_id`` are documents like any other.

    Texts are read once; what is kept of them are their distinct links.  The corpus's
    distinct pairs are few against its text and are broadcast up to
    ``BROADCAST_LINKS``; beyond that they are joined by a shuffle."""
    aligned = aligned_documents(docs, left_path, right_path, hashed=True).withColumnRenamed("groups", "groups_sha256")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = aligned.select("row", F.inline(F.arrays_zip("links", "counts")).alias("link", "n"))
    counts = stored(links.groupBy("link").agg(F.sum("n").alias("count")), "link-counts")
    right = F.col("link").bitwiseAND(F.lit(2**32 - 1))
    highest = counts.groupBy(right.alias("right")).agg(F.max("count").alias("highest"))
    rated = counts.withColumn("right", right).join(highest, "right").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    rated = bounded_broadcast(stored(rated, "rated-links"), BROADCAST_LINKS)
    sums = links.join(rated, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.drop("links", "counts").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level tokens of every document aligned with SentencePiece tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_text_table(spark, tables_dir, "documents")
    return token_alignment(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
