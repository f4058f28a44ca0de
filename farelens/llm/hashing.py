"""Word and word n-gram hashes of many texts at once, as numpy arrays.

A word is a run of letters and digits, compared in lower case.  Hashes are
64-bit, depend on nothing but the text, and are the same in every process."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
CHUNK_CHARS = 400_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=4)
def powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** exponent`` powers of the hash base, and of its inverse."""
    size = 1 << exponent
    return (
        np.cumprod(np.full(size, _BASE, np.uint64)),
        np.cumprod(np.full(size, _INVERSE, np.uint64)),
    )


def text_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """``(first index, texts)`` in order, each chunk about ``CHUNK_CHARS``
    characters long, so that arrays made from a chunk stay small.  Long texts
    are never cut; a null counts as an empty text."""
    start, chunk, size = 0, [], 0
    for index, text in enumerate(texts):
        text = text or ""
        if chunk and size + len(text) > CHUNK_CHARS:
            yield start, chunk
            start, chunk, size = index, [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield start, chunk


def words(texts: list[str], same_digits_from: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text index, hash, letters)`` of every word of ``texts``, in order.

    In texts of ``same_digits_from`` words or more, all digits 0-9 count as 0."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not codes.size:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = np.concatenate(([False], _word_characters()[codes], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)
    owner = np.searchsorted(text_ends, starts, side="right")
    if same_digits_from is not None:
        digits = np.flatnonzero((codes > ord("0")) & (codes <= ord("9")))
        enough = np.bincount(owner, minlength=len(texts)) >= same_digits_from
        codes = codes.copy()
        codes[digits[enough[np.searchsorted(text_ends, digits, side="right")]]] = ord("0")
    power, inverse = powers(max(10, int(codes.size).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * power[: codes.size])))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return owner, hashes, ends - starts


def ngrams(owner: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text index, hash, first word)`` of every run of ``size`` words inside
    one text.  ``first word`` indexes ``hashes``."""
    count = max(0, hashes.size - size + 1)
    grams = np.zeros(count, np.uint64)
    for offset in range(size):
        grams = grams * _BASE + hashes[offset : offset + count]
    first = np.flatnonzero(owner[:count] == owner[size - 1 : size - 1 + count]) if count else np.empty(0, np.int64)
    return owner[first], mix(grams[first]), first


def shingle_counts(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text index, shingle hash, count)``: every text's multiset of word
    shingles.  A text of fewer than ``size`` words has one shingle, made of all
    its words; a text without words has none."""
    owner, hashes, _ = words(texts)
    text_index, grams, _ = ngrams(owner, hashes, size)
    per_text = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    if short.size:
        ends = np.cumsum(per_text)
        places = np.arange(size - 1) + (ends - per_text)[short, None]
        padded = np.where(places < ends[short, None], hashes[np.minimum(places, hashes.size - 1)], np.uint64(0))
        whole = np.zeros(short.size, np.uint64)
        for place in range(size - 1):
            whole = mix(whole * _BASE + padded[:, place])
        text_index = np.concatenate((text_index, short))
        grams = np.concatenate((grams, whole))
    keys = mix(grams ^ mix(text_index.astype(np.uint64)))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if keys.size else np.empty(0, np.int64)
    counts = np.diff(np.concatenate((first, [keys.size])))
    return text_index[order[first]], grams[order[first]], counts
