"""Language of a text by a bidirectional gated recurrent network over its bytes.

One network reads the UTF-8 bytes of a window from the left, one from the right.  At
every byte both states together give a probability for each language; a document's
language is the one with the highest mean over its letters.  Windows only bound the
length of a pass: together they cover the whole text.

The network is trained in numpy, by backpropagation through time, on a bounded sample
of windows from labelled documents.  Training runs in one task and takes the same time
whatever the size of the corpus."""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.labelled import held_out
from farelens.llm.tables import read_text_table

FOLDS, HELD_OUT_FOLD = 3, 1
TRAINING_DOCUMENTS_PER_LANGUAGE = 2000
UNITS = 8
WINDOW_BYTES = 128
TRAINING_BYTES = 64
TRAINING_STEPS = 300
BATCH_WINDOWS = 256
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")
_LETTER_BYTES = np.fromiter((value >= 0x80 or chr(value).isalpha() for value in range(256)), bool, 256)

# Weights by name: for either direction the inputs of the gates by byte ("x"), from the
# state ("h") and the state's part in the candidate ("b"); then the output layer.
Weights = dict[str, np.ndarray]


def new_weights(units: int, languages: int, seed: int = 1) -> Weights:
    random = np.random.default_rng(seed)
    weights: Weights = {}
    for way in ("left", "right"):
        weights[f"{way}_x"] = random.normal(0, 0.3, (256, 3 * units))
        weights[f"{way}_h"] = random.normal(0, units**-0.5, (units, 3 * units))
        weights[f"{way}_b"] = np.zeros(units)
    weights["out"] = random.normal(0, units**-0.5, (2 * units, languages))
    weights["out_b"] = np.zeros(languages)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _read(weights: Weights, way: str, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after every step, for ``steps`` (step, window) of bytes.  ``trace``
    collects what going back needs."""
    # Gates are kept apart, so every array of the loop is contiguous.
    keep_x, reset_x, new_x = (np.ascontiguousarray(part) for part in np.split(weights[f"{way}_x"], 3, axis=1))
    keep_h, reset_h, new_h = (np.ascontiguousarray(part) for part in np.split(weights[f"{way}_h"], 3, axis=1))
    bias = weights[f"{way}_b"]
    states = np.empty((*steps.shape, bias.size), bias.dtype)
    state = np.zeros(states.shape[1:], bias.dtype)
    for step, values in enumerate(steps):
        keep, reset, past = state @ keep_h, state @ reset_h, state @ new_h
        keep += keep_x.take(values, axis=0)
        reset += reset_x.take(values, axis=0)
        past += bias
        _sigmoid(keep)
        candidate = _sigmoid(reset) * past
        candidate += new_x.take(values, axis=0)
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((values, state, keep, reset, past, candidate))
        state = np.subtract(state, candidate, out=states[step])
        state *= keep
        state += candidate
    return states


def _read_back(weights: Weights, way: str, trace: list, errors: np.ndarray, slopes: Weights) -> None:
    """Adds the gradient of one direction to ``slopes``, from the ``errors`` of its
    states, last step first."""
    recurrent = weights[f"{way}_h"]
    slope_x, slope_h, slope_b = (slopes[f"{way}_{part}"] for part in "xhb")
    error = np.zeros_like(errors[0])
    read, gates = [], []
    for (values, before, keep, reset, past, candidate), own in zip(reversed(trace), errors[::-1]):
        error = error + own
        to_candidate = error * (1 - keep) * (1 - candidate**2)
        to_keep = error * (before - candidate) * keep * (1 - keep)
        to_reset = to_candidate * past * reset * (1 - reset)
        to_past = to_candidate * reset
        read.append(values)
        gates.append(np.concatenate((to_keep, to_reset, to_candidate), axis=1))
        held = np.concatenate((to_keep, to_reset, to_past), axis=1)
        slope_h += before.T @ held
        slope_b += to_past.sum(axis=0)
        error = error * keep + held @ recurrent.T
    order = np.argsort(np.concatenate(read), kind="stable")
    values = np.concatenate(read)[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    slope_x[values[first]] += np.add.reduceat(np.concatenate(gates)[order], first, axis=0)


def _chances(weights: Weights, both: np.ndarray) -> np.ndarray:
    """Probability of every language from the states of both directions: an array
    (language, byte, window), whose long axes come last."""
    steps, windows, units = both.shape
    scores = weights["out"].T @ both.reshape(-1, units).T + weights["out_b"][:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, steps, windows)


def probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Probability of every language at every byte of ``windows`` (window, byte):
    an array (language, byte, window)."""
    steps = np.ascontiguousarray(windows.T)
    both = np.concatenate((_read(weights, "left", steps), _read(weights, "right", steps[::-1])[::-1]), axis=2)
    return _chances(weights, both)


def loss_and_slopes(weights: Weights, windows: np.ndarray, languages: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all letters of ``windows``, and its gradient."""
    steps, left, right = np.ascontiguousarray(windows.T), [], []
    both = np.concatenate((_read(weights, "left", steps, left), _read(weights, "right", steps[::-1], right)[::-1]), axis=2)
    errors = _chances(weights, both)
    counted = (_LETTER_BYTES[steps] / max(1, _LETTER_BYTES[steps].sum())).astype(both.dtype)
    at = np.arange(languages.size)
    loss = -float((np.log(errors[languages, :, at] + 1e-30) * counted.T).sum())

    errors[languages, :, at] -= 1
    errors *= counted
    errors = errors.reshape(errors.shape[0], -1)
    slopes = {name: np.zeros_like(value) for name, value in weights.items()}
    slopes["out"] += both.reshape(errors.shape[1], -1).T @ errors.T
    slopes["out_b"] += errors.sum(axis=1)
    to_states = (errors.T @ weights["out"].T).reshape(both.shape)
    units = to_states.shape[2] // 2
    _read_back(weights, "left", left, to_states[:, :, :units], slopes)
    _read_back(weights, "right", right, to_states[::-1, :, units:], slopes)
    return loss, slopes


def train(windows: np.ndarray, languages: np.ndarray, classes: int, steps: int = TRAINING_STEPS) -> Weights:
    """Weights learned with Adam from ``windows`` of bytes and their languages."""
    weights = new_weights(UNITS, classes)
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    spread = {name: np.zeros_like(value) for name, value in weights.items()}
    random = np.random.default_rng(2)
    for step in range(1, steps + 1):
        batch = random.integers(0, languages.size, BATCH_WINDOWS)
        _, slopes = loss_and_slopes(weights, windows[batch], languages[batch])
        size = np.sqrt(sum(float((slope**2).sum()) for slope in slopes.values()))
        rate = 0.02 * (1 - step / (steps + 1))
        for name, slope in slopes.items():
            slope *= min(1.0, 1.0 / (size + 1e-12))
            mean[name] += 0.1 * (slope - mean[name])
            spread[name] += 0.01 * (slope**2 - spread[name])
            weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
    return weights


def cut_windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, windows)``: all bytes of ``texts`` in windows of ``size``, the
    last of each text filled up with zeros."""
    count = [-(-len(text) // size) for text in texts]
    filled = b"".join(text.ljust(windows * size, b"\0") for text, windows in zip(texts, count))
    return np.repeat(np.arange(len(texts)), count), np.frombuffer(filled, np.uint8).reshape(-1, size)


def language_probabilities(weights: Weights, texts: list[str], lanes: int = 2048) -> np.ndarray:
    """Mean probability of every language over the letters of each text."""
    totals = np.zeros((len(texts), weights["out_b"].size))
    owners, windows = cut_windows([text.encode("utf-8", "replace") for text in texts], WINDOW_BYTES)
    for start in range(0, owners.size, lanes):
        part = windows[start : start + lanes]
        chances = probabilities(weights, part)
        chances *= _LETTER_BYTES[part.T]
        np.add.at(totals, owners[start : start + lanes], chances.sum(axis=1).T)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-30)


def _training_sample(docs: DataFrame, per_language: int) -> tuple[list[str], DataFrame]:
    """The known languages, and ``language, window`` of about ``per_language``
    documents of each, picked by a hash of the id."""
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(FOLDS, HELD_OUT_FOLD))
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    shares = F.create_map(*(F.lit(part) for lang in languages for part in (lang, int(min(1.0, per_language / counts[lang]) * 1e6))))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < shares[F.col("lang")]) if languages else labelled

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                if text and _LETTER.search(text):
                    data = text.encode("utf-8", "replace")
                    # The same place in every run: the text decides on it.
                    start = (len(data) * 7919) % max(1, len(data) - TRAINING_BYTES)
                    rows.append((languages.index(lang), data[start : start + TRAINING_BYTES].ljust(TRAINING_BYTES, b"\0")))
            yield pd.DataFrame(rows, columns=["language", "window"])

    return languages, picked.select("lang", "text").mapInPandas(windows, "language int, window binary")


def _fit(sample: DataFrame, classes: int) -> Weights | None:
    """Trains in a single task and brings back the weights, about 100 KB."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted({(row.language, row.window) for batch in batches for row in batch.itertuples()})
        if rows:
            windows = np.frombuffer(b"".join(window for _, window in rows), np.uint8).reshape(len(rows), TRAINING_BYTES)
            weights = train(windows, np.array([language for language, _ in rows]), classes)
            yield pd.DataFrame({"weights": [pickle.dumps(weights)]})

    row = sample.repartition(1).mapInPandas(fit, "weights binary").first()
    return None if row is None else pickle.loads(row.weights)


def document_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS_PER_LANGUAGE) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id,
    text, lang``).

    ``lang_pred`` is a value of ``lang``, learned from documents outside the held-out
    fold; ``score`` is its probability.  Only the text is an input.  A text that is null
    or has no letter is ``und`` with score 0, and so is every text if no labelled one has
    a letter.  Repeated rows and rows without a ``doc_id`` are rated like any other."""
    languages, sample = _training_sample(docs, per_language)
    weights = _fit(sample, len(languages))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text if text and weights and _LETTER.search(text) else "" for text in batch["text"]]
            best, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            rated = [place for place, text in enumerate(texts) if text]
            if rated:
                chances = language_probabilities(weights, [texts[place] for place in rated])
                best[rated] = np.array(languages, object)[chances.argmax(axis=1)]
                score[rated] = np.minimum(chances.max(axis=1), 1.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": best, "score": score})

    rows = docs.select("doc_id", held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"), "text")
    return rows.mapInPandas(rate, "doc_id long, held_out boolean, lang_pred string, score double")


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    return document_languages(read_text_table(spark, tables_dir, "documents"))
