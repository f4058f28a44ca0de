"""The byte network: its gradient against finite differences, held-out accuracy on
made-up languages, and texts without letters."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np

from farelens.llm import language


def test_gradient_matches_finite_differences():
    weights = {name: value.astype(np.float64) for name, value in language.new_weights(4, 3).items()}
    windows = np.random.default_rng(0).integers(60, 130, (5, 7)).astype(np.uint8)
    languages = np.array([0, 1, 2, 1, 0])
    _, slopes = language.loss_and_slopes(weights, windows, languages)
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[name][place] += step
            losses.append(language.loss_and_slopes(weights, windows, languages)[0])
        weights[name][place] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - slope[place]) < 1e-6, name


def test_windows_cover_every_byte():
    texts = [b"", b"a", b"b" * 8, b"c" * 21]
    owners, windows = language.cut_windows(texts, 8)
    for number, text in enumerate(texts):
        assert windows[owners == number].tobytes().rstrip(b"\0") == text


def _text(syllables: str, size: int) -> str:
    parts = syllables.split()
    return " ".join("".join(random.choices(parts, k=3)) for _ in range(size))


def test_held_out_texts_get_their_language(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_STEPS", 60)
    random.seed(5)
    # Two made-up languages that share half of their syllables.
    spoken = {"aa": "ka lo mi té ran", "bb": "ka lo schu gen ör"}
    rows = [(n, _text(spoken[lang], 30), lang, "x") for n, lang in enumerate(["aa", "bb"] * 90)]
    odd = [(1000, None, "aa", "x"), (1001, "12 !? 34", "bb", "x"), (None, _text(spoken["aa"], 2000), None, "x"), (1002, "", None, "x")]
    docs = spark.createDataFrame(rows + odd + rows[:1], "doc_id long, text string, lang string, score string")
    got = language.document_languages(docs).collect()
    assert len(got) == len(docs.collect())
    known = {doc_id: lang for doc_id, _, lang, _ in rows}
    held = [row for row in got if row.held_out and row.doc_id in known]
    assert held and all(row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in got if row.doc_id is not None)
    assert np.mean([row.lang_pred == known[row.doc_id] for row in held]) >= 0.9
    others = {row.doc_id: (row.lang_pred, row.score) for row in got if row.doc_id not in known}
    assert others[1000] == others[1001] == others[1002] == ("und", 0.0)
    assert others[None][0] == "aa" and all(0 <= row.score <= 1 for row in got)


def test_without_a_known_language_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(row) for row in language.document_languages(docs).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert language.document_languages(docs.limit(0)).count() == 0
