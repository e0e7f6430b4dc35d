"""Language detection on held-out texts of languages made up for the test."""

from __future__ import annotations

import random

import numpy as np

from cohortlens.llm import language

SYLLABLES = {"aa": "ba do ke lu", "bb": "zi cho wen yk", "cc": "é ñu çal ois"}
DOCUMENTS = "doc_id long, text string, lang string, score string"


def prose(lang: str, seed: int, n: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "clash") for i, (t, lang) in enumerate(rows)], DOCUMENTS)


def examples(spark):
    # One language has ten times as many texts as the others.
    rows = [(prose(lang, i, 30), lang) for lang, n in (("aa", 300), ("bb", 30), ("cc", 30)) for i in range(n)]
    return frame(spark, [*rows, (None, "aa"), ("", "bb"), ("123", "dd"), ("text", None)])


def test_held_out_texts_and_odd_ones(spark):
    new = [(prose(lang, 1000 + i, n), lang) for lang in SYLLABLES for i, n in enumerate([5, 40, 6000])]
    odd = [(None, None), ("", None), ("12 %", None), (prose("bb", 1, 30), None), (prose("bb", 1, 30), None)]
    found = {r.doc_id: r for r in language.detect_languages(frame(spark, [*new, *odd]), examples(spark)).collect()}
    assert [found[i].lang_pred for i in range(len(new))] == [lang for _, lang in new]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[len(new) + i].lang_pred for i in range(5)] == ["und"] * 3 + ["bb"] * 2
    assert found[len(new) + 3].score == found[len(new) + 4].score


def test_without_examples_or_documents(spark):
    found = language.detect_languages(frame(spark, [("word", None)]), frame(spark, [("text", None)])).first()
    assert (found.lang_pred, found.score, found.accepted) == ("und", 0.0, False)
    assert language.detect_languages(frame(spark, []), examples(spark)).count() == 0


def test_rejection_keeps_errors_rare():
    rng = np.random.default_rng(1)
    # Outputs that claim three times the certainty that they have.
    margin = rng.normal(size=5000) * 2
    labels = (rng.random(5000) < 1 / (1 + np.exp(-margin))).astype(int)
    outputs = np.stack([np.zeros(5000), 3 * margin], 1)
    temperature, least = language.calibrate(outputs, labels, most_wrong=0.05)
    assert 2.4 < temperature < 3.7
    sure = 1 / (1 + np.exp(-abs(3 * margin / temperature)))
    assert ((outputs.argmax(1) != labels)[sure >= least]).mean() <= 0.05 < (outputs.argmax(1) != labels).mean()
