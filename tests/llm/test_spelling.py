"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortlens.llm import spelling

DOCUMENTS = "doc_id long, text string, word string, n string"


def apart_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, min_length, min_count, ratio):
    found = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= min_length)
    n = {w: c for w, c in found.items() if c >= min_count}
    near = {w: [x for x in n if apart_by_one(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= ratio * n[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def made_up_texts():
    """Words made up for the test, many of them misspelt, some in chains, of equal letters or very long."""
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdeé", k=rng.randint(4, 12))) for _ in range(40)] + ["ab" * 5, "ba" * 5, "ÀÉ" + "x" * 600]
    words = []
    for word in base:
        words += [word] * rng.choice([3, 40])
        for _ in range(6):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "z", word[at] * 2]) + word[at + 1 :]] * rng.choice([1, 2, 3])
    words += ["gardens"] * 300 + ["Gardenz"] * 25 + ["gardenzz"] * 2 + ["gardenq"] * 25
    rng.shuffle(words)
    return [None, "", "12 , 34", *(" ".join(words[i : i + 50]) for i in range(0, len(words), 50)), "gardens×gardens"]


@pytest.mark.parametrize("full", [60_000, 25])
def test_forms_equal_all_pairs(spark, monkeypatch, full):
    monkeypatch.setattr(spelling, "NODE_WORDS", full)
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCUMENTS)
    found = spelling.spelling_forms(documents, min_length=5, min_count=2, ratio=10).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected(texts, 5, 2, 10)


def test_words_of_equal_letters_are_dealt_by_their_ends(spark, monkeypatch):
    monkeypatch.setattr(spelling, "NODE_WORDS", 3)
    rng = random.Random(1)
    # Made up: all words have the same letters, but for one that is left out of some.
    words = {"".join(rng.sample("aaabbbcc", 8)) for _ in range(80)}
    texts = [" ".join([*words, *(w[:-1] for w in words)])] * 2
    found = spelling.spelling_forms(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCUMENTS), 7).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected(texts, 7, 2, 10)


def test_no_words(spark):
    none = spark.createDataFrame([(1, None, "", ""), (2, "a b", "", "")], DOCUMENTS)
    assert spelling.spelling_forms(none).count() == 0
    assert spelling.spelling_forms(none.limit(0)).count() == 0
