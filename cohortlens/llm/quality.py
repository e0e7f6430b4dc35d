"""Document quality learned from heuristics alone, without hand-made labels.

Overlapping heuristics each call a text good, bad or neither. Expectation-maximisation
over their votes on the whole corpus estimates how often each is right and, from that,
how likely any combination of votes means a good text. Those posteriors are the labels
of a linear model over hashed features, which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import texts

GOOD, BAD, NEITHER = 1, 0, 2
#: Hashed features of the linear model, and the documents it is fitted on (about so many).
FEATURES = 1024
FIT_DOCUMENTS = 10_000
LOWER, UPPER, DIGIT, SPACE, PLAIN_MARK, SIGN, OTHER = range(7)

_kinds = np.full(256, OTHER, np.uint8)
for _range, _kind in ((b"az", LOWER), (b"AZ", UPPER), (b"09", DIGIT)):
    _kinds[_range[0] : _range[1] + 1] = _kind
_kinds[list(b" \t\r\n\f\v")] = SPACE
_kinds[list(b".,;:'\"-()?")] = PLAIN_MARK
_kinds[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = SIGN


#: The heuristics: name, statistic, bad from, good below. Between the two a heuristic does
#: not vote, nor does it on a text too short for its statistic.
HEURISTICS = (
    ("signs", "signs", 0.04, 0.01),
    ("capitals", "capitals", 0.3, 0.12),
    ("echo", "echo", 0.15, 0.05),
    ("few_words", "sameness", 0.7, 0.5),
    ("run_on", "sign_words", 0.1, 0.02),
    ("odd_lengths", "word_length", 12.0, 9.0),
)


def statistics(text: str) -> dict[str, float | None]:
    """The measures that heuristics read; None where a text is too short to tell."""
    kinds = np.bincount(_kinds[np.frombuffer(text.encode(), np.uint8)], minlength=7)
    words = text.split()
    n, letters = len(words), kinds[LOWER] + kinds[UPPER]
    # Long texts repeat words by nature, so distinct words are held against a power of all.
    distinct = len(set(words)) / max(n, 1) ** 0.9 if n else 1.0
    return {
        "signs": kinds[SIGN] / len(text) if n >= 15 else None,
        "capitals": kinds[UPPER] / letters if letters >= 20 else None,
        "echo": sum(map(eq, words, words[1:])) / n if n >= 10 else None,
        "sameness": 1 - min(distinct, 1.0) if n >= 30 else None,
        "sign_words": kinds[SIGN] / n if n >= 15 else None,
        "word_length": len(text) / n if n else None,
    }


def votes_of(measured: dict[str, float | None]) -> list[int]:
    """One vote per heuristic."""
    votes = []
    for _, name, bad, good in HEURISTICS:
        value = measured[name]
        votes.append(NEITHER if value is None or good <= value < bad else BAD if value >= bad else GOOD)
    return votes


def label_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a good text for each pattern of votes, and each heuristic's rate of
    right votes on good and on bad texts.

    Starts from the share of good votes. A smoothing of one vote each way keeps rates off 0 and 1."""
    good, bad = patterns == GOOD, patterns == BAD
    said = good.sum(1) + bad.sum(1)
    # A single complaint outweighs silence at the start: junk often trips one heuristic only.
    belief = np.where(bad.any(1), 0.2, 0.9) * np.where(said, 1, 0) + np.where(said, 0, 0.5)
    rates = np.zeros((len(HEURISTICS), 2))
    for _ in range(rounds):
        weight = np.stack([counts * belief, counts * (1 - belief)])
        for_good = weight @ good
        for_bad = weight @ bad
        says_good = (for_good + 1) / (for_good + for_bad + 2)
        prior = (weight[0].sum() + 1) / (counts.sum() + 2)
        evidence = good @ np.log(says_good[0] / says_good[1]) + bad @ np.log((1 - says_good[0]) / (1 - says_good[1]))
        new = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -50, 50)))
        done = np.abs(new - belief).max(initial=0) < 1e-9
        belief, rates = new, np.stack([says_good[0], 1 - says_good[1]], 1)
        if done:
            break
    return belief, rates


def hashed_features(text: str, measured: dict[str, float | None]) -> np.ndarray:
    """Unit vector of hashed runs of three bytes, beside hashed steps of the statistics."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    out = np.zeros(FEATURES, np.float32)
    if len(raw) > 2:
        # Letters count by kind, so that the model learns form rather than language.
        kinds = _kinds[raw]
        form = np.where(kinds == SIGN, raw, kinds).astype(np.uint32)
        runs = (form[:-2] * 961 + form[1:-1] * 31 + form[2:]) * np.uint32(2654435761) >> np.uint32(22)
        out = np.sqrt(np.bincount(runs, minlength=FEATURES)).astype(np.float32)
        out /= np.linalg.norm(out)
    for i, name in enumerate(sorted(measured)):
        value = measured[name]
        step = 15 if value is None else int(min(abs(value) * (1 if name == "word_length" else 14), 14))
        out[(i * 16 + step) * 2654435761 % 2**32 >> 22] += 0.5
    return out


def fit_linear(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, the last one constant, of a logistic model on soft labels."""
    weights, speed = np.zeros(features.shape[1] + 1, np.float32), np.zeros(features.shape[1] + 1, np.float32)
    for _ in range(steps if len(features) else 0):
        ahead = weights + 0.9 * speed
        error = 1 / (1 + np.exp(-(features @ ahead[:-1] + ahead[-1]))) - labels
        slope = np.append(error @ features, error.sum()) / len(features) + penalty * ahead
        speed = 0.9 * speed - 2.0 * slope.astype(np.float32)
        weights = weights + speed
    return weights


def pattern_counts(documents: DataFrame) -> DataFrame:
    """``votes, n``: how many documents of the corpus got each combination of votes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": ["".join(map(str, votes_of(statistics(t)))) for t in batch["text"]]})

    return documents.select("text").mapInPandas(run, "votes string").groupBy("votes").agg(F.count("*").alias("n"))


def quality_scores(documents: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``doc_id, score, keep``: how likely each text is good, and whether that is 0.5 or more.

    The accuracies of the heuristics come from all documents, the linear model from about
    ``fit_documents`` of them, picked by a hash of their id. Null texts are empty; an empty
    text trips no heuristic. Repeated rows get equal scores; an empty table gives no rows."""
    given = texts(documents)
    # Three votes per heuristic bound the number of patterns, whatever the corpus holds.
    found = pattern_counts(given).toPandas().sort_values("votes")
    patterns = np.array([list(map(int, v)) for v in found["votes"]], int).reshape(-1, len(HEURISTICS))
    belief, _ = label_posteriors(patterns, found["n"].to_numpy(float))
    posterior = dict(zip(found["votes"], belief))
    share = min(1.0, fit_documents / max(int(found["n"].sum()), 1))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                measured = statistics(text)
                label = posterior["".join(map(str, votes_of(measured)))]
                rows.append((label, hashed_features(text, measured).tobytes()))
            yield pd.DataFrame(rows, columns=["label", "features"])

    # A 63-bit hash against a threshold: no share is too small for it.
    near = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) <= min(int(share * 2**63), 2**63 - 1)
    picked = given.filter(near).mapInPandas(examples, "label double, features binary").toPandas()
    matrix = np.frombuffer(b"".join(picked["features"]), np.float32).reshape(-1, FEATURES)
    weights = fit_linear(matrix, picked["label"].to_numpy(np.float32))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            margin = [float(hashed_features(t, statistics(t)) @ weights[:-1] + weights[-1]) for t in batch["text"]]
            scores = 1 / (1 + np.exp(-np.array(margin, float)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "keep": scores >= 0.5})

    return given.mapInPandas(score, "doc_id bigint, score double, keep boolean")
