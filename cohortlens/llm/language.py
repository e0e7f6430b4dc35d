"""Language of a text: the mean of hashed subword embeddings under a linear softmax.

Runs of three and four bytes inside words, their edges marked, are hashed to rows of an
embedding matrix. The mean of a text's rows goes through a linear layer. Both are trained
together by stochastic gradient descent on a sample of labelled texts. Texts kept out of
training set the temperature, which turns outputs into probabilities that hold, and the
probability below which an answer is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import texts

#: Rows of the embedding matrix and their length.
BUCKETS = 4096
WIDTH = 16
#: Labelled texts that the model is fitted on (about so many), shared out over the languages.
FIT_DOCUMENTS = 4000
#: Of the texts kept out of training, at most this part may be wrong among the accepted ones.
MOST_WRONG = 0.01
UNKNOWN = "und"

_letter = re.compile(r"[^\W\d_]").search
_SPACE = np.ones(256, bool)
_SPACE[[*range(97, 123), *range(128, 256)]] = False


def subwords(text: str) -> np.ndarray:
    """How often each hashed subword occurs, as shares; all of a text counts.

    Everything but letters and bytes beyond ASCII parts words, so digits and marks say nothing."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    gap = _SPACE[raw]
    code = np.where(gap, 0, raw).astype(np.uint32)
    found = np.zeros(BUCKETS)
    for length in (3, 4):
        if len(raw) < length:
            continue
        count = len(raw) - length + 1
        run = np.zeros(count, np.uint32)
        for i in range(length):
            run = run * np.uint32(257) + code[i : i + count]
        # A run may begin or end with a gap, but not hold one.
        inside = ~gap[1 : 1 + count] if length == 3 else ~(gap[1 : 1 + count] | gap[2 : 2 + count])
        hashed = (run[inside] + np.uint32(length)) * np.uint32(2654435761) >> np.uint32(20)
        found += np.bincount(hashed, minlength=BUCKETS)
    return (found / max(found.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float
    least: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        """One row per text, one column per language."""
        return _softmax(_outputs(shares, self.embeddings, self.weights) / self.temperature)


def _outputs(shares: np.ndarray, embeddings: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (shares @ embeddings) @ weights[:-1] + weights[-1]


def _softmax(outputs: np.ndarray) -> np.ndarray:
    raised = np.exp(outputs - outputs.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(shares: np.ndarray, labels: np.ndarray, n_labels: int, epochs: int = 40, rate: float = 1.0,
          batch: int = 32, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings and weights (the last row constant) after plain gradient steps over shuffled
    batches, with a rate that falls to nothing. Languages weigh alike, however many texts each has."""
    rng = np.random.default_rng(seed)
    # The mean of thousands of rows is short, so these start and move on a larger scale.
    embeddings = rng.normal(size=(BUCKETS, WIDTH)).astype(np.float32) * 4
    weights = np.zeros((WIDTH + 1, n_labels), np.float32)
    weight_of = len(labels) / (n_labels * np.maximum(np.bincount(labels, minlength=n_labels), 1))
    steps, done = epochs * -(-len(labels) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), batch):
            own = order[low : low + batch]
            x = shares[own]
            hidden = x @ embeddings
            error = _softmax(hidden @ weights[:-1] + weights[-1])
            error[np.arange(len(own)), labels[own]] -= 1
            error *= (weight_of[labels[own]] / len(own))[:, None]
            speed = rate * (1 - done / steps)
            back = error @ weights[:-1].T
            weights -= speed * np.vstack([hidden.T @ error, error.sum(0)]).astype(np.float32)
            embeddings -= (speed * 400) * (x.T @ back).astype(np.float32)
            done += 1
    return embeddings, weights


def calibrate(outputs: np.ndarray, labels: np.ndarray, most_wrong: float = MOST_WRONG) -> tuple[float, float]:
    """The temperature with the likeliest labels, and the least probability of which at most
    ``most_wrong`` of the answers at or above it are wrong. Without texts: 1 and 0."""
    if not len(labels):
        return 1.0, 0.0
    steps = np.geomspace(0.25, 16, 49)
    at = np.arange(len(labels))
    losses = [-np.log(np.maximum(_softmax(outputs / t)[at, labels], 1e-12)).mean() for t in steps]
    temperature = float(steps[int(np.argmin(losses))])
    chances = _softmax(outputs / temperature)
    sure, wrong = chances.max(axis=1), chances.argmax(axis=1) != labels
    order = np.argsort(-sure, kind="stable")
    good = np.flatnonzero(np.cumsum(wrong[order]) <= most_wrong * (at + 1))
    return temperature, float(sure[order[good[-1]]]) if len(good) else 1.0


def fit_languages(examples: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """A model of the languages in ``examples`` (``doc_id, text, lang``).

    Every language gets an equal part of ``fit_documents``, picked by a hash of the id; one
    with fewer texts gives all. Rows without a language, or without a letter, teach nothing."""
    given = examples.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in given.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, WIDTH)), np.zeros((WIDTH + 1, 0)), 1.0, 1.0)
    # A 63-bit hash against a threshold: no share is too small for it.
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    below = F.create_map(*[
        F.lit(x) for lang, n in counts.items()
        for x in (lang, min(2**63 - 1, int(fit_documents / len(languages) / n * 2**63)))
    ])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "lang"]].assign(shares=[subwords(t).tobytes() for t in batch["text"]])

    picked = (
        given.filter(place <= F.element_at(below, F.col("lang"))).select("doc_id", "text", "lang")
        .mapInPandas(describe, "doc_id bigint, lang string, shares binary").toPandas().sort_values("doc_id")
    )
    shares = np.frombuffer(b"".join(picked["shares"]), np.float32).reshape(-1, BUCKETS)
    labels = np.searchsorted(languages, picked["lang"].to_numpy(str))
    kept_out = np.arange(len(labels)) % 5 == 4
    embeddings, weights = train(shares[~kept_out], labels[~kept_out], len(languages))
    temperature, least = calibrate(_outputs(shares[kept_out], embeddings, weights), labels[kept_out])
    return LanguageModel(languages, embeddings, weights, temperature, least)


def detect_languages(documents: DataFrame, examples: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every document.

    ``score`` is the calibrated probability of ``lang_pred``; ``accepted`` says whether it is
    high enough to be trusted. A text that is null or has no letter is ``und`` with a score of
    1, as is every text if the examples hold no language (score 0). Repeated rows get equal
    results; other columns are not read; an empty table gives no rows."""
    model = documents.sparkSession.sparkContext.broadcast(fit_languages(examples, fit_documents))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = model.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if not _letter(text):
                    rows.append((doc_id, UNKNOWN, 1.0, True))
                elif not found.languages:
                    rows.append((doc_id, UNKNOWN, 0.0, False))
                else:
                    chances = found.probabilities(subwords(text)[None])[0]
                    best = int(chances.argmax())
                    score = min(float(chances[best]), 1.0)
                    rows.append((doc_id, found.languages[best], score, score >= found.least))
            yield pd.DataFrame(rows, columns=["doc_id", "lang_pred", "score", "accepted"])

    return texts(documents).mapInPandas(run, "doc_id bigint, lang_pred string, score double, accepted boolean")
