"""Toxicity by the nearest labelled examples, with those examples as evidence.

Terms are words, cut after six letters. Every term of an example is in the index, weighted
by TF-IDF; one that goes with the label weighs more by the strength of that link (G squared),
so a single insult outweighs a shared subject. Beginnings of four letters join where they go
with the label, so that inflected insults meet.

A text is compared with all examples by exact cosine. What common terms add is read from
full rows of weights. The inverted index of all other terms is cut into blocks of examples:
the largest weight of a term in a block bounds what the block can still add, and blocks that
cannot hold one of the nearest examples are not opened.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import slices, staged, texts

#: Letters of a word that make a term, and those of its beginning.
LETTERS = 6
BEGINNING = 4
#: Labelled texts that the model learns from, about so many. All texts are compared with each
#: of them, so the time of a text grows with this number.
MAX_EXAMPLES = 4_000
#: Standard deviations from which on a term counts as going with the label; chance finds
#: among many hundred thousand terms stay below.
MIN_LINK = 5.0
BLOCK = 64
#: A term in more than one of so many examples is common.
COMMON = 40
#: Blocks opened first, to learn how near the nearest examples are.
FIRST_BLOCKS = 4
_words = re.compile(r"\w+").findall


def terms_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit keys of the distinct terms, odd for beginnings, and how often each occurs."""
    terms = Counter([w[:LETTERS] for w in _words(text.lower())])
    beginnings: dict[str, int] = defaultdict(int)
    for term, n in terms.items():
        beginnings[term[:BEGINNING]] += n
    keys = pd.util.hash_array(np.array([*terms, *beginnings], dtype=object), categorize=False).astype(np.uint64)
    keys = keys >> np.uint64(1) << np.uint64(1)
    keys[len(terms):] += np.uint64(1)
    order = np.argsort(keys)
    return keys[order], np.array([*terms.values(), *beginnings.values()], np.int32)[order]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Labelled examples under exact cosine search, and the calibration of their votes."""

    def __init__(self, ids: list[int], labels: list[int], terms: list[tuple[np.ndarray, np.ndarray]]):
        n = len(ids)
        self.ids, self.labels = np.array(ids, np.int64), np.array(labels, np.int64)
        #: Share of the label, the score of a text that no example resembles.
        self.share = (self.labels.sum() + 0.5) / (n + 1)
        self.slope, self.offset = 0.0, float(np.log(self.share / (1 - self.share)))
        keys = np.concatenate([k for k, _ in terms]) if n else np.empty(0, np.uint64)
        counts = np.concatenate([c for _, c in terms]) if n else np.empty(0, np.int32)
        row = np.repeat(np.arange(n), [len(k) for k, _ in terms])
        self.keys, term = np.unique(keys, return_inverse=True)
        texts_with = np.bincount(term, minlength=len(self.keys))
        links = self._links(texts_with, np.bincount(term, self.labels[row], minlength=len(self.keys)))
        kept = (self.keys % 2 == 0) | (links > 0)
        row, counts, term = row[kept[term]], counts[kept[term]], (np.cumsum(kept) - 1)[term[kept[term]]]
        self.keys, texts_with, links = self.keys[kept], texts_with[kept], links[kept]
        self.term_weights = np.log(1 + n / texts_with) * np.maximum(1, links * links)
        raw = (1 + np.log(counts)) * self.term_weights[term]
        weight = raw / np.sqrt(np.bincount(row, raw * raw, minlength=n))[row]

        # Examples with the same main term and the same most common one, which tells the
        # language, share a block, so few blocks look promising to a text.
        main, usual = np.zeros(n, np.int64), np.zeros(n, np.int64)
        by_weight, by_texts = np.argsort(weight, kind="stable"), np.argsort(texts_with[term], kind="stable")
        main[row[by_weight]] = np.where(links[term] > 0, term + 1, 0)[by_weight]
        usual[row[by_texts]] = term[by_texts]
        order = np.lexsort((self.ids, usual, main))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        self.ids, self.labels = self.ids[order], self.labels[order]
        self.blocks = -(-n // BLOCK)

        self.row_of = np.where(texts_with * COMMON > n, np.cumsum(texts_with * COMMON > n) - 1, -1)
        self.rows = np.zeros((self.row_of.max(initial=-1) + 1, self.blocks * BLOCK), np.float32)
        common = self.row_of[term] >= 0
        self.rows[self.row_of[term[common]], place[row[common]]] = weight[common]

        # Postings by term and place; a cell is the part of a term's postings in one block.
        row, term, weight = row[~common], term[~common], weight[~common]
        at = np.lexsort((place[row], term))
        self.places, self.weights = place[row][at].astype(np.int32), weight[at].astype(np.float32)
        cell = term[at] * max(self.blocks, 1) + self.places // BLOCK
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        self.cell_start = np.append(first, len(cell)).astype(np.int32)
        self.cell_block = (self.places[first] // BLOCK).astype(np.int32)
        self.cell_most = np.maximum.reduceat(self.weights, first) if len(first) else self.weights
        self.term_start = np.searchsorted(term[at][first], np.arange(len(self.keys) + 1)).astype(np.int32)

    def _links(self, texts_with: np.ndarray, labelled: np.ndarray) -> np.ndarray:
        """Standard deviations by which a term goes with the label (the root of G squared);
        0 where that may be chance, or where it goes with the other texts."""
        n, n_label = len(self.labels), self.labels.sum()
        if not 0 < n_label < n:
            return np.zeros(len(texts_with))
        total = np.zeros(len(texts_with))
        for seen, of, share in (
            (labelled, texts_with, n_label / n), (texts_with - labelled, texts_with, 1 - n_label / n),
            (n_label - labelled, n - texts_with, n_label / n),
            (n - n_label - texts_with + labelled, n - texts_with, 1 - n_label / n),
        ):
            total += np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(of * share, 1e-300)), 0)
        link = np.sqrt(np.maximum(2 * total, 0))
        return np.where((link >= MIN_LINK) & (labelled * n > texts_with * n_label), link, 0)

    def nearest(self, keys: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples, ties by place; fewer if
        fewer share a term. The cosine is over the terms that any example holds."""
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        if not known.any():
            return np.empty(0, np.int64), np.empty(0)
        term = at[known]
        query = (1 + np.log(counts[known])) * self.term_weights[term]
        query /= np.sqrt((query * query).sum())
        row = self.row_of[term]
        found = (query[row >= 0].astype(np.float32) @ self.rows[row[row >= 0]]).astype(float)
        starts, ends = self.term_start[term], self.term_start[term + 1]
        cells, offered = _ranges(starts, ends), np.repeat(query, ends - starts)
        block = self.cell_block[cells]
        bound = np.bincount(block, offered * self.cell_most[cells], minlength=self.blocks) + found.reshape(-1, BLOCK).max(1)

        opened = np.zeros(self.blocks, bool)
        opened[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        self._add(found, cells, offered, opened[block])
        more = (bound >= self._least(found.reshape(-1, BLOCK)[opened].ravel(), k)) & ~opened
        self._add(found, cells, offered, more[block])
        near = np.flatnonzero((found > 0) & (found >= self._least(found, k)))
        near = near[np.lexsort((near, -found[near].round(6)))][:k]
        return near, found[near]

    def _least(self, found: np.ndarray, k: int) -> float:
        """A little less than the ``k``-th best cosine, as weights are rounded."""
        return np.partition(found, -k)[-k] - 2e-6 if len(found) > k else 0.0

    def _add(self, found: np.ndarray, cells: np.ndarray, offered: np.ndarray, wanted: np.ndarray) -> None:
        """Adds what the wanted cells contribute to the cosines."""
        cells, offered = cells[wanted], offered[wanted]
        starts, ends = self.cell_start[cells], self.cell_start[cells + 1]
        postings = _ranges(starts, ends)
        found += np.bincount(self.places[postings], self.weights[postings] * np.repeat(offered, ends - starts), minlength=len(found))

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Share of the label among examples, each weighted by its cosine."""
        return float((cosines * self.labels[near]).sum() / cosines.sum())

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fits the logistic curve from votes to the share of the label (Platt scaling)."""
        n_label = labels.sum()
        if not 0 < n_label < len(labels):
            return
        want = np.where(labels == 1, (n_label + 1) / (n_label + 2), 1 / (len(labels) - n_label + 2))
        x = np.column_stack([votes, np.ones(len(votes))])

        def loss(w: np.ndarray) -> float:
            return float((np.logaddexp(0, x @ w) - want * (x @ w)).sum())

        w = np.array([0.0, self.offset])
        for _ in range(100):
            p = 1 / (1 + np.exp(-x @ w))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - want))
            while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
                step /= 2
            w = w - step
            if np.abs(step).max() < 1e-9:
                break
        if w[0] > 0:
            self.slope, self.offset = float(w[0]), float(w[1])

    def score(self, text: str, k: int) -> tuple[float, np.ndarray, np.ndarray]:
        """Calibrated score, and places and cosines of the examples that voted."""
        near, cosines = self.nearest(*terms_of(text), k)
        if not len(near):
            return float(self.share), near, cosines
        return float(1 / (1 + np.exp(-self.slope * self.vote(near, cosines) - self.offset))), near, cosines


def example_index(examples: DataFrame, k: int = 15, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index over about ``max_examples`` rows of ``doc_id, text, label``, picked by a hash of
    the id. Rows without a label teach nothing. Votes are calibrated on the examples
    themselves, each judged by the others."""
    given = examples.filter(F.col("label").isNotNull()).select("doc_id", "text", "label")
    share = min(1.0, max_examples / max(given.select("label").count(), 1))
    picked = given.filter(F.shiftrightunsigned(F.xxhash64("doc_id"), 1) <= min(int(share * 2**63), 2**63 - 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = [terms_of(text or "") for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "label": (batch["label"] == 1).astype("int32"),
                "terms": [keys.tobytes() for keys, _ in found], "counts": [counts.tobytes() for _, counts in found],
            })

    counted = staged(picked.mapInPandas(count, "doc_id bigint, label int, terms binary, counts binary"), "examples")

    def read(terms: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.int32)

    rows = counted.collect()
    index = ExampleIndex([r["doc_id"] for r in rows], [r["label"] for r in rows], [read(r["terms"], r["counts"]) for r in rows])
    shared = counted.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        for batch in batches:
            votes = []
            for doc_id, label, terms, counts in zip(batch["doc_id"], batch["label"], batch["terms"], batch["counts"]):
                near, cosines = found.nearest(*read(terms, counts), k + 1)
                others = found.ids[near] != doc_id
                if others.any():
                    votes.append((found.vote(near[others][:k], cosines[others][:k]), label))
            yield pd.DataFrame(votes, columns=["vote", "label"])

    judged = counted.repartition(16).mapInPandas(judge, "vote double, label int").collect()
    index.calibrate(np.array([r["vote"] for r in judged]), np.array([r["label"] for r in judged]))
    shared.unpersist()
    return index


def toxicity_scores(documents: DataFrame, examples: DataFrame, k: int = 15) -> DataFrame:
    """``doc_id, score, evidence`` of every text; evidence lists the nearest examples with
    their cosine and label.

    A text that shares no term with any example, an empty or null one too, has no evidence
    and the share of the label among all examples as its score. So has every text if the
    examples have labels of one kind, and without examples the score is 0.5. Repeated rows
    and ids stay, and an empty table gives an empty result."""
    index = documents.sparkSession.sparkContext.broadcast(example_index(examples, k))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = index.value
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                score, near, cosines = found.score(text, k)
                evidence = [
                    {"doc_id": i, "cosine": s, "label": label}
                    for i, s, label in zip(found.ids[near].tolist(), cosines.tolist(), found.labels[near].tolist())
                ]
                rows.append((doc_id, score, evidence))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "evidence"])

    schema = "doc_id bigint, score double, evidence array<struct<doc_id:bigint,cosine:double,label:int>>"
    return texts(documents).mapInPandas(run, schema)
