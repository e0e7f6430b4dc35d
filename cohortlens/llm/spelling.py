"""Spelling variants: words one letter apart, found through a trie of letter counts.

A word's path in the trie is how many letters it has of a first group of letters, of a
second one, and so on. One inserted letter adds one to a single count, and one replaced
letter moves one from a count to another. So a search from each word may follow, once
each, a count that is one higher (surplus) and one that is one lower (deficit). Words on
the paths it finds are then compared letter by letter.

The upper levels are searched in Spark: a word is sent along every path that it may
follow, level by level, until what meets at a node is small enough for one task, which
searches the levels below depth first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged, texts

#: The letters of each level, those that tell most words apart first; others share the last level.
LEVELS = ("e", "t", "a", "o", "n", "i", "h", "s", "r", "d", "l", "u", "c", "m", "w", "f", "g", "y", "p", "b", "v", "k", "jxqz", "é", "èêç")
DEPTH = len(LEVELS) + 1
#: Levels that every word is sent through, and the words that may meet at a node of a task.
FIRST_DEPTH = 3
NODE_WORDS = 60_000
#: Pieces of the search that are in memory at a time.
PIECE = 1 << 17
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

#: Spent so far: nothing, the surplus, or the deficit too. The surplus goes first, so that of
#: two words only one finds the other. Each step: before, after, difference of the count.
NOTHING, SURPLUS, BOTH = 0, 1, 2
STEPS = ((NOTHING, NOTHING, 0), (NOTHING, SURPLUS, 1), (SURPLUS, SURPLUS, 0), (SURPLUS, BOTH, -1), (BOTH, BOTH, 0))

_level_of = np.full(256, DEPTH - 1, np.uint8)
for _level, _letters in enumerate(LEVELS):
    _level_of[list(_letters.encode("latin-1"))] = _level


def word_counts(documents: DataFrame, min_length: int) -> DataFrame:
    """``word, n``: how often each run of at least ``min_length`` Latin letters occurs, A to Z
    in lower case. Tasks pass on counts, so a frequent word is a few rows, not many."""
    runs = re.compile(f"[a-z\u00c0-\u00ff]{{{min_length},}}").findall

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(runs(text.encode().lower().decode()))
                if len(found) >= COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts(documents).select("text").mapInPandas(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """The letters of many words, end to end."""

    def __init__(self, words: list[str]):
        raw = [w.encode("latin-1") for w in words]
        self.lengths = np.array([len(w) for w in raw], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(raw), np.uint8)

    def counts(self) -> np.ndarray:
        """For each word, its letters of each level. Counts 256 apart look alike, which only
        costs a comparison."""
        row = np.repeat(np.arange(len(self.lengths)), self.lengths)
        found = np.bincount(row * DEPTH + _level_of[self.flat], minlength=len(self.lengths) * DEPTH)
        return found.reshape(-1, DEPTH).astype(np.uint8)

    def ends(self, n: int, last: bool) -> np.ndarray:
        """The first or last ``n`` letters of each word as a number."""
        at = self.starts + (self.lengths - n if last else 0)
        out = np.zeros(len(at), np.int64)
        for i in range(n):
            out = out * 256 + self.flat[at + i]
        return out

    def apart_by_one(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a[i]`` and ``b[i]``, the second as long or one longer, differ by exactly one letter:
        what they share at both ends is all but that letter."""
        out = np.zeros(len(a), bool)
        order = np.argsort(self.lengths[a], kind="stable")
        done = 0
        while done < len(order):
            # Words of like length are compared together, so a long one does not widen the rest.
            width = int(self.lengths[a[order[min(done + 4095, len(order) - 1)]]])
            own = order[done : done + max(1, min(4096, PIECE * 64 // max(width, 1)))]
            done += len(own)
            x, y = a[own], b[own]
            length, more = self.lengths[x], self.lengths[y] - self.lengths[x]
            width = int(length.max())
            place = np.arange(width)
            inside = place < length[:, None]
            letters = self.flat[np.where(inside, self.starts[x][:, None] + place, 0)]
            ahead = self.flat[np.where(inside, self.starts[y][:, None] + place, 0)]
            behind = self.flat[np.where(inside, self.starts[y][:, None] + more[:, None] + place, 0)]
            first = np.where(inside & (letters != ahead), place, width).min(1, initial=width)
            final = np.where(inside & (letters != behind), place, -1).max(1, initial=-1)
            same = np.minimum(first, length) + length - 1 - final
            out[own] = np.where(more == 0, (first == final), same >= length)
        return out


def _classes(levels: np.ndarray, start: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A trie over rows of counts: for each level the sorted keys of its nodes (parent and
    count), and for each row its leaf."""
    node, keys = start.astype(np.int64), []
    for count in levels.T:
        found, node = np.unique(node * 256 + count, return_inverse=True)
        keys.append(found)
    return keys, node


def _leaves(keys: list[np.ndarray], levels: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Depth-first search of a trie for all rows of ``levels`` at once: pieces of row, leaf
    and what was spent on the way."""
    stack = [(0, np.arange(len(levels)), np.zeros(len(levels), np.int64), spent)]
    while stack:
        level, row, node, spent = stack.pop()
        if level == len(keys):
            yield row, node, spent
            continue
        after = []
        for before, then, more in STEPS:
            own = spent == before
            count = levels[row[own], level].astype(np.int64) + more
            key = node[own] * 256 + (count & 255)
            at = np.minimum(np.searchsorted(keys[level], key), len(keys[level]) - 1)
            hit = keys[level][at] == key
            after.append((row[own][hit], at[hit], np.full(hit.sum(), then, np.int8)))
        row, node, spent = (np.concatenate(x) for x in zip(*after))
        stack += [(level + 1, row[i : i + PIECE], node[i : i + PIECE], spent[i : i + PIECE]) for i in range(0, len(row), PIECE)]


def _expanded(low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pieces of ``i, place`` for every place from ``low[i]`` up to ``high[i]``."""
    ends = np.cumsum(high - low)
    done = 0
    while done < len(ends):
        before = ends[done - 1] if done else 0
        until = max(int(np.searchsorted(ends, before + PIECE, "right")), done + 1)
        n = (high - low)[done:until]
        i = np.repeat(np.arange(done, until), n)
        yield i, low[i] + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        done = until


def near_pairs(letters: Letters, spent: np.ndarray, depth: int, end: int, sides: tuple[bool, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pieces of ``a, b``: each pair of words once that are one letter apart, of which ``b`` is
    at home at this node (it spent nothing to get here).

    Within a leaf, only words are compared that share their first or last ``end`` letters."""
    home = np.flatnonzero(spent == NOTHING)
    if not len(home):
        return
    levels = letters.counts()[:, depth:]
    keys, leaf = _classes(levels[home], np.zeros(len(home)))
    # Words with equal counts search as one.
    _, kind = _classes(levels, spent)
    by_kind = np.argsort(kind, kind="stable")
    kind_low = np.searchsorted(kind[by_kind], np.arange(kind.max() + 2))
    asking = by_kind[kind_low[:-1]]
    codes = {last: letters.ends(end, last) for last in (False, True)}
    places = {last: np.argsort(leaf << 24 | codes[last][home], kind="stable") for last in sides}
    sorted_keys = {last: (leaf << 24 | codes[last][home])[places[last]] for last in sides}
    for kinds, at, then in _leaves(keys, levels[asking], spent[asking]):
        for i, place in _expanded(kind_low[kinds], kind_low[kinds + 1]):
            word, node, end_state = by_kind[place], at[i], then[i]
            for last in sides:
                key = node << 24 | codes[last][word]
                low = np.searchsorted(sorted_keys[last], key)
                for j, spot in _expanded(low, np.searchsorted(sorted_keys[last], key, "right")):
                    a, b = word[j], home[places[last][spot]]
                    more = letters.lengths[b] - letters.lengths[a]
                    fits = ((end_state[j] != NOTHING) | (a < b)) & (more >= 0) & (more <= 1)
                    if last:
                        fits &= codes[False][a] != codes[False][b]
                    a, b = a[fits], b[fits]
                    near = letters.apart_by_one(a, b)
                    yield a[near], b[near]


def _nearest(node: pd.DataFrame, end: int) -> pd.DataFrame:
    """For each word of a node with near words there: how many, and the most frequent."""
    node = node.sort_values("word", ignore_index=True)
    depth, side = int(node["depth"].iloc[0]), node["node"].iloc[0][DEPTH:][:1]
    sides = (False, True) if not side else (side == b">",)
    found = list(near_pairs(Letters(node["word"].tolist()), node["spent"].to_numpy(), min(depth, DEPTH), end, sides))
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *map(np.stack, found)], axis=1)
    own, other = np.concatenate([pairs, pairs[::-1]], axis=1)
    n = node["n"].to_numpy()
    order = np.lexsort((other, -n[other], own))
    own, other = own[order], other[order]
    word, first, n_near = np.unique(own, return_index=True, return_counts=True)
    words = node["word"].to_numpy()
    return pd.DataFrame({"word": words[word], "n_near": n_near, "form": words[other[first]], "form_n": n[other[first]]})


def _sent_on(rows: DataFrame, depth: int, until: int, end: int) -> DataFrame:
    """Every word at every node of level ``until`` that its search reaches from where it is.

    Below the last level, words go on by their first and by their last letters."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            letters = Letters(batch["word"].tolist())
            if depth == DEPTH:
                for last in (False, True):
                    mark = b">" if last else b"<"
                    yield batch.assign(node=[x + mark + int(c).to_bytes(3) for x, c in zip(batch["node"], letters.ends(end, last))])
                continue
            counts = letters.counts()
            row, spent = np.arange(len(batch)), batch["spent"].to_numpy()
            path = np.zeros((len(batch), 0), np.uint8)
            for level in range(depth, until):
                after = []
                for before, then, more in STEPS:
                    own = np.flatnonzero(spent == before)
                    count = counts[row[own], level].astype(np.int64) + more
                    own, count = own[count >= 0], count[count >= 0]
                    after.append((row[own], np.full(len(own), then, np.int8), np.column_stack([path[own], (count & 255).astype(np.uint8)])))
                row, spent, path = (np.concatenate(x) for x in zip(*after))
            sent = batch.iloc[row]
            yield sent.assign(spent=spent, node=[x + y.tobytes() for x, y in zip(sent["node"], path)])

    return rows.mapInPandas(run, rows.schema)


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``word, n_near, form, form_n`` for every word of ``word, n`` that has near words: their
    number, and the most frequent of them (of equals the first in order)."""
    end = min(3, min_length // 2)
    start = words.select("word", "n", F.lit(NOTHING).cast("tinyint").alias("spent"), F.lit(b"").alias("node"))
    depth, rows, ready = FIRST_DEPTH, staged(_sent_on(start, 0, FIRST_DEPTH, end), "word-paths"), []
    while depth <= DEPTH:
        full = staged(
            rows.groupBy("node").agg(F.count("*").alias("n"), F.count_if(F.col("spent") == NOTHING).alias("home"))
            .filter((F.col("n") > NODE_WORDS) & (F.col("home") > 0)).select("node"), "full-nodes",
        )
        if full.isEmpty():
            break
        ready.append(rows.join(full, "node", "left_anti").withColumn("depth", F.lit(depth)))
        rows = staged(_sent_on(rows.join(full, "node", "left_semi").select(*rows.columns), depth, depth + 1, end), "word-paths")
        depth += 1
    meeting = rows.withColumn("depth", F.lit(depth))
    for part in ready:
        meeting = meeting.unionByName(part)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (
        meeting.groupBy("depth", "node")
        .applyInPandas(lambda node: _nearest(node, end), "word string, n_near bigint, form string, form_n bigint")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last of the forms that lead on from each word of ``word, form``.

    Each round doubles the steps taken; forms grow in frequency, so none leads back."""
    current = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        on = current.select(F.col("word").alias("from"), F.col("root").alias("to"))
        stepped = staged(
            current.join(on, F.col("root") == F.col("from"), "left")
            .select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved")), "word-roots",
        )
        current = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            return current


def spelling_forms(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: for every word of the texts its usual spelling.

    Words are runs of at least ``min_length`` Latin letters, A to Z in lower case, that occur
    ``min_count`` times or more. ``form`` is the most frequent word one inserted, deleted or
    replaced letter away (of equals the first in order), if it is ``ratio`` times as frequent;
    ``root`` follows forms to the last one and is the word itself if it has none. Null and
    empty texts have no words; repeated rows count again; other columns are not read; an empty
    table gives no rows."""
    words = staged(word_counts(documents, min_length).filter(F.col("n") >= min_count), "words")
    usual = F.col("form_n") >= ratio * F.col("n")
    found = staged(
        words.join(near_words(words, min_length), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"),
        ), "word-forms",
    )
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
