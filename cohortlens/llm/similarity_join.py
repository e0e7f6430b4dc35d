"""Documents whose sets of word shingles are nearly equal, and the groups they form.

Shingles are ordered from rare to frequent. Two sets that are similar enough share at
least n shingles among the first few of each, however n is chosen, if those few grow
with n. Each document looks further, and asks for more matches, where its shingles
would otherwise bring many candidates. Candidates that hang together are then compared
exactly, in blocks of bounded size. Documents that share only very frequent shingles are
candidates if a whole part of their sets is equal, and short sketches of the sets split
clusters that are still large, so that texts travel to few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.staging import join_side, slices, staged, texts

#: Counters that estimate how many documents hold a shingle; one byte each reaches the tasks.
COUNTERS = 1 << 19
#: A filter says which ids or shingles may matter; most others are not shuffled. It has so many
#: bits per value, but never more than the second number (16 MB): beyond, it lets more through.
BITS_PER_VALUE = 16
MOST_BITS = 1 << 27
#: The most matches a document may ask for.
MOST_MATCHES = 4
#: Comparing two sets costs about so many looks at a candidate.
COMPARE_COST = 20
#: Shingles that more documents have among their first ones do not pair them; equal parts do.
FREQUENT = 128
#: Documents and shingles of half a block.
BLOCK_DOCUMENTS = 400
BLOCK_SHINGLES = 400_000
#: Documents of half a block of sketches, and the bits of a sketch.
BLOCK_SKETCHES = 1500
SKETCH_BITS = 1024

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words, A to Z in lower case;
    of a shorter text, its whole sequence as one; of a text without words, none."""
    raw = np.frombuffer(text.encode().lower(), np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    if not len(edge):
        return np.zeros(0, np.uint64)
    start, end = edge[::2], edge[1::2]
    # A word's hash is a polynomial of its bytes, taken from running sums over the text.
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _power("up", _BASE, len(raw)), out=sums[1:])
    down = _power("down", pow(_BASE, -1, 1 << 64), len(raw))
    word = _mixed((sums[end] - sums[start]) * down[start])
    run = min(words, len(word))
    whole = np.full(len(word) - run + 1, run, np.uint64)
    for i in range(run):
        whole = _mixed(whole * np.uint64(_BASE) + word[i : len(word) - run + 1 + i])
    return np.unique(whole)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1)


def _filter_of(values: DataFrame) -> np.ndarray:
    """A bit for every value of a column of distinct numbers."""
    bits = 1 << 12
    while bits < min(BITS_PER_VALUE * values.count(), MOST_BITS):
        bits *= 2
    value = F.col(values.columns[0])
    word, bit = F.shiftright(value.bitwiseAND(bits - 1), 6).cast("int"), value.bitwiseAND(63).cast("int")
    found = (
        values.select(word.alias("word"), bit.alias("bit")).groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    )
    words = np.zeros(bits // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def _may_hold(words: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values.astype(np.int64) & (len(words) * 64 - 1)
    return (words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def _frequency_classes(given: DataFrame, words: int) -> np.ndarray:
    """For each counter, how far it exceeds a usual one, in half powers of two."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            found = [_counter(shingle_set(text, words)) for text in batch["text"]]
            total += np.bincount(np.concatenate(found), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"counter": at, "n": total[at]})

    counts = staged(
        given.select("text").mapInPandas(run, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")),
        "shingle-counts",
    )
    usual = (counts.agg(F.sum("n")).first()[0] or 0) / COUNTERS
    # What rare shingles add up to in a counter varies by about the root of it.
    noise = 4 + 3 * usual**0.5
    above = F.floor(1 + 2 * F.log2((F.col("n") - usual) / noise)).cast("int")
    classes = np.zeros(COUNTERS, np.uint8)
    for row in counts.filter(F.col("n") >= usual + noise).select("counter", above.alias("above")).toLocalIterator():
        classes[row["counter"]] = row["above"]
    return classes


def _described(given: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, key_a, key_b, first``: size and 128-bit key of each set, and its
    rarest shingles in order, as many as the largest number of matches needs."""
    classes = given.sparkSession.sparkContext.broadcast(_frequency_classes(given, words))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, words)
                n = len(found)
                order = (classes.value[_counter(found)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                take = min(n, n - -(-n * percent // 100) + MOST_MATCHES)
                part = np.argpartition(order, take - 1)[:take] if take < n else np.arange(n)
                part = part[np.argsort(order[part], kind="stable")]
                key = [int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (found, _mixed(found))]
                rows.append((doc_id, n, *key, found[part].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "key_a", "key_b", "first"])

    schema = "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, first array<bigint>"
    return staged(given.mapInPandas(run, schema), "shingle-sets")


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of parts of a set, of which two similar but unequal sets share at least one.

    Sets of up to ``top`` shingles that are similar differ in a bounded number of them. With one
    part more than that, one is equal in both; with some to spare, each set can leave out as
    many of its smallest parts, which say little."""
    n, top, keys = len(shingles), 1, [np.zeros(0, np.uint64)]
    largest = n * 100 // percent
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_mixed(shingles), out=sums[1:])
    while percent < 100:
        if top >= n and (differing := 2 * top * (100 - percent) // (100 + percent)):
            spare = 1 + differing // 4
            parts = differing + 1 + spare
            inner = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            edge = np.concatenate([[0], np.searchsorted(shingles, inner), [n]])
            part = sums[edge[1:]] - sums[edge[:-1]]
            kept = np.lexsort((part, np.diff(edge)))[spare:]
            keys.append(_mixed(part[kept] + _mixed(kept.astype(np.uint64) + np.uint64(top << 24))))
        if top >= largest:
            break
        top = top * 100 // percent + 1
    return np.concatenate(keys)


def _links_by_parts(given: DataFrame, wanted: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: ties the ``wanted`` documents (``node``) that share an equal part of their sets."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [part_keys(shingle_set(text, words), percent).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "keys": keys})

    parts = staged(_likely(given, wanted).mapInPandas(run, "doc_id bigint, keys array<bigint>"), "set-parts")
    held = staged(
        parts.select("doc_id", F.explode("keys").alias("key")).groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("hub")).filter("holders > 1").select("key", "hub"),
        "shared-parts",
    )
    shared = held.sparkSession.sparkContext.broadcast(_filter_of(held.select("key")))

    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = [x[_may_hold(shared.value, x)] for x in batch["keys"]]
                yield pd.DataFrame({"a": np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in keys]), "key": np.concatenate(keys)})

    return parts.mapInPandas(postings, "a bigint, key bigint").join(join_side(held), "key").select("a", F.col("hub").alias("b")).distinct()


def _candidate_links(given: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links between documents such that similar ones hang together."""
    shingle = F.explode("first").alias("shingle")
    held = staged(
        sets.select("doc_id", shingle).groupBy("shingle")
        .agg(F.count("*").alias("holders")).filter("holders > 1"),
        "shared-shingles",
    )
    wanted = sets.sparkSession.sparkContext.broadcast(_filter_of(held.select("shingle")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = [np.flatnonzero(_may_hold(wanted.value, first)) for first in batch["first"]]
                found = batch.loc[np.repeat(batch.index, [len(x) for x in at]), ["doc_id", "n_shingles"]]
                n = found["n_shingles"].to_numpy()
                needed, place = -(-n * percent // 100), np.concatenate(at)
                yield found.assign(
                    needed=needed, matches=np.maximum(1, place + 1 - (n - needed)),
                    shingle=np.concatenate([first[x] for first, x in zip(batch["first"], at)]),
                )

    postings = sets.select("doc_id", "n_shingles", "first").mapInPandas(
        run, "doc_id bigint, n_shingles bigint, needed int, matches int, shingle bigint"
    )
    shared = staged(postings.join(join_side(held), "shingle"), "postings")
    n_shared = shared.count()
    frequent = staged(shared.filter(F.col("holders") > FREQUENT).select(F.col("doc_id").alias("node")).distinct(), "frequent")

    rare = shared.filter(F.col("holders") <= FREQUENT)
    looks = [F.sum(F.when(F.col("matches") <= m, F.col("holders") - 1).otherwise(0)) for m in range(1, MOST_MATCHES + 1)]
    costs = F.array(*[
        F.struct((s * (1 + COMPARE_COST / m)).alias("cost"), F.lit(m).alias("asked")) for m, s in enumerate(looks, 1)
    ])
    # A set of few shingles cannot share more than it must.
    asked = rare.groupBy("doc_id").agg(F.least(F.array_min(costs)["asked"], F.min("needed")).alias("asked"))
    rare = rare.join(join_side(asked, n_shared), "doc_id").filter("matches <= asked").select("shingle", "doc_id", "n_shingles", "matches", "asked")
    x, y = rare.alias("x"), rare.alias("y")
    asked_of_both = F.least("x.asked", "y.asked")
    pairs = (
        x.join(join_side(y, n_shared), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id"))
               & (F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * percent)
               & (F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * percent)
               & (F.greatest("x.matches", "y.matches") <= asked_of_both))
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .agg(F.count("*").alias("n"), F.first(asked_of_both).alias("asked"))
        .filter("n >= asked")
    )
    links = pairs.select("a", "b")
    return links if frequent.isEmpty() else links.unionByName(_links_by_parts(given, frequent, words, percent))


def similar_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a block, the first one that it hangs together with by similarity."""
    sizes = np.array([len(s) for s in sets])
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.full(len(counts), -1)
    column[counts > 1] = np.arange((counts > 1).sum())
    row, column = np.repeat(np.arange(len(sets)), sizes), column[inverse]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, (low, low + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[part], column[part] - low] = 1
        shared += held @ held.T
    both = sizes[:, None] + sizes[None] - shared
    return _first_linked(100 * shared.astype(np.int64) >= percent * both.astype(np.int64))


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first one that it hangs together with."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(linked), dtype=np.int32)
    while True:
        least = np.where(linked, label[None], np.int32(len(linked))).min(1)
        if (least == label).all():
            return label
        label = least


def set_sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit. Two sketches differ in no more
    bits than there are shingles in just one of the sets."""
    place = (shingles >> np.uint64(20)).astype(np.int64) & (SKETCH_BITS - 1)
    return np.packbits((np.bincount(place, minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def maybe_similar_in_block(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Like ``similar_in_block``, but links all sets that may be similar by their sketches."""
    bits = np.unpackbits(np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1), axis=1)
    signs = 1 - 2 * bits.astype(np.float32)
    differing = (SKETCH_BITS - signs @ signs.T) / 2
    x, y = sizes[:, None].astype(float), sizes[None].astype(float)
    # Large sets differ in more shingles than there are bits, but only from sets of other sizes.
    near = (100 * x >= percent * y) & (100 * y >= percent * x)
    return _first_linked(near & (differing * (100 + percent) <= (100 - percent) * (x + y)))


def _members(links: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component, n_shingles``: the documents that hang together by ``links``."""
    clusters = components(links)
    hubs = clusters.select(F.col("component").alias("node"), "component").distinct()
    return staged(
        join_side(clusters.unionByName(hubs), 2 * clusters.count())
        .join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "candidates"
    )


def _dealt(members: DataFrame, documents: int, shingles: int) -> DataFrame:
    """``node, component, blocks``: a cluster beyond a block is dealt to parts, and each pair of
    parts meets in a block."""
    n_clusters = members.count()
    parts = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / documents, F.sum("n_shingles") / shingles)).cast("int").alias("parts")
    )
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.col("other")
    return (
        members.join(join_side(parts, n_clusters), "component").select("node", "component", "parts", part.alias("part"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .filter((other != F.col("part")) | (F.col("parts") == 1))
        .groupBy("node", "component").agg(F.collect_list(F.struct(
            F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))).alias("blocks"))
    )


def _likely(given: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of all members, and few others."""
    wanted = given.sparkSession.sparkContext.broadcast(_filter_of(members.select("node")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield batch[_may_hold(wanted.value, batch["doc_id"].to_numpy())]

    return given.mapInPandas(run, given.schema)


def _split_clusters(given: DataFrame, sets: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``members`` with each cluster that is too large for a block split by sketches, which are
    far smaller than texts. No two similar documents are parted."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK_DOCUMENTS)
    large = staged(members.join(join_side(sizes.select("component"), members.count()), "component", "left_semi"), "large-clusters")
    if large.isEmpty():
        return members

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(x) for x in found], "sketch": [set_sketch(x) for x in found]})

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["node"].to_numpy()
        first = maybe_similar_in_block(list(block["sketch"]), block["n"].to_numpy(), percent)
        linked = np.flatnonzero(first != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    dealt = _dealt(large, BLOCK_SKETCHES, 1 << 62)
    links = (
        _likely(given, large).mapInPandas(sketch, "doc_id bigint, n bigint, sketch binary")
        .join(join_side(dealt, large.count()), F.col("doc_id") == F.col("node"))
        .select("node", "component", "n", "sketch", F.explode("blocks").alias("block"))
        .groupBy("component", "block.low", "block.high").applyInPandas(compare, "a bigint, b bigint")
    )
    small = members.join(join_side(large.select("node"), large.count()), "node", "left_anti")
    return staged(small.unionByName(_members(links, sets)), "split-clusters")


def _verified_links(given: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links of truly similar documents, enough to connect each group."""
    members = _split_clusters(given, sets, _members(_candidate_links(given, sets, words, percent), sets), words, percent)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("node")
        ids = block["node"].to_numpy()
        first = similar_in_block([shingle_set(text, words) for text in block["text"]], percent)
        linked = np.flatnonzero(first != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    # Texts travel rather than their sets, which are larger.
    return (
        _likely(given, members)
        .join(join_side(_dealt(members, BLOCK_DOCUMENTS, BLOCK_SHINGLES), members.count()), F.col("doc_id") == F.col("node"))
        .select("node", "component", "text", F.explode("blocks").alias("block"))
        .groupBy("component", "block.low", "block.high").applyInPandas(compare, "a bigint, b bigint")
    )


def similar_documents(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id``: two documents link when the sets of their shingles
    share at least ``percent`` of all shingles of both; ``component_id`` is the smallest
    document reachable by links, itself included.

    Equal sets are joined first and compared as one. Documents without words, null texts too,
    have no shingles and link with nothing. ``doc_id`` must be unique; other columns are not
    read; an empty table gives no rows."""
    given = texts(documents)
    described = _described(given, words, percent)
    keys = ["n_shingles", "key_a", "key_b"]
    filled = described.filter("n_shingles > 0")
    # Tasks keep one of the equal sets that they hold, so a large group of copies hardly travels.
    least = F.min(F.struct("doc_id", "first")).alias("least")
    distinct = staged(filled.groupBy(*keys).agg(least).select("least.*", *keys), "distinct-sets")
    placed = staged(
        filled.select("doc_id", *keys).join(join_side(distinct.select(*keys, F.col("doc_id").alias("first_id"))), keys)
        .select("doc_id", "n_shingles", "first_id"), "equal-sets",
    )
    groups = components(_verified_links(given, distinct, words, percent))
    return (
        placed.join(join_side(groups), F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
        .unionByName(described.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )
