"""Benchmark items that documents contain, word for word or nearly so.

Windows of a document, each as long as the item it may hold, get a 64-bit fingerprint
whose bits vote over the window's shingles, so that similar windows differ in few bits.
An index over four blocks of the items' fingerprints yields every item within the
radius; the exact similarity of the shingles, each weighted by its occurrences, decides.

A window that matches an item best can be moved to start at a shingle of that item
without losing similarity, so windows start only where such a shingle is.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

WORDS = 5
#: Fingerprints that differ in up to so many of 64 bits are candidates: two standard
#: deviations beyond what shingle sets of a similarity of 0.8 differ by on average.
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
#: Bits of the filter of item shingles that every task gets.
FILTER_BITS = 1 << 20
#: One bit in each sixteen, to count four bits of a hash at once.
LANES = 0x0001000100010001


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, by letters and digits alone; of fewer words, of all."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")

    def runs(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WORDS)]))

    # The words pass through a one-element array, so that they are made once per text.
    return F.transform(F.array(words), lambda found: F.when(F.size(found) >= WORDS, runs(found))
                       .when(F.size(found) > 0, F.array(F.xxhash64(F.array_join(found, " "))))
                       .otherwise(F.array().cast("array<bigint>")))[0]


def _fingerprint(shingles: Column) -> Column:
    """Bit b is set if it is set in more than half of the shingles."""
    counts = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda k: F.aggregate(
        shingles, F.lit(0).cast("bigint"),
        lambda total, h: total + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(LANES)),
    ))

    def vote(bits: Column, x: Column) -> Column:
        for lane in range(4):
            count = F.shiftrightunsigned(x["count"], 16 * lane).bitwiseAND(F.lit(0xFFFF))
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), x["k"] + 16 * lane)
            bits = bits.bitwiseOR(F.when(count * 2 > F.size(shingles), bit).otherwise(F.lit(0).cast("bigint")))
        return bits

    numbered = F.transform(counts, lambda c, k: F.struct(c.alias("count"), k.alias("k")))
    return F.aggregate(numbered, F.lit(0).cast("bigint"), vote)


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity, a shingle's weight being how often it occurs."""
    def times(shingles: Column, one: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == one))

    once = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    common = F.array_intersect(a, b)
    shared = F.when(once, F.size(common)).otherwise(
        F.aggregate(common, F.lit(0), lambda total, h: total + F.least(times(a, h), times(b, h)))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def _block(fingerprint: Column, i: int) -> Column:
    return F.shiftrightunsigned(fingerprint, BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")


def _filter_bits(shingles: DataFrame) -> Column:
    """A constant array of bits, one set for each shingle; false hits cost time, not results."""
    place = F.col("shingle").bitwiseAND(FILTER_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("shingle").bitwiseAND(63).cast("int"))
    rows = shingles.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    bits = [0] * (FILTER_BITS // 64)
    for row in rows:
        bits[row["word"]] = row["bits"]
    return F.from_json(F.lit(json.dumps(bits)), "array<bigint>")


def contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: the window of each document most
    similar to each item that it holds, where that is ``least`` or more.

    Documents without such a window are not listed. Null and empty texts hold nothing and, as
    items, are held by nothing. Repeated documents count once; other columns are not read."""
    items = staged(
        benchmark.select("item_id", _shingles(F.col("text")).alias("item")).filter(F.size("item") > 0)
        .withColumn("length", F.size("item")).withColumn("item_print", _fingerprint(F.col("item"))),
        "benchmark-items",
    )
    shingles = items.select(F.explode("item").alias("shingle"), "length").distinct()
    sizes = items.agg(F.min("length").alias("least"), F.max("length").alias("most")).first()
    longest, fewest = sizes["most"] or 1, int(least * (sizes["least"] or 1))
    bits = _filter_bits(shingles)

    def known(h: Column) -> Column:
        word = F.get(bits, F.shiftright(h.bitwiseAND(FILTER_BITS - 1), 6).cast("int"))
        return F.call_function("shiftrightunsigned", word, h.bitwiseAND(63).cast("int")).bitwiseAND(F.lit(1)) == 1

    # One pass over all texts leaves the places where an item's shingle may begin a window.
    found = F.transform(F.array(_shingles(F.col("text"))), lambda all_: F.transform(
        F.filter(F.transform(all_, lambda h, i: F.when(known(h), i)), lambda i: i.isNotNull()),
        lambda i: F.struct(i.alias("first_word"), F.slice(all_, i + 1, F.lit(longest)).alias("ahead")),
    ))[0]
    starts = (
        documents.filter(F.col("text").isNotNull()).select("doc_id", found.alias("found"))
        .filter(F.size("found") >= max(fewest, 1)).select("doc_id", F.explode("found").alias("at"))
        .select("doc_id", "at.first_word", "at.ahead", F.get("at.ahead", F.lit(0)).alias("shingle"))
    )
    windows = staged(
        starts.join(shingles, "shingle")
        .select("doc_id", "first_word", "length", F.slice("ahead", F.lit(1), F.col("length")).alias("window"))
        # Too few known shingles cannot reach the similarity.
        .filter(F.size(F.filter("window", known)) >= F.col("length") * least)
        .withColumn("window_print", _fingerprint(F.col("window"))),
        "document-windows",
    )
    # Of 64 bits in four blocks, some block differs in a quarter of the radius at most.
    flips = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda m: F.bit_count(m) <= RADIUS // BLOCKS)
    item_blocks = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), _block(F.col("item_print"), i).alias("value")) for i in range(BLOCKS)
    ]))
    index = (
        items.select("item_id", "length", "item_print", "item", item_blocks.alias("own"))
        .select("item_id", "length", "own.block", F.col("own.value").alias("value"), F.explode(flips).alias("flip"))
        .select("item_id", "length", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    )
    window_blocks = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), _block(F.col("window_print"), i).alias("value")) for i in range(BLOCKS)
    ]))
    # Equal windows, as copies bring them, are looked up once.
    prints = windows.select("length", "window_print").distinct()
    near = (
        prints.select("length", "window_print", window_blocks.alias("own"))
        .select("length", "window_print", "own.block", "own.value")
        .join(index, ["length", "block", "value"]).select("length", "window_print", "item_id").distinct()
        .join(items, ["item_id", "length"])
        .filter(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    )
    similarity = _similarity(F.col("window"), F.col("item"))
    return (
        windows.join(near, ["length", "window_print"]).withColumn("similarity", similarity)
        .filter(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "length")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"),
                (F.col("best.length") + WORDS - 1).alias("n_words"))
    )
