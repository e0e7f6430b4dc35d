"""Removal of boilerplate: lines that many sites show in texts unlike each other.

The spread of a line is the number of distinct sites that show it. HyperLogLog sketches
per line hash single out the few lines that may spread far enough, and the sketches of
parts of the corpus merge by aggregation. Those lines alone are then counted exactly.

Copies of one document also carry their lines to many sites, and small edits make each
copy a text of its own. So texts that are near copies count once, however many there are:
text that merely was copied stays whole for a near-duplicate search to judge.

Short pages under one long footer look like near copies too. So a text that is mostly
widespread lines is compared by what else it holds, unless that is a line of the others
with an edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.similarity_join import similar_documents
from cohortlens.llm.staging import join_side, staged

#: log2 of the buckets of a sketch; the relative standard error is 2.6 percent.
SKETCH_BITS = 10
#: Estimates may fall short of a limit by this part and still be counted exactly: six standard errors.
BAND = 0.16
#: Near copies share this percentage of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80
BLANK = " \t\r\f\v"
#: From this share of widespread lines on, two texts can be near copies by those lines alone.
MOSTLY = 0.75


def _line_key(line: Column) -> Column:
    """A 64-bit key of a line, outer white space aside; null for a blank one."""
    bare = F.btrim(line, F.lit(BLANK))
    return F.when(bare != "", F.xxhash64(bare))


def _line_keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), _line_key)


def _shown_lines(documents: DataFrame, site_col: str) -> DataFrame:
    """``line_key, line_chars, site, text_key, text_chars``: the distinct lines of every document
    that are not blank."""
    line = F.transform(F.split("text", "\n", -1), lambda x: F.struct(_line_key(x).alias("line_key"), F.length(x).alias("line_chars")))
    return documents.select(
        F.explode(F.array_distinct(line)).alias("line"),
        F.coalesce(F.col(f"`{site_col}`").cast("string"), F.lit("")).alias("site"),
        F.xxhash64("text").alias("text_key"), F.length("text").alias("text_chars"),
    ).select("line.*", "site", "text_key", "text_chars").filter("line_key is not null")


def _runs(words: Column) -> Column:
    """Keys of all runs of three words; of fewer words, of all of them."""
    last = F.greatest(F.size(words) - 2, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(3))))


def _own_parts(held: DataFrame, holders: DataFrame, n_places: int) -> DataFrame:
    """``own_id, own_key``: for texts that are mostly widespread lines, a key of the rest, if it is new.

    It is not if half of its runs of words stand in widespread lines, as in a copy with an edit."""
    mostly = (
        holders.groupBy(F.col("text_key").alias("own_id"))
        .agg(F.collect_set("line_key").alias("keys"), (F.sum("line_chars") >= MOSTLY * F.first("text_chars")).alias("mostly"))
        .filter("mostly").select("own_id", "keys")
    )
    lines = staged(
        held.join(join_side(mostly, n_places), F.col("doc_id") == F.col("own_id"))
        .select("own_id", "keys", F.filter(F.split("text", "\n", -1), lambda x: _line_key(x).isNotNull()).alias("lines"))
        .select("own_id", "lines", F.filter("lines", lambda x: ~F.array_contains("keys", _line_key(x))).alias("rest")),
        "mostly-shared-texts",
    )
    shared = lines.select(F.explode(F.array_except("lines", "rest")).alias("line")).distinct()
    known = staged(shared.select(F.explode(_runs(F.split("line", r"\s+"))).alias("run")).distinct(), "known-runs")
    known = join_side(known).withColumn("known", F.lit(1))
    own = lines.filter(F.size("rest") > 0).select("own_id", F.array_join("rest", "\n").alias("own"))
    runs = own.select("own_id", F.xxhash64("own").alias("own_key"), F.explode(_runs(F.split("own", r"\s+"))).alias("run"))
    return (
        runs.join(known, "run", "left").groupBy("own_id", "own_key").agg((F.count("known") * 2 < F.count("*")).alias("new"))
        .filter("new").select("own_id", "own_key")
    )


def widespread_lines(documents: DataFrame, site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """``line_key, n_sites``: lines on at least ``min_sites`` distinct sites, and in as many
    texts of which none is a near copy of another.

    Blank lines and null texts never count; a null site counts as one site."""
    return _spread_and_places(documents, site_col, min_sites)[0]


def _spread_and_places(documents: DataFrame, site_col: str, min_sites: int) -> tuple[DataFrame, DataFrame]:
    """The widespread lines, and a table of the texts that hold them, among other lines."""
    shown = _shown_lines(documents, site_col)
    likely = (
        shown.groupBy("line_key")
        .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.hll_sketch_agg("text_key", SKETCH_BITS).alias("texts"))
        .filter(F.least(F.hll_sketch_estimate("sites"), F.hll_sketch_estimate("texts")) >= min_sites * (1 - BAND))
        .select("line_key")
    )
    places = staged(shown.join(join_side(staged(likely, "likely-lines")), "line_key").distinct(), "line-places")
    n_places = places.count()
    # One row per line and site, or line and group, then per line: no line's places meet in one task.
    spread = staged(
        places.select("line_key", "site").distinct().groupBy("line_key").agg(F.count("*").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites), "spread-lines",
    )
    holders = places.join(join_side(spread), "line_key").select("line_key", "line_chars", "text_key", "text_chars").distinct()
    # Equal texts become one before the join, so a text with many copies stays a single row.
    held = staged(
        documents.select(F.xxhash64("text").alias("doc_id"), "text").dropDuplicates(["doc_id"])
        .join(join_side(holders.select(F.col("text_key").alias("doc_id")).distinct(), n_places), "doc_id", "left_semi"), "line-holders",
    )
    groups, own = similar_documents(held, COPY_WORDS, COPY_PERCENT), _own_parts(held, holders, n_places)
    varied = (
        holders.join(join_side(groups, n_places), F.col("text_key") == F.col("doc_id"))
        .join(join_side(own, n_places), F.col("text_key") == F.col("own_id"), "left")
        .select("line_key", F.coalesce("own_key", "component_id").alias("text_group")).distinct()
        .groupBy("line_key").agg(F.count("*").alias("n_groups")).filter(F.col("n_groups") >= min_sites)
    )
    return spread.join(varied, "line_key", "left_semi"), places


def without_widespread_lines(documents: DataFrame, site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """``documents`` with its boilerplate lines cut from ``text`` and a last column
    ``n_lines_cut``. All rows and all other columns stay, repeated rows and null texts
    too; a text of nothing but boilerplate becomes empty. ``doc_id`` may repeat."""
    spread, places = _spread_and_places(documents, site_col, min_sites)
    found = (
        places.join(join_side(staged(spread, "widespread-lines").select("line_key")), "line_key")
        .groupBy(F.col("text_key").alias("cut_text")).agg(F.collect_set("line_key").alias("cut_keys"))
    )
    # The row travels as one struct, so no column name can clash with those of the join.
    names = [c for c in documents.columns if c != "n_lines_cut"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    joined = rows.join(join_side(found, places.count()), F.xxhash64("row.text") == F.col("cut_text"), "left")
    text, cut = F.col("row.text"), F.col("cut_keys").isNotNull()
    lines = F.arrays_zip(F.split(text, "\n", -1).alias("line"), _line_keys(text).alias("key"))
    kept = F.filter(lines, lambda x: x["key"].isNull() | ~F.array_contains(F.col("cut_keys"), x["key"]))
    left = F.when(cut, F.array_join(F.transform(kept, lambda x: x["line"]), "\n")).otherwise(text)
    return joined.select(
        *[(left if c == "text" else F.col("row")[c]).alias(c) for c in names],
        F.when(cut, F.size(lines) - F.size(kept)).otherwise(0).alias("n_lines_cut"),
    )
