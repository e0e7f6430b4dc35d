"""Token counts per field or section, from one encoding of the whole document.

Encoding the parts one by one gives other tokens than the model sees. Here each
document is encoded once, every token keeps the characters it covers, and the
token spans are joined with the section spans. A token that crosses a border is
allocated by a stated rule.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import read_bytes

#: How a byte-level vocabulary cuts a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RULES = ("first", "most", "share")

_encodings: dict[tuple[int, int], tuple[tiktoken.Encoding, np.ndarray]] = {}


def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the byte length of each token, once per process."""
    key = (len(ranks), hash(ranks))
    if key not in _encodings:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        lengths = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            lengths[rank] = len(token)
        own = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        _encodings[key] = own, lengths
    return _encodings[key]


def token_spans(text: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of each token; a token of a few bytes of one
    character covers that character."""
    encoding, lengths = _encoding(ranks)
    ends = np.cumsum(lengths[np.asarray(encoding.encode_ordinary(text), np.int64)])
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    if text.isascii():
        return starts, ends
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1] + 1


def line_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the lines, each with its line end; an empty text is one empty line."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return np.concatenate(([0], ends[:-1])), ends


def allocate(
    token_start: np.ndarray, token_end: np.ndarray, start: np.ndarray, end: np.ndarray, rule: str
) -> np.ndarray:
    """Tokens per section; sections are in order and do not overlap.

    ``first``: a token counts where its first covered character lies. ``most``: where
    most of its characters lie, the earlier section on a tie. ``share``: each section
    gets the part of the token that it covers. Tokens outside all sections count nowhere."""
    if not len(start) or not len(token_start):
        return np.zeros(len(start))
    low = np.searchsorted(end, token_start, "right")
    high = np.searchsorted(start, token_end, "left") - 1
    inside = (low == high) & (start[np.minimum(low, len(start) - 1)] <= token_start)
    inside &= token_end <= end[np.minimum(low, len(end) - 1)]
    counts = np.bincount(low[inside], minlength=len(start)).astype(float)
    for t in np.flatnonzero(~inside & (low <= high)):
        among = slice(low[t], high[t] + 1)
        covered = np.minimum(end[among], token_end[t]) - np.maximum(start[among], token_start[t])
        covered = np.maximum(covered, 0)
        if covered.any():
            if rule == "share":
                counts[among] += covered / (token_end[t] - token_start[t])
            else:
                counts[low[t] + int(np.argmax(covered if rule == "most" else covered > 0))] += 1
    return counts


def joined_fields(table: DataFrame, id_col: str, fields: list[str], separator: str = "\n") -> DataFrame:
    """``doc_id, text, sections``: the fields joined to one text, and where each lies.

    Null fields are empty; a separator counts with the field before it."""
    values: list[Column] = [F.coalesce(F.col(f"`{f}`").cast("string"), F.lit("")) for f in fields]
    values = [F.concat(v, F.lit(separator)) for v in values[:-1]] + values[-1:]
    sections, at = [], F.lit(0)
    for value in values:
        after = at + F.length(value)
        sections.append(F.struct(at.alias("start"), after.alias("end")))
        at = after
    return table.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.concat(*values).alias("text"), F.array(*sections).alias("sections")
    )


def section_tokens(documents: DataFrame, ranks_path: str, rule: str = "most") -> DataFrame:
    """``doc_id, section, start, end, n_tokens``: one row per document and section.

    Sections are the spans in a column ``sections`` (as from ``joined_fields``), or else
    the lines of ``text``. A null text is empty and has one empty line with no tokens;
    repeated documents give repeated rows; other columns are not read."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = documents.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))
    given = "sections" in documents.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for i, text in enumerate(batch["text"]):
                if given:
                    spans = batch["sections"].iat[i]
                    spans = [] if spans is None else spans
                    start = np.array([s["start"] for s in spans], np.int64)
                    end = np.array([s["end"] for s in spans], np.int64)
                else:
                    start, end = line_spans(text)
                parts.append((start, end, allocate(*token_spans(text, ranks.value), start, end, rule)))
            if parts:
                sizes = [len(p[0]) for p in parts]
                yield pd.DataFrame({
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                    "section": np.concatenate([np.arange(n) for n in sizes]),
                    "start": np.concatenate([p[0] for p in parts]),
                    "end": np.concatenate([p[1] for p in parts]),
                    "n_tokens": np.concatenate([p[2] for p in parts]),
                })

    columns = [F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text")]
    columns += [F.col("sections")] * given
    schema = "doc_id bigint, section int, start bigint, end bigint, n_tokens double"
    return documents.select(*columns).mapInPandas(run, schema)


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
