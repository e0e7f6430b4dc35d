"""SentencePiece BPE encoding and decoding through a table of last tokens.

Every prefix of a text has one BPE encoding, hence one last token. The table
stores that token for each prefix: of the pieces an automaton finds ending
there, it is the one that may follow the last token of what lies before it. Two
pieces may stand side by side when encoding their joined text gives the same
two pieces. The ids are then read off the table from its end.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from cohortlens.llm.staging import read_bytes, slices, texts

SPACE = "▁"
#: Ways to cut a text where no piece may reach across, finest first.
CHUNKS = (
    f"{SPACE}*(?:[^\\W_]+|(?:[^\\w{SPACE}\n]|_)+)|{SPACE}+|\n",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
)
CACHED_CHUNKS = 200_000
CACHED_PAIRS = 300_000


class PieceCodec:
    """Encoder and decoder for one byte-fallback BPE model, given as bytes."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = sp.eos_id()
        size = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        plain = [
            i for i in range(size)
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        ]
        self.score = {names[i]: sp.get_score(i) for i in plain}
        self.piece_id = {names[i]: i for i in plain}
        if any(SPACE in name.lstrip(SPACE) for name in self.score):
            raise ValueError("pieces with a space after other characters are not supported")
        self.surface = [b""] * size
        for i in plain:
            self.surface[i] = names[i].encode()
        for value, i in self.byte_ids.items():
            self.surface[i] = bytes([value])
        self.surface[sp.unk_id()] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        for name in self.score:
            if self._merged(name) == [name]:
                self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        # Texts are encoded chunk by chunk, repeated chunks only once: words apart from
        # punctuation where the model has no piece that spans both.
        self.chunks = next(
            find for find in (re.compile(pattern).findall for pattern in CHUNKS)
            if all(len(find(name)) == 1 for name in self.score)
        )
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours, leftmost first."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self._merged(left + right) == [left, right]
        return found

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        last: list[str | None] = [None] * (len(chunk) + 1)
        known = self.pairs.get
        for end, piece in self.automaton.iter(chunk):
            end += 1
            if last[end] is None:
                before = last[end - len(piece)]
                # Nothing before: the text starts here, or a character no piece covers.
                if before is not None:
                    fits = known((before, piece))
                    if not (self._compatible(before, piece) if fits is None else fits):
                        continue
                last[end] = piece
        ids: list[int] = []
        at = len(chunk)
        while at:
            piece = last[at]
            if piece is None:
                ids.extend(self.byte_ids[b] for b in reversed(chunk[at - 1].encode()))
                at -= 1
            else:
                ids.append(self.piece_id[piece])
                at -= len(piece)
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, without begin or end ids."""
        if not text:
            return []
        known, found = self.known, []
        for chunk in self.chunks(SPACE + text.replace(" ", SPACE)):
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                if len(chunk) <= 64:
                    if len(known) >= CACHED_CHUNKS:
                        known.clear()
                    known[chunk] = ids
            found.append(ids)
        return list(chain.from_iterable(found))

    def decode(self, ids: list[int]) -> str:
        """Text of ids that stem from a text; control ids have no text."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(SPACE).replace(SPACE, " ")


_codecs: dict[bytes, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """One codec per model and Python process, so its tables outlive a task."""
    key = hashlib.sha256(model).digest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_documents(documents: DataFrame, model_path: str, with_text: bool = False) -> DataFrame:
    """``doc_id, ids`` of every text, an end id last; a null or empty text has that id alone.

    ``with_text`` adds ``decoded``, the text that the ids stand for. Repeated rows
    stay repeated; columns other than id and text are not read."""
    model = documents.sparkSession.sparkContext.broadcast(read_bytes(model_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(model.value)
        for batch in slices(batches):
            ids = [[*codec.encode(text), codec.end_id] for text in batch["text"]]
            out = {"doc_id": batch["doc_id"].to_numpy(), "ids": ids}
            if with_text:
                out["decoded"] = [codec.decode(x) for x in ids]
            yield pd.DataFrame(out)

    schema = "doc_id bigint, ids array<int>" + ", decoded string" * with_text
    return texts(documents).mapInPandas(run, schema)


def piece_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """One row per document: token count and SHA-256 of the ids and of the decoded text."""
    model = documents.sparkSession.sparkContext.broadcast(read_bytes(model_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(model.value)
        names = [str(i) for i in range(len(codec.surface))]
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = [*codec.encode(text), codec.end_id]
                rows.append((
                    doc_id,
                    len(ids),
                    hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(codec.decode(ids).encode()).hexdigest(),
                ))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return texts(documents).mapInPandas(run, schema)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
