"""Chat records of many layouts as canonical turns, and turns as training text.

Records arrive as JSON: a prompt with its completion, an instruction with its output,
a list of messages. The nested field paths of a record, those that some layout uses,
are hashed; the hash selects the layout, which states where the turns are. Canonical
turns are then written with marks that no text can forge, and can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Strings that a model or this template reads as marks. Each starts with < or [ and
#: holds neither later, so no two of them can overlap in a text.
CONTROLS = (START, MESSAGE, END, "<s>", "</s>", "[INST]", "[/INST]")
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Fields:
    """A layout with one field or more per turn; fields of a turn are joined by an empty line."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(field for _, fields in self.turns for field in fields)

    @property
    def schema(self) -> list[str]:
        return [f"`{path}` string" for path in self.paths]

    def read(self, record: Column) -> Column:
        def text(fields: tuple[str, ...]) -> Column:
            filled = [F.when(record[f] != "", record[f]) for f in fields]
            return F.concat_ws("\n\n", *filled)

        return F.array(*[
            F.struct(F.lit(role).alias("role"), text(fields).alias("text")) for role, fields in self.turns
        ])


@dataclass(frozen=True)
class Messages:
    """A layout with a list of turns, each with its role and text; ``roles`` renames roles."""

    container: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.container}[].{self.role}", f"{self.container}[].{self.text}"

    @property
    def schema(self) -> list[str]:
        return [f"`{self.container}` array<struct<`{self.role}`:string,`{self.text}`:string>>"]

    def read(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            role = F.coalesce(message[self.role], F.lit(""))
            named = role
            for theirs, ours in self.roles:
                named = F.when(role == theirs, ours).otherwise(named)
            return F.struct(named.alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(record[self.container], turn)


LAYOUTS = (
    Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("user", ("question",)), ("assistant", ("answer",)))),
    Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
)


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def _paths(record: Column, layouts: tuple[Fields | Messages, ...]) -> Column:
    """Field paths of a JSON record that any layout uses; list items by their first item."""
    def keys(value: Column, prefix: str = "") -> Column:
        named = F.transform(F.json_object_keys(value), lambda key: F.concat(F.lit(prefix), key))
        return F.coalesce(named, F.array().cast("array<string>"))

    lists = sorted({x.container for x in layouts if isinstance(x, Messages)})
    found = [keys(record)] + [keys(F.get_json_object(record, f"$.{name}[0]"), f"{name}[].") for name in lists]
    known = sorted({path for x in layouts for path in x.paths})
    return F.array_intersect(F.concat(*found), F.array(*map(F.lit, known)))


def canonical_turns(record: Column, layouts: tuple[Fields | Messages, ...] = LAYOUTS) -> Column:
    """The turns of a JSON record as an array of role and text.

    Fields that no layout uses do not matter. Null roles and texts are empty. A record of
    no known layout, broken JSON and null give null, never a guess."""
    schema = ", ".join(dict.fromkeys(field for x in layouts for field in x.schema))
    parsed, found = F.from_json(record, schema), _fingerprint(_paths(record, layouts))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        own = _fingerprint(F.array(*map(F.lit, layout.paths)))
        turns = F.when(found == own, layout.read(parsed)).otherwise(turns)
    return turns


def _control_pattern(escaped: str) -> str:
    rests = "|".join(re.escape(c[1:]) for c in CONTROLS)
    return rf"([<\[]){escaped}(\\*)({rests})"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets a backslash after its first sign, one
    more if it has some, so that ``unescape`` gives back every text."""
    return F.regexp_replace(text, _control_pattern(""), r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_pattern(r"\\"), "$1$2$3")


def format_turns(records: DataFrame, turns: Column, trained_role: str = "assistant") -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans``: the training text of the turns, and
    the first and end character of each text a model learns from, those of ``trained_role``.

    No turns give an empty text; null turns give null. Columns of these names are replaced."""
    def written(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(MESSAGE))
        return F.struct(
            head.alias("head"), escape(turn["text"]).alias("body"), (turn["role"] == trained_role).alias("trained")
        )

    def after(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["head"])
        end = start + F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(END)).alias("at"),
            F.when(part["trained"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"),
        )

    parts = F.transform(turns, written)
    text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return records.withColumns({"formatted": text, "loss_spans": F.aggregate(parts, begin, after)["spans"]})


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as they were before escaping."""
    pieces = F.filter(F.split(formatted, re.escape(END), -1), lambda p: p != "")

    def turn(piece: Column) -> Column:
        return F.struct(
            unescape(F.substring_index(F.substr(piece, F.lit(len(START) + 1)), MESSAGE, 1)).alias("role"),
            unescape(F.substr(piece, F.locate(MESSAGE, piece) + len(MESSAGE))).alias("text"),
        )

    return F.transform(pieces, turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))
    ), "")


def turn_records(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``: turns in order of their
    number, then role and text. Null roles and texts are empty; repeated rows stay."""
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", *filled))).alias("rows")
    ).select("conv_id", F.transform("rows", lambda r: F.struct(r["role"], r["text"])).cast(TURNS).alias("turns"))


def format_digests(records: DataFrame) -> DataFrame:
    """One row per record ``conv_id, record``, read back from its training text: number of
    turns, digests of turns and of the text under the loss mask, and lengths."""
    out = format_turns(records.select("conv_id", "record"), canonical_turns(F.col("record")))
    turns, learned = read_turns(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
