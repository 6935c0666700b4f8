"""Bring chat records of any known layout into one training format.

Sources lay out conversations differently: a prompt with a completion, an instruction with an
input, or a list of messages under various names.  The nested field paths that a record fills
are hashed into a fingerprint, and the fingerprint selects a declarative mapping to turns of
(role, text).  Turns are then written as one text with markers, together with the ranges that
count for the training loss.

Control strings inside a role or text get a backslash after their first character, which
reading takes away again, so no text can pose as a marker.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string, in this template or in common others.
TAILS = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + TAILS)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + TAILS)
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns.

    Either ``fields`` lists (role, field) for records with a field per turn, or ``items`` names
    a list of turns whose elements hold the role in ``role`` and the text in ``text``.  Role
    names in ``roles`` are replaced.  With both, the fields' turns come first, but for those
    whose text the list has too.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        listed = (f"{self.items}[].{self.role}", f"{self.items}[].{self.text}") if self.items else ()
        return tuple(f for _, f in self.fields) + listed

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(sorted(self.paths)).encode()).hexdigest()


SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))
COMPLETE = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout("speakers", items="conversations", role="from", text="value", roles=SPEAKERS),
    Layout("prompt and completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", (("user", "prompt"), ("assistant", "response"))),
    Layout("question and answer", (("user", "question"), ("assistant", "answer"))),
    Layout("instruction", (("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def _variants(layout: Layout) -> list[Layout]:
    """The layout, and the same with a field more or less, as records of one source often differ."""
    system = (("system", "system"),)
    if layout.items:
        more = {"": (), " with system": system, " with prompt": (("user", "prompt"),), " with system and prompt": (*system, ("user", "prompt"))}
        return [replace(layout, name=layout.name + name, fields=fields) for name, fields in more.items()]
    answered = [layout, replace(layout, name=f"{layout.name}, unanswered", fields=layout.fields[:-1])]
    return answered + [replace(x, name=f"{x.name}, with system", fields=system + x.fields) for x in answered]


LAYOUTS = tuple(variant for layout in COMPLETE for variant in _variants(layout))


def _has_path(schema: T.StructType, path: str) -> bool:
    top, _, inner = path.partition("[].")
    if top not in schema.names:
        return False
    kind = schema[top].dataType
    if not inner:
        return isinstance(kind, T.StringType)
    return isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and inner in kind.elementType.names


def fingerprint_of(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the field paths that a record fills, among those that any layout uses.

    A path is filled if its top field isn't null.  Other columns don't count.
    """
    paths = sorted({p for layout in layouts for p in layout.paths if _has_path(schema, p)})
    filled = [F.when(F.col(p.partition("[].")[0]).isNotNull(), F.lit(p)) for p in paths]
    return F.sha2(F.concat_ws("\n", *filled), 256)


def _turns(layout: Layout) -> Column:
    single = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).alias("text")) for role, name in layout.fields])
    if not layout.items:
        return single

    def turn(item: Column) -> Column:
        role = item.getField(layout.role)
        for name, known in layout.roles:
            role = F.when(item.getField(layout.role) == name, known).otherwise(role)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(item.getField(layout.text), F.lit("")).alias("text"))

    listed = F.transform(layout.items, turn)
    if not layout.fields:
        return listed
    return F.concat(F.filter(single, lambda own: ~F.exists(listed, lambda x: x["text"] == own["text"])), listed)


def with_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, into: str = "turns") -> DataFrame:
    """Add the canonical turns of every record; null where no layout has its fingerprint."""
    found = fingerprint_of(records.schema, layouts)
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        if all(_has_path(records.schema, p) for p in layout.paths):
            turns = F.when(found == layout.fingerprint, _turns(layout).cast(TURNS)).otherwise(turns)
    return records.withColumn(into, turns)


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[int]]:
    """One text for all turns, and the ranges (start, end, ...) of what ``learn`` says."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        head, body = f"{TURN}{ESCAPE.sub(r'\1\\\2', role)}{TEXT}", ESCAPE.sub(r"\1\\\2", text)
        if role == learn:
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered text."""
    turns = []
    for part in formatted.split(END)[:-1]:
        role, text = part.removeprefix(TURN).split(TEXT)
        turns.append((UNESCAPE.sub(r"\1\2", role), UNESCAPE.sub(r"\1\2", text)))
    return turns


def masked_text(formatted: str, mask: list[int]) -> str:
    """Everything under the loss mask, as it was before escaping."""
    return "".join(UNESCAPE.sub(r"\1\2", formatted[a:b]) for a, b in zip(mask[::2], mask[1::2], strict=True))


def formatted(turns: str) -> Column:
    """A struct column (formatted, loss_mask) for a column of turns.

    Null turns stay null, and null roles and texts are empty.
    """

    @F.pandas_udf("formatted string, loss_mask array<int>")
    def write(column: pd.Series) -> pd.DataFrame:
        rows = [(None, None) if t is None else render([(x["role"] or "", x["text"] or "") for x in t]) for t in column]
        return pd.DataFrame(rows, columns=["formatted", "loss_mask"])

    return write(F.col(turns))


def read_back(formatted: str, mask: str) -> Column:
    """A struct column (turns, loss_text) read from rendered texts and their loss masks."""

    @F.pandas_udf(f"turns {TURNS}, loss_text string")
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = [
            (None, None) if text is None else ([{"role": r, "text": t} for r, t in parse(text)], masked_text(text, list(ranges)))
            for text, ranges in zip(texts, masks, strict=True)
        ]
        return pd.DataFrame(rows, columns=["turns", "loss_text"])

    return read(F.col(formatted), F.col(mask))


def conversations_from_rows(rows: DataFrame) -> DataFrame:
    """Gather rows (conv_id, turn, role, text) into records (conv_id, messages) by turn.

    Rows without a turn number come first; rows with equal numbers are ordered by role and
    text, and all are kept.  Null roles and texts are empty.  A conversation becomes one
    training text, so its rows meet in one place by design.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.array_sort(F.collect_list(said))
    messages = F.transform(ordered, lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages"))
