"""Chat turns as training text that reads back to exactly the turns it was made from.

A turn is written as ``### role: text </turn>`` and a newline. Texts may hold the template's own signs, so
each rendered turn is parsed again and compared with its source; while they differ, one more kind of sign
is escaped. The assistant's text, as it stands between the marks, is what the loss is computed on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

OPEN, MIDDLE, END = "### ", ": ", "</turn>"
CLOSE = f" {END}\n"
ASSISTANT = "assistant"
#: Signs of the grammar and how they are escaped: a backslash stands before a character that is meant as it is.
ESCAPES = {"\\": "\\\\", END: "<\\/turn>", OPEN: "#\\## ", MIDDLE: ":\\ "}
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

#: Columns that format_turns adds.
ADDED = ("rendered", "loss_start", "loss_end")


class Parsed(NamedTuple):
    role: str
    text: str
    #: Where the text stands in the rendered form, escapes included.
    start: int
    end: int


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(rendered: str) -> list[Parsed]:
    """The turns of a rendered text, read from left to right; ValueError if it does not follow the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        middle = rendered.find(MIDDLE, at + len(OPEN))
        start = middle + len(MIDDLE)
        end = rendered.find(CLOSE, start)
        if not rendered.startswith(OPEN, at) or middle < 0 or end < 0:
            raise ValueError(f"no turn at {at}")
        if any(rendered.find(sign, start, end) >= 0 for sign in (OPEN, END)):
            raise ValueError(f"a control string inside the text at {start}")
        turns.append(Parsed(unescape(rendered[at + len(OPEN) : middle]), unescape(rendered[start:end]), start, end))
        at = end + len(CLOSE)
    return turns


def _reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render(role: str | None, text: str | None) -> str:
    """One turn in the template, escaped as far as it needs to parse back to the same role and text. Null: empty."""
    role, text = shown, written = role or "", text or ""
    signs = iter(ESCAPES.items())
    while not _reads_back(rendered := f"{OPEN}{shown}{MIDDLE}{written}{CLOSE}", role, text):
        sign = next(signs)
        shown, written = shown.replace(*sign), written.replace(*sign)
    return rendered


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``rendered``, ``loss_start`` and ``loss_end`` for each row; all rows and columns stay.

    ``turns`` has role and text; a null one counts as empty. The loss mask is the part of ``rendered`` from
    loss_start to loss_end, in code points; both are null unless the role is assistant. Joining the
    rendered turns of a conversation in order gives its training text.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                texts.append(render(role, text))
                mask = parse(texts[-1])[0] if role == ASSISTANT else None
                starts.append(mask and mask.start)
                ends.append(mask and mask.end)
            new = [pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *ADDED])

    turns = turns.drop(*ADDED)
    kinds = (T.StringType(), T.LongType(), T.LongType())
    return turns.mapInArrow(rendered, T.StructType([*turns.schema, *map(T.StructField, ADDED, kinds)]))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals and digests of each conversation, one turn in memory at a time. Rows arrive in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation, turns, loss = None, hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted = 0

    def row() -> pa.RecordBatch:
        values = [conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=names)

    for batch in batches:
        for conv_id, rendered, start, end in zip(*(batch.column(c) for c in ("conv_id", *ADDED)), strict=True):
            conv_id, rendered = conv_id.as_py(), rendered.as_py()
            if n_turns and conv_id != conversation:
                yield row()
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted = 0
            conversation = conv_id
            for turn in parse(rendered):
                turns.update(f"{turn.role}\n{turn.text}\n".encode("utf-8", "surrogatepass"))
                n_turns += 1
            if start.is_valid:
                text = unescape(rendered[start.as_py() : end.as_py()])
                loss.update(text.encode("utf-8", "surrogatepass"))
                loss_chars += len(text)
            formatted += len(rendered)
    if n_turns:
        yield row()


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation of what format_turns made: turns and loss text as parsed from the rendered text.

    ``formatted`` has conv_id and turn besides the rendered columns. Digests run over a conversation in order,
    so its turns stream through one task, which holds a single turn and never the conversation. Turns of equal
    number are ordered by their rendered text.
    """
    return (
        formatted.select("conv_id", "turn", *ADDED)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "rendered")
        .mapInArrow(
            _read_back,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
