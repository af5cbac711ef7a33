"""Chat formatting with loss masks, for any template that is a plain function.

The template is a black box: a function from a list of (role, text) turns to one string. To
find where each turn stands, the operator renders the first turn, the first two, and so on,
and compares consecutive outputs: what a longer prefix adds is the new turn's span. An output
that doesn't begin with the previous one comes from a template that rewrites history; such a
conversation is flagged and has no spans. Inside a learned turn's span, a second rendering with
a marker in place of the text shows where the text begins and ends.

Rows of a conversation are ordered by turn, null turns first, ties by role and text; repeated
rows are turns of their own. Null roles and texts count as empty. A null ``conv_id`` is a
conversation like any other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

CONTROL = re.compile(r"([<\[|])(?=\||/?s>|/?INST\]|>)")  # after this character a control string would go on
ESCAPE = "\\"
TURN = re.compile(r"<\|turn (.*?)\|>(.*?)<\|end\|>\n", re.DOTALL)
PROBE = chr(0xE000)  # private use: stands for the text of a turn

FORMATTED = "formatted string, turns array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>, rewrites_history boolean"


def escaped(text: str) -> str:
    """``text`` with every control string broken by a backslash; ``unescaped`` undoes it."""
    return CONTROL.sub(r"\1\\", text.replace(ESCAPE, ESCAPE * 2))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between marks that no escaped text can hold."""
    return "".join(f"<|turn {escaped(role)}|>{escaped(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def turn_spans(turns: list[Turn], template: Template, learned: Iterable[str]) -> tuple[str, list[dict], bool]:
    """The formatted conversation, each turn's span with that of its text if the turn is learned,
    and whether the template rewrites history."""
    before, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        after = template(turns[: i + 1])
        if not after.startswith(before):
            return template(turns), [], True
        span = {"role": role, "start": len(before), "end": len(after), "text_start": None, "text_end": None}
        if role in learned:
            probed = template([*turns[:i], (role, PROBE)])
            at = probed.find(PROBE, len(before))
            if at >= 0:
                span |= {"text_start": at, "text_end": len(after) - (len(probed) - at - len(PROBE))}
        spans.append(span)
        before = after
    return before, spans, False


def format_conversations(df: DataFrame, template: Template = marked_turns, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows: its formatted string, the
    character spans of its turns and of the texts to learn from, and ``rewrites_history``."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    gathered = df.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("rows"))
    key = next(f.dataType.simpleString() for f in df.schema if f.name == "conv_id")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [turn_spans([(r["role"], r["text"]) for r in rows.as_py()], template, learned) for rows in batch["rows"]]
            columns = [pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], SPANS), pa.array([o[2] for o in out], pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", "formatted", "turns", "rewrites_history"])

    return gathered.mapInArrow(formatted, f"conv_id {key}, {FORMATTED}")


SPANS = pa.list_(
    pa.struct([("role", pa.string()), *((name, pa.int64()) for name in ("start", "end", "text_start", "text_end"))])
)


def digests(formatted: str, turns: list[dict]) -> dict:
    """What ``marked_turns`` output says: digests of its turns and of the texts under the loss mask."""
    read, every, learned, chars = read_turns(formatted), hashlib.sha256(), hashlib.sha256(), 0
    for role, text in read:
        every.update(f"{role}\n{text}\n".encode())
    for turn in turns:
        if turn["text_start"] is not None:
            text = unescaped(formatted[turn["text_start"] : turn["text_end"]])
            learned.update(text.encode())
            chars += len(text)
    return {
        "n_turns": len(read), "turns_sha256": every.hexdigest(), "loss_chars": chars,
        "loss_sha256": learned.hexdigest(), "formatted_chars": len(formatted),
    }


DIGESTS = pa.schema(
    [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted strings, to compare with the source."""
    key = next(f.dataType.simpleString() for f in formatted.schema if f.name == "conv_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [digests(f.as_py(), t.as_py()) for f, t in zip(batch["formatted"], batch["turns"], strict=True)]
            out = pa.RecordBatch.from_pylist(rows, schema=DIGESTS)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *out.columns], ["conv_id", *DIGESTS.names])

    return formatted.select("conv_id", "formatted", "turns").mapInArrow(
        read, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
