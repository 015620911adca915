"""Chat transcripts rebuilt from an event log and rendered as training text.

A log holds one row per event of a conversation: a whole `message`, a streamed
`delta` that adds to a turn, an `edit` that replaces a turn's text, or a
`regenerate` that discards a turn's text and everything after it.  The log is
partitioned by conversation and sorted by sequence number; each conversation
is folded into its final messages as its events stream by, and rendered.

The template puts `<|start|>role<|message|>text<|end|>` for each turn.  Control
strings of this and other common templates that occur inside texts get a
backslash after their first character, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_START, _MESSAGE, _END = "<|start|>", "<|message|>", "<|end|>"
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>|/SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string of `text`, or one more if it has some."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def fold(messages: list[list], turn: int | None, kind: str, role: str, text: str) -> None:
    """Apply one event to the `messages` (turn, role, text parts) so far.

    A message opens a new turn even if its number was used before.  Other
    events concern the latest message with their turn number; a delta or edit
    without one opens it, a regenerate without one changes nothing.
    """
    at = next((i for i in range(len(messages) - 1, -1, -1) if messages[i][0] == turn), None)
    if kind == "message" or (at is None and kind in ("delta", "edit")):
        messages.append([turn, role, [text]])
    elif kind == "delta":
        messages[at][2].append(text)
    elif kind == "edit":
        messages[at][2] = [text]
    elif kind == "regenerate" and at is not None:
        messages[at][2] = []
        del messages[at + 1 :]


def render(messages: list[list], learned_role: str = "assistant") -> tuple[str, list[dict]]:
    """The transcript, and the spans (in code points) of the texts to learn."""
    parts, spans, length = [], [], 0
    for _, role, texts in messages:
        head, text = _START + escape(role) + _MESSAGE, escape("".join(texts))
        if role == learned_role:
            spans.append({"start": length + len(head), "end": length + len(head) + len(text)})
        parts += [head, text, _END]
        length += len(head) + len(text) + len(_END)
    return "".join(parts), spans


def _streamed(finish: Callable[[list[list]], tuple]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            ids, texts, spans = zip(*done, strict=True)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, span)],
                names=["conv_id", "formatted", "loss_spans"],
            )

        now, messages, done, begun = None, [], [], False
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "kind", "role", "text")]
            for conv_id, *event in zip(*columns, strict=True):
                if begun and conv_id != now:
                    done.append((now, *finish(messages)))
                    messages = []
                now, begun = conv_id, True
                fold(messages, *event)
            if len(done) >= 1000:
                yield batch_of(done)
                done = []
        if begun:
            yield batch_of([*done, (now, *finish(messages))])

    return run


def format_conversations(events: DataFrame) -> DataFrame:
    """One transcript per conversation of `events`: conv_id, formatted, loss_spans.

    `events` has conv_id, seq, turn, kind, role and text; more columns are
    ignored.  Null roles and texts are empty and a null kind is a message.
    Rows with equal seq are taken by role and text; repeated rows each count.
    Events without a conv_id form one conversation, a null seq comes first,
    and an empty log gives no rows.
    """
    blank = F.lit("")
    log = events.select(
        F.col("conv_id").cast("long"),
        F.col("seq").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )
    return (
        log.repartition("conv_id")
        .sortWithinPartitions("conv_id", "seq", "role", "text")
        .mapInArrow(
            _streamed(render),
            "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>",
        )
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a transcript, as they were before rendering."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Read transcripts back: conv_id, n_turns and checksums of all turns and of the learned texts."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                formatted = row["formatted"]
                turns = read_turns(formatted)
                everything = "".join(f"{role}\n{text}\n" for role, text in turns)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in row["loss_spans"])
                rows.append(
                    {
                        "conv_id": row["conv_id"],
                        "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256(everything.encode()).hexdigest(),
                        "loss_chars": len(learned),
                        "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(formatted),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=_DIGEST)

    return transcripts.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


_DIGEST = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
