"""Rebuilding chats from their event log and rendering them for training.

A log holds streamed deltas, edits and regenerations.  Events are partitioned by
conversation, sorted by sequence and folded into final messages one event at a
time; the chat is then written with control strings between the turns, and the
assistant's texts are marked as what a model is trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of other common ones.  Inside a text a
# backslash breaks them after the first character; backslashes are doubled.
CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=/?INST\])|\\")
ESCAPED = re.compile(r"\\(\\?)")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
TRAINED_ROLE = "assistant"

# Kinds of event.  A delta adds to its message and opens it if it is new; an edit
# replaces a message's text; a regeneration takes a message and all after it back.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

CHATS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("n_turns", T.LongType()),
    T.StructField("chat", T.StringType()),
    T.StructField("trained", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    ]))),
])


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def fold(events: Iterable[tuple[str, int | None, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) messages of (kind, message, role, text) events in order.

    A delta without a message number is a message of its own.  Edits and
    regenerations of unknown messages change nothing.
    """
    messages: list[tuple[int | None, str, list[str]]] = []
    place: dict[int, int] = {}
    for kind, number, role, text in events:
        at = place.get(number) if number is not None else None
        if kind == DELTA and at is None:
            if number is not None:
                place[number] = len(messages)
            messages.append((number, role, [text]))
        elif kind == DELTA:
            messages[at][2].append(text)
        elif kind == EDIT and at is not None:
            messages[at][2][:] = [text]
        elif kind == REGENERATE and at is not None:
            for gone, _, _ in messages[at:]:
                place.pop(gone, None)
            del messages[at:]
    return [(role, "".join(parts)) for _, role, parts in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The chat as one string, and the places of the texts to train on."""
    parts, trained, at = [], [], 0
    for role, text in messages:
        head, body = f"{OPEN}{escape(role)}{BODY}", escape(text)
        start = at + len(head)
        if role == TRAINED_ROLE:
            trained.append({"start": start, "end": start + len(body)})
        parts += [head, body, CLOSE]
        at = start + len(body) + len(CLOSE)
    return "".join(parts), trained


def read_back(chat: str) -> list[tuple[str, str]]:
    """The (role, text) messages that ``render`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(chat)]


def format_chats(events: DataFrame) -> DataFrame:
    """(conv_id, n_turns, chat, trained) for every conversation of an event log.

    ``events`` has conv_id, seq, kind, message, role and text.  Null roles and
    texts count as empty; events without a sequence come first, and events that
    tie are ordered by message, role and text.  Rows without a conversation form
    one.  A task reads its sorted events as a stream and holds one conversation.
    """
    order = ["conv_id", "seq", "message", "kind", "role", "text"]
    rows = (
        events.select(
            F.col("conv_id").cast("long"), "seq", F.col("message").cast("long"), "kind",
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id").sortWithinPartitions(*order)
        .select("conv_id", "kind", "message", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        chats = []
        size = 0
        for conv_id, log in groupby(stream, key=lambda row: row[0]):
            messages = fold(row[1:] for row in log)
            chat, trained = render(messages)
            chats.append({"conv_id": conv_id, "n_turns": len(messages), "chat": chat, "trained": trained})
            size += len(chat)
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(chats, schema=ARROW_CHATS)
                chats, size = [], 0
        yield pa.RecordBatch.from_pylist(chats, schema=ARROW_CHATS)

    return rows.mapInArrow(run, CHATS)


ARROW_CHATS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("chat", pa.string()),
    ("trained", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def message_events(conversations: DataFrame) -> DataFrame:
    """A log for conversations stored as one row a turn: a delta for each row."""
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit(DELTA).alias("kind"),
        F.lit(None).cast("long").alias("message"), "role", "text",
    )
