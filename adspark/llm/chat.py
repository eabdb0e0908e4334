"""Chat formatting with shared beginnings: conversations as prefix trees in packed sequences.

Conversations that begin with the same turns share them in the output. Sorted by
their turns, they stand in depth-first order, so each task turns its stretch of
the order into packs: sequences of bounded length in which a shared turn is
written once. Every turn carries its position as if its conversation stood
alone, and the stretches of the pack it may attend to, which are its ancestors
and itself. A very common beginning recurs once per pack, never once per
conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PACK_CHARS = 32_768
TURNS = "array<struct<role string, text string>>"
SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SEGMENT = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("attends", SPAN), ("conv_ids", pa.list_(pa.int64()))])
PACK = pa.schema([("text", pa.string()), ("segments", pa.list_(SEGMENT))])
PACK_DDL = (
    "text string, segments array<struct<start long, end long, position long, loss_start long, loss_end long,"
    " attends array<struct<start long, end long>>, conv_ids array<long>>>"
)
READ = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss", pa.list_(pa.string())), ("formatted", pa.string())])
READ_DDL = f"conv_id long, turns {TURNS}, loss array<string>, formatted string"


def escape(text: str) -> str:
    """``text`` without control strings: a backslash enters each ``<|``, and one more where backslashes already stand there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _line(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn under the template, and where its text starts and ends."""
    head, body = f"{START}{_line(role)}\n", escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


class _Pack:
    """One sequence under construction; ``path`` holds the segments of the conversation added last."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.segments: list[dict] = []
        self.path: list[tuple[tuple[str, str], dict]] = []
        self.size = 0

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = next((i for i, (turn, (other, _)) in enumerate(zip(turns, self.path)) if turn != other), min(len(turns), len(self.path)))
        del self.path[shared:]
        for turn in turns[shared:]:
            text, low, high = format_turn(*turn)
            before = self.path[-1][1] if self.path else None
            start, end = self.size, self.size + len(text)
            seen = [dict(s) for s in before["attends"]] if before else []
            if seen and seen[-1]["end"] == start:
                seen[-1]["end"] = end
            else:
                seen.append({"start": start, "end": end})
            learns = turn[0] == "assistant"
            segment = {
                "start": start, "end": end, "position": before["position"] + before["end"] - before["start"] if before else 0,
                "loss_start": start + low if learns else start, "loss_end": start + high if learns else start, "attends": seen, "conv_ids": [],
            }
            self.texts.append(text)
            self.segments.append(segment)
            self.path.append((turn, segment))
            self.size = end
        self.path[-1][1]["conv_ids"].append(conv_id)


def _write(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _Pack()
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
                if pack.size >= limit:
                    yield pa.RecordBatch.from_pylist([{"text": "".join(pack.texts), "segments": pack.segments}], PACK)
                    pack = _Pack()
                pack.add(conv_id, [(t["role"], t["text"]) for t in turns])
        if pack.size:
            yield pa.RecordBatch.from_pylist([{"text": "".join(pack.texts), "segments": pack.segments}], PACK)

    return run


def packs(conversations: DataFrame, limit: int = PACK_CHARS) -> DataFrame:
    """(text, segments) sequences that hold all conversations of (conv_id, turn, role, text).

    A segment is one turn: its stretch of ``text``, the position of its first
    character in its own conversation, the stretch under the loss mask (the
    text of assistant turns), the stretches it attends to, and the
    conversations that end with it. Null roles and texts count as empty. Turns
    with the same number keep every row, ordered by role and text; rows
    without a conv_id form one conversation. A pack closes once it holds
    ``limit`` characters. Positions count code points.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ordered = whole.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    keyed = ordered.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    return keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns").mapInArrow(_write(limit), PACK_DDL)


def _parse(text: str) -> list[dict]:
    """Turns of a formatted conversation."""
    turns = (t.removeprefix(START).partition("\n") for t in text.split(f"{END}\n")[:-1])
    return [{"role": _role(role), "text": unescape(body)} for role, _, body in turns]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, segments in zip(batch["text"].to_pylist(), batch["segments"].to_pylist()):
            starts, rows = {s["start"]: s for s in segments}, []
            for last in (s for s in segments if s["conv_ids"]):
                own, parts = [], last["attends"]
                for part in parts:
                    at = part["start"]
                    while at < part["end"]:
                        own.append(starts[at])
                        at = starts[at]["end"]
                formatted = "".join(text[p["start"] : p["end"]] for p in parts)
                loss = [unescape(text[s["loss_start"] : s["loss_end"]]) for s in own if s["loss_end"] > s["loss_start"]]
                rows += [{"conv_id": i, "turns": _parse(formatted), "loss": loss, "formatted": formatted} for i in last["conv_ids"]]
            yield pa.RecordBatch.from_pylist(rows, READ)


def read_back(packed: DataFrame) -> DataFrame:
    """(conv_id, turns, loss, formatted) of every conversation, from the packs alone."""
    return packed.mapInArrow(_read, READ_DDL)


def digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its pack: turn count, digest of the turns, and length and digest of the text under the loss mask."""
    read = read_back(packs(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
