"""Formatting conversations into training windows under a token budget.

A conversation longer than the budget becomes several windows of whole turns.
Running sums of the turns' token counts choose each window's span; a window
opens with the system turn, repeats as much of the latest history as its share
of the budget allows, and then continues with new turns. The loss mask covers
each assistant text once, in the window where it is new.

Turns are written as ``<|turn|>role<|text|>text<|end|>``. Control strings inside
roles and texts, those of other common templates included, get a backslash
after their first character, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>|/?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>|/?SYS>>)")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
WINDOWS = "conv_id long, window long, formatted string, n_repeated long, loss array<struct<start:long,end:long>>, n_tokens long"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    tokens: int


def window_row(conv_id: int | None, number: int, repeated: list[Turn], new: list[Turn]) -> tuple:
    """One window; ``loss`` are code-point spans of the new assistant texts as written."""
    parts, loss, at = [], [], 0
    for k, turn in enumerate([*repeated, *new]):
        head, text = f"<|turn|>{escape(turn.role)}<|text|>", escape(turn.text)
        if k >= len(repeated) and turn.role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts.append(f"{head}{text}<|end|>")
        at += len(parts[-1])
    return conv_id, number, "".join(parts), len(repeated), loss, sum(t.tokens for t in [*repeated, *new])


def windows(turns: Iterator[tuple[int | None, Turn]], budget: int, history: int) -> Iterator[tuple]:
    """Windows of conversations whose turns come in order, holding one window at a time.

    A single turn that exceeds the budget alone stays whole, in a window with
    nothing but the system turn before it.
    """
    current: object = windows  # no conversation yet
    number, system, repeated, new, total = 0, [], [], [], 0
    recent: deque[Turn] = deque()
    for conv_id, turn in turns:
        if conv_id != current:
            if new:
                yield window_row(current, number, repeated, new)
            current, number, repeated, new, total = conv_id, 0, [], [], 0
            system = [turn] if turn.role == "system" else []
            recent.clear()
        elif new and total + turn.tokens > budget:
            yield window_row(current, number, repeated, new)
            base = sum(t.tokens for t in system)
            room = min(history, budget - base - turn.tokens)
            kept: list[Turn] = []
            for old in reversed(recent):
                room -= old.tokens
                if room < 0:
                    break
                kept.insert(0, old)
            number, repeated, new = number + 1, [*system, *kept], []
            total = sum(t.tokens for t in repeated)
        new.append(turn)
        total += turn.tokens
        if turn is not (system or [None])[0]:
            recent.append(turn)
            while len(recent) > 1 and sum(t.tokens for t in recent) > history:
                recent.popleft()
    if new:
        yield window_row(current, number, repeated, new)


def training_windows(conversations: DataFrame, tokenizer: str, *, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of at most ``budget`` tokens: ``conv_id, window, formatted, n_repeated, loss, n_tokens``.

    ``conversations`` has ``conv_id, turn, role, text``; null roles and texts
    count as empty, and turns with equal numbers follow the order of role and
    text. ``n_repeated`` turns at the start of a window repeat earlier ones.
    Turns stream through a task in order, so a conversation of any length needs
    the memory of one window.
    """

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer)
        encoder.encode_special_tokens = True

        def turns() -> Iterator[tuple[int | None, Turn]]:
            for batch in batches:
                written = [f"{role}\n{text}\n" for role, text in zip(batch.role, batch.text, strict=True)]
                counts = [len(e.ids) for e in encoder.encode_batch(written, add_special_tokens=False)]
                for conv_id, role, text, n in zip(batch.conv_id, batch.role, batch.text, counts, strict=True):
                    yield None if pd.isna(conv_id) else int(conv_id), Turn(role, text, n)

        rows = []
        for row in windows(turns(), budget, history):
            rows.append(row)
            if len(rows) == 1000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    ordered = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(make, WINDOWS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "window", "formatted", "n_repeated", "loss", "n_tokens"])
    return frame.astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation says, read from its windows alone.

    Returns ``conv_id, n_turns, turns_sha256`` (each new turn's role and text,
    a line feed after both), ``loss_chars, loss_sha256`` (the text under the loss
    mask) and ``formatted_chars``. Windows stream through in order.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[list] = []
        current: object = digest
        for batch in batches:
            for conv_id, text, repeated, loss in zip(
                batch.conv_id, batch.formatted, batch.n_repeated, batch.loss, strict=True
            ):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if conv_id != current:
                    current = conv_id
                    rows.append([conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                row = rows[-1]
                for k, turn in enumerate(TURN.finditer(text)):
                    if k >= repeated:
                        row[1] += 1
                        row[2].update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode("utf-8", "replace"))
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    row[3] += len(said)
                    row[4].update(said.encode("utf-8", "replace"))
                row[5] += len(text)
            if len(rows) > 1:
                yield finished(rows[:-1])
                rows = rows[-1:]
        if rows:
            yield finished(rows)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def finished(rows: list[list]) -> pd.DataFrame:
        done = [(a, n, turns.hexdigest(), m, loss.hexdigest(), size) for a, n, turns, m, loss, size in rows]
        return pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInPandas(digest, schema)
