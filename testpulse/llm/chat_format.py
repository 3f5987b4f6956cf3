"""Turn conversations into training text with marked turns and a mask of what to learn.

Turns are put together column by column: the lengths of all marks, roles and texts give each one's place in
the result, and one pass copies their bytes there. No string is built per turn.

A turn reads ``<|turn|>role<|says|>text<|end|>`` and a new line. Wherever a role or text itself holds ``<|``,
with or without backslashes in between, it gets a backslash more, so marks are unmistakable and taking
one backslash away again gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
# A conversation's text begins a new part after so many bytes.
PART_BYTES = 1 << 24
_COPIED_AT_ONCE = 1 << 22
_LONGEST_BATCH = 1 << 26
_ESCAPED = re.compile(r"<\\(\\*)\|")


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.cast(pa.large_string()), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    """A role or text as it was before it was formatted."""
    return _ESCAPED.sub(r"<\1|", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    turns = (turn.removesuffix(END).split(SAYS) for turn in text.split(TURN)[1:])
    return [(unescape(role), unescape(said)) for role, said in turns]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and ends in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets[:-1], offsets[1:]


def _assemble(rows: pa.Table, firsts: np.ndarray, parts: np.ndarray, learned_role: str) -> pa.RecordBatch:
    """One text per group of turns; ``firsts`` has each group's first turn, ``parts`` its number."""
    roles, texts = (_escape(rows[name].combine_chunks()) for name in ("role", "text"))
    sources, begins, lengths, widths, at = [], [], [], [], 0
    for piece in (TURN, roles, SAYS, texts, END):
        if isinstance(piece, str):
            data, begin, end = np.frombuffer(piece.encode(), np.uint8), np.zeros(len(rows), np.int64), np.full(len(rows), len(piece))
            widths.append(end)
        else:
            data, begin, end = _bytes_of(piece)
            widths.append(pc.utf8_length(piece).to_numpy())
        sources.append(data)
        begins.append(begin + at)
        lengths.append(end - begin)
        at += len(data)
    source = np.concatenate(sources)
    length = np.stack(lengths, axis=1).ravel()
    ends = np.cumsum(length)
    shift = np.stack(begins, axis=1).ravel() - (ends - length)
    out = np.empty(int(ends[-1]), np.uint8)
    for low in range(0, len(out), _COPIED_AT_ONCE):
        high = min(low + _COPIED_AT_ONCE, len(out))
        first, last = np.searchsorted(ends, (low, high - 1), "right")
        inside = slice(first, last + 1)
        share = np.minimum(ends[inside], high) - np.maximum(ends[inside] - length[inside], low)
        np.take(source, np.arange(low, high) + np.repeat(shift[inside], share), out=out[low:high])
    bounds = np.append((ends - length)[firsts * 5], len(out)).astype(np.int32)
    text = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(bounds), pa.py_buffer(out))

    width = np.stack(widths, axis=1)
    turn_begins = np.cumsum(width.sum(axis=1)) - width.sum(axis=1)
    group_sizes = np.diff(np.append(firsts, len(rows)))
    said = turn_begins - np.repeat(turn_begins[firsts], group_sizes) + width[:, :3].sum(axis=1)
    learned = np.flatnonzero(pc.equal(rows["role"], learned_role).to_numpy())
    spans = pa.StructArray.from_arrays([pa.array(said[learned]), pa.array((said + width[:, 3])[learned])], ["begin", "end"])
    mask = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, np.append(firsts, len(rows))), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([rows["conv_id"].combine_chunks().take(pa.array(firsts)), pa.array(parts), text, mask],
                                      ["conv_id", "part", "text", "learned"])


def _format(learned_role: str):
    """A function for ``mapInArrow``: turns in order to formatted parts. The last part waits for more turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, 0  # ``before``: bytes of the held turns' conversation that are already out
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            if not len(rows):
                continue
            ids = rows["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            sizes = pc.binary_length(rows["text"]).to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff(ids, prepend=-1))
            sums = np.cumsum(sizes) - sizes
            base = sums[starts]
            base[0] -= before
            so_far = sums - np.repeat(base, np.diff(np.append(starts, len(ids))))
            part = so_far // PART_BYTES
            firsts = np.flatnonzero((np.diff(ids, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            yield from _in_batches(rows, sums, firsts, part, learned_role)
            held, before = rows.slice(firsts[-1]), int(so_far[firsts[-1]])
        if held is not None:
            yield _assemble(held, np.array([0]), np.array([before // PART_BYTES]), learned_role)

    return run


def _in_batches(rows: pa.Table, sums: np.ndarray, firsts: np.ndarray, part: np.ndarray, learned_role: str) -> Iterator[pa.RecordBatch]:
    """All groups but the last, about 64 MB at a time."""
    at, last = 0, len(firsts) - 1
    while at < last:
        to = min(last, max(at + 1, int(np.searchsorted(sums[firsts], sums[firsts[at]] + _LONGEST_BATCH))))
        yield _assemble(rows.slice(firsts[at], firsts[to] - firsts[at]), firsts[at:to] - firsts[at], part[firsts[at:to]], learned_role)
        at = to


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``(conv_id, part, text, learned)`` for the conversations in ``turns(conv_id, turn, role, text)``.

    ``learned`` lists the spans of ``text``, in code points, that ``learned_role`` said. A conversation is one
    row, part 0; one of more than 16 MB goes on in parts of rising numbers, cut between turns. Parts of a
    conversation follow each other in one partition, so tasks hold one part at a time, never a conversation.

    Turns go by ``turn`` (null first), equal ones by role and text; repeated rows are turns of their own.
    Null roles and texts are empty ones, and turns with a null ``conv_id`` form one conversation. No turns
    give no rows. Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        _format(learned_role), f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, part bigint, text string, "
        "learned array<struct<begin: bigint, end: bigint>>")


class _Checksums:
    """Running counts and checksums of one conversation."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, learned: list[dict]) -> None:
        self.formatted_chars += len(text)
        for role, said in read_turns(text):
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        for span in learned:
            said = unescape(text[span["begin"] : span["end"]])
            self.loss_chars += len(said)
            self.loss.update(said.encode())

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars}


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_one, kinds = None, None
    for batch in batches:
        done = []
        kinds = pa.schema([batch.schema.field("conv_id"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                           ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for conv_id, text, learned in zip(batch["conv_id"].to_pylist(), batch["text"], batch["learned"]):
            if open_one is None or open_one.conv_id != conv_id:
                done += [open_one.row()] if open_one else []
                open_one = _Checksums(conv_id)
            open_one.add(text.as_py(), learned.as_py())
        if done:
            yield pa.RecordBatch.from_pylist(done, kinds)
    if open_one:
        yield pa.RecordBatch.from_pylist([open_one.row()], kinds)


def checksums(formatted: DataFrame) -> DataFrame:
    """What each conversation says when read back from its formatted text, as counts and checksums.

    ``turns_sha256`` covers role, new line, text and new line of every turn, ``loss_sha256`` the learned texts.
    Takes the rows as :func:`format_conversations` returns them, a conversation's parts in order.
    """
    return formatted.mapInArrow(_read_back, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
                                "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
