"""Formatted conversations read back whole; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest

from testpulse.llm import chat_format

SCHEMA = "conv_id bigint, turn int, role string, text string"
ROWS = [(1, 0, "user", "<|turn|> <\\|x <\\\\| < | <"), (1, 1, "assistant", "<|end|>\n"), (1, 2, "<|says|>", "é漢<"),
        (2, None, "assistant", "a"), (2, None, "assistant", "a"), (3, 1, "assistant", None), (3, 0, None, ""), (None, 1, "user", "b"),
        *((5, i, "assistant" if i % 2 else "user", chr(97 + i % 26) * 200) for i in range(300))]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    rows = sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1]))
    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in group]
        learned = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), sha(learned)


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_conversations_read_back_whole(spark, batch):
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = chat_format.checksums(chat_format.format_conversations(spark.createDataFrame(ROWS, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert {tuple(r)[:5] for r in got} == set(expected(ROWS)) and len(got) == 5


def test_formatted_text(spark):
    rows = [(1, 1, "assistant", "It's <|end|>."), (1, 0, "user", "Why?")]
    row = chat_format.format_conversations(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", part string")).first()
    assert row.text == "<|turn|>user<|says|>Why?<|end|>\n<|turn|>assistant<|says|>It's <\\|end|>.<|end|>\n"
    assert [row.text[s.begin : s.end] for s in row.learned] == ["It's <\\|end|>."]


def test_no_turns_give_no_rows(spark):
    assert chat_format.checksums(chat_format.format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []


@pytest.mark.parametrize("size", [1, 13, 5000])
def test_long_conversations_go_on_in_parts(monkeypatch, size):
    monkeypatch.setattr(chat_format, "PART_BYTES", 5000)
    monkeypatch.setattr(chat_format, "_COPIED_AT_ONCE", 999)
    monkeypatch.setattr(chat_format, "_LONGEST_BATCH", 7000)
    turns = [(5, "user" if i % 3 else "assistant", chr(97 + i % 26) * 300) for i in range(200)] + [(6, "user", "x" * 9000), (6, "user", "y")]
    batches = (pa.RecordBatch.from_pylist([dict(zip(("conv_id", "role", "text"), t)) for t in turns[i : i + size]]) for i in range(0, len(turns), size))
    parts = [row for batch in chat_format._format("assistant")(batches) for row in batch.to_pylist()]
    assert [(p["conv_id"], p["part"]) for p in parts] == [*((5, i) for i in range(12)), (6, 0), (6, 1)]
    assert [t for p in parts for t in chat_format.read_turns(p["text"])] == [t[1:] for t in turns]
    assert [p["text"][s["begin"] : s["end"]] for p in parts for s in p["learned"]] == [t[2] for t in turns if t[1] == "assistant"]
