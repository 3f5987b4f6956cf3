"""Pack tokenised documents into fixed windows by concatenating and cutting.

All documents form one long token stream that is cut every ``window`` tokens, so only the last
sequence is padded. The stream is never put together in one place: every task tokenises its
documents and numbers their tokens from zero, a prefix sum over the tasks' totals gives each task
its global offset, and each document then knows which windows it falls into. A document that
crosses a window's end, or a task's end, leaves a piece on both sides.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from testpulse.llm import workers
from testpulse.llm.tables import stored

# How byte-level BPE cuts a text before merging (contractions, letters, digits, other signs, space).
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space followed by white space or by the text's end, where tokens may span both.
_ODD_SPACE = re.compile(r" (?=\s|$)")
_WORD_START = re.compile(r" (?=\S)")
# Words whose ids a task remembers before it starts afresh (about 150 bytes each).
_REMEMBERED_WORDS = 400_000
_ID_BYTES = 4


class WordTokens:
    """Token ids of texts, put together from the ids of their words.

    With a byte-level BPE tokenizer no token spans a space and what stands before it when a
    character other than white space follows, so a text's ids are those of its words. Each word is
    tokenised once and remembered.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.first: dict[str, bytes] = {}  # words that start a text
        self.later: dict[str, bytes] = {}  # words that follow a space

    def _learn(self, known: dict[str, bytes], words: set[str], space: str) -> None:
        encode = self.tokenizer.encode_ordinary
        for word in words - known.keys():
            known[word] = np.array(encode(space + word), "<u4").tobytes()

    def of_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.first) + len(self.later) > _REMEMBERED_WORDS:
            self.first, self.later = {}, {}
        words = [_WORD_START.split(text) if _ODD_SPACE.search(text) else text.split(" ") for text in texts]
        heads = [x.pop(0) for x in words]
        self._learn(self.first, set(heads), "")
        self._learn(self.later, set().union(*words), " ")
        later = self.later.__getitem__
        return [self.first[head] + b"".join(map(later, rest)) for head, rest in zip(heads, words)]


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    """The tokenizer; a Python worker keeps it from task to task."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("byte_bpe", pat_str=TOKEN_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _tokenise(ranks: bytes, end_id: int):
    """A function for ``mapInArrow``: (id, text) batches to token rows numbered within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are remembered for one task only: the worker goes on to others, which need the memory.
        words, end = WordTokens(_encoding(ranks)), np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                tokens = [x + end for x in words.of_texts([text or "" for text in rows.column(1).to_pylist()])]
                counts = np.array([len(x) // _ID_BYTES for x in tokens], np.int64)
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(tokens), pa.int32()), pa.array(starts),
                     pa.array(counts), pa.array(tokens, pa.binary())],
                    ["id", "part", "start", "n_tokens", "tokens"])

    return run


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of documents in sequences of exactly ``window`` tokens (the last may be shorter).

    One row per piece: the id column, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``, ``offset`` in the
    sequence and ``tokens``, the ids as little-endian unsigned 32-bit integers.

    A null or empty text is a document of one token, the closing one. Repeated rows and null ids
    are packed like any other; no documents give no rows. Other columns are ignored. The token
    table is written to the checkpoint folder, so that a lost executor can't renumber it.
    ``tokenizer_file`` holds the ranks of a byte-level BPE vocabulary in tiktoken's format; it is
    read on the driver and travels with the tasks. Names of special tokens are ordinary text.
    """
    with open(tokenizer_file, "rb") as file:
        ranks = file.read()
    id_type = docs.schema[id_column].dataType.simpleString()
    tokens = stored(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            workers.tidy(_tokenise(ranks, end_id)),
            f"id {id_type}, part int, start bigint, n_tokens bigint, tokens binary"),
        "tokens")
    # One row per task, so the running total fits one task and the result fits every executor.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    placed = tokens.join(F.broadcast(totals.select("part", before.alias("base"))), "part").withColumn(
        "start", F.col("start") + F.col("base"))

    first, count = F.col("start"), F.col("n_tokens")

    def piece(sequence):
        begin = F.greatest(first, sequence * window)
        length = F.least(first + count, (sequence + 1) * window) - begin
        return F.struct(
            (begin - first).alias("start"), length.alias("length"), sequence.alias("sequence_id"),
            (begin - sequence * window).alias("offset"),
            F.substring("tokens", ((begin - first) * _ID_BYTES + 1).cast("int"),
                        (length * _ID_BYTES).cast("int")).alias("tokens"))

    sequences = F.sequence(F.floor(first / window), F.floor((first + count - 1) / window))
    return placed.select(F.col("id").alias(id_column), count.alias("doc_tokens"),
                         F.explode(F.transform(sequences, piece)).alias("piece")).select(
        id_column, "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset",
        "piece.tokens")
