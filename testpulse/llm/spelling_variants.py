"""Group the spelling variants of a corpus's words under their most frequent form.

Two words that differ by one letter inserted, deleted or replaced have almost the same letter counts: their
squared distance is one (an insertion) or two (a replacement). Words are put into blocks by how often they
use each of a few groups of letters, so such words lie in the same block or in one that differs by a letter.
Matrix products of the blocks' letter counts give all squared distances at once, and only pairs at the right
distance are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from testpulse.llm.tables import stored

# Letters are the Latin ones up to U+00FF, so each fits in a byte.
_WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
_REMEMBERED_WORDS = 400_000
_LETTERS = 26 + 64
_DIMENSION = np.zeros(256, np.int64)
_DIMENSION[ord("a") : ord("z") + 1] = np.arange(26)
_DIMENSION[0xC0:] = np.arange(26, _LETTERS)
# Letter groups of a block's number: counts take ten bits each, so a letter more adds a fixed amount.
_GROUPS = 6
_STEPS = [1 << 10 * g for g in range(_GROUPS)]
_TILE_WORDS = 2048
_TILE_BYTES = 1 << 20
_PAIRS_AT_ONCE = 1 << 22


def _count_words(thinned_by: int):
    """A function for ``mapInArrow``: (id, text) batches to words with their numbers of occurrences."""

    def flush(counts: Counter) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                # Bytes are lower-cased from A to Z only.
                for word, n in Counter(_WORD.findall(text.as_py().encode().lower().decode())).items():
                    draw = zlib.crc32(word.encode(), seed) if thinned_by else 1
                    if thinned_by and draw % thinned_by == 0:
                        gone = draw % len(word)
                        word = word[:gone] + word[gone + 1 :]
                    counts[word] += n
                if len(counts) > _REMEMBERED_WORDS:
                    yield flush(counts)
        yield flush(counts)

    return run


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3, thinned_by: int = 97) -> DataFrame:
    """``(word, n)`` for the words of all texts: runs of Latin letters, with A to Z lower-cased.

    To have typing errors to find, one in ``thinned_by`` words loses a letter wherever it occurs in a
    document; the checksum of ``<doc_id>:<word>`` decides which. 0 leaves all words as they are.
    """
    return docs.where("text is not null").select("doc_id", "text").mapInArrow(_count_words(thinned_by), "word string, n bigint").where(
        F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@F.arrow_udf(LongType())
def _block(words: pa.Array) -> pa.Array:
    """The number of each word's block: how often it uses each group of letters."""
    steps = np.array(_STEPS, np.int64)
    letters = [np.frombuffer(word.as_py().encode("latin-1"), np.uint8) % _GROUPS for word in words]
    return pa.array([int(steps[x].sum()) for x in letters], pa.int64())


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block to tiles: at most ``_TILE_WORDS`` words of one block, or about ``_TILE_BYTES``."""
    block, number, size, words, counts = None, 0, 0, [], []

    def tile() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([number], pa.int32()), pa.array([words], pa.list_(pa.string())),
             pa.array([counts], pa.list_(pa.int64()))], ["block", "tile", "words", "counts"])

    for batch in batches:
        for of, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            if words and (of != block or len(words) == _TILE_WORDS or size > _TILE_BYTES):
                yield tile()
                number = number + 1 if of == block else 0
                size, words, counts = 0, [], []
            block = of
            size += len(word)
            words.append(word)
            counts.append(n)
    if words:
        yield tile()


class _Letters:
    """The words of a tile as a matrix of letters, padded with zeros, and one of letter counts."""

    def __init__(self, words: list[str]) -> None:
        data = [word.encode("latin-1") for word in words]
        self.lengths = np.array([len(x) for x in data])
        width = int(self.lengths.max()) + 1
        self.rows = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in data), np.uint8).reshape(len(data), width)
        word, place = np.nonzero(self.rows)
        cells = word * _LETTERS + _DIMENSION[self.rows[word, place]]
        # Products of counts stay exact: below 2^24 single precision holds all integers.
        kind = np.float32 if width < 2048 else np.float64
        self.counts = np.bincount(cells, minlength=len(data) * _LETTERS).reshape(-1, _LETTERS).astype(kind)
        self.squares = (self.counts**2).sum(axis=1)


def _one_edit(a: _Letters, b: _Letters, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by one letter; ``b``'s word is as long as ``a``'s or one letter longer."""
    width = min(a.rows.shape[1], b.rows.shape[1])
    x, y = a.rows[i, :width], b.rows[j, :width]
    differ = x != y
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    longer = b.lengths[j] > a.lengths[i]
    # After an inserted letter, the longer word's letters stand one place further right.
    shifted = np.zeros_like(x)
    rest = b.rows[j, 1 : width + 1]
    shifted[:, : rest.shape[1]] = rest
    after = np.arange(width) >= first[:, None]
    return np.where(longer, ~((x != shifted) & after).any(axis=1), differ.sum(axis=1) == 1)


def near_pairs(a: _Letters, b: _Letters) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of two tiles that differ by exactly one letter; those of ``b`` aren't shorter."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    step = max(1, _PAIRS_AT_ONCE // len(b.lengths))
    used = np.flatnonzero(a.counts.any(axis=0) & b.counts.any(axis=0))
    right = b.counts[:, used].T
    for at in range(0, len(a.lengths), step):
        block = slice(at, at + step)
        distance = a.squares[block, None] + b.squares - 2 * (a.counts[block][:, used] @ right)
        # One for an insertion, two for a replacement.
        i, j = np.nonzero(distance == 2 - (b.lengths - a.lengths[block, None]))
        i += at
        most = max(1, _PAIRS_AT_ONCE * 4 // a.rows.shape[1])
        for part in range(0, len(i), most):
            x, y = i[part : part + most], j[part : part + most]
            near = _one_edit(a, b, x, y)
            found.append((x[near], y[near]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _best(words: np.ndarray, counts: np.ndarray, own: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For each word in ``own``: its number of near words and the most frequent one, the smallest if equal.

    ``words`` are in code-point order.
    """
    order = np.lexsort((other, -counts[other], own))
    firsts = np.flatnonzero(np.diff(own[order], prepend=-1))
    sizes = np.diff(np.append(firsts, len(order)))
    return zip(own[order[firsts]].tolist(), sizes.tolist(), other[order[firsts]].tolist())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of tiles to one row per word with near words in the other tile."""
    for batch in batches:
        out: list[tuple[str, int, str, int]] = []
        for row in batch.to_pylist():
            same = row["other_words"] is None
            a = _Letters(row["words"])
            b = a if same else _Letters(row["other_words"])
            i, j = near_pairs(a, b)
            if not len(i):
                continue
            words = row["words"] if same else row["words"] + row["other_words"]
            counts = np.array(row["counts"] if same else row["counts"] + row["other_counts"])
            if not same:  # within one tile each pair is found from both sides
                j = j + len(row["words"])
                i, j = np.concatenate([i, j]), np.concatenate([j, i])
            order = np.argsort(np.array(words, object), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            out += [(words[order[own]], near, words[order[best]], int(counts[order[best]]))
                    for own, near, best in _best(order, counts[order], rank[i], rank[j])]
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
            ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word of ``words(word, n)`` that has near words.

    ``form`` is the near word with the largest ``n``, the smallest in code-point order if several have it.
    """
    tiles = stored(words.select(_block("word").alias("block"), "word", "n").repartition("block").sortWithinPartitions("block", "word").mapInArrow(
        _tiles, "block bigint, tile int, words array<string>, counts array<bigint>"), "word-tiles")
    # The same letters by group, one letter more, or one letter of a group for one of a later group.
    steps = [0, *_STEPS, *(up - down for k, up in enumerate(_STEPS) for down in _STEPS[k + 1 :])]
    reach = tiles.withColumn("step", F.explode(F.array(*(F.lit(s).cast("bigint") for s in steps)))).withColumn("near", F.col("block") + F.col("step"))
    others = tiles.select(F.col("block").alias("near"), F.col("tile").alias("other"), F.col("words").alias("other_words"), F.col("counts").alias("other_counts"))
    itself = (F.col("step") == 0) & (F.col("other") == F.col("tile"))
    pairs = reach.join(others, "near").where((F.col("step") != 0) | (F.col("other") >= F.col("tile"))).select(
        "words", "counts", F.when(~itself, F.col("other_words")).alias("other_words"), F.when(~itself, F.col("other_counts")).alias("other_counts"))
    links = pairs.mapInArrow(_compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form"))).alias("best")
    return links.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word of ``words(word, n)`` with its more usual ``form`` and the ``root`` that forms lead to.

    A word's form is its most frequent near word, if that occurs at least ``times`` (2 or more) times as
    often. ``root`` is the last of its form, that form's form and so on, or the word itself. Words must be
    distinct and hold Latin letters only. No words give no rows; words may have any length.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).withColumnRenamed("form", "usual")
    often = F.col("form_n") >= times * F.col("n")
    joined = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("usual")).alias("form"),
        F.when(often, F.col("form_n")).alias("form_n")), "forms")
    # Counts at least double along a chain, so it is short; each pass also halves what is left of it.
    roots = joined.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return joined.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
