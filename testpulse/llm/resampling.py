"""Draw the documents that look most like a target text, by importance resampling.

Every document is weighed by how much likelier its words and word pairs are in the target than in the
corpus, with both distributions counted over hashed buckets. Adding Gumbel noise to the weights and taking
the highest sums draws documents without replacement in proportion to their weights. The cut-off is found
by quickselect: a few random keys split the rows, exact counts tell which part holds the cut-off, and the
search goes on in that part, so only the drawn documents are ever sorted.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from testpulse.llm.tables import stored

_BLOCK_BYTES = 1 << 25
_BLOCK_WORDS = 100_000
# Longer words get their checksums one by one.
_SHORT = 64
_PIVOTS = 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_first : _last + 1] = True


@functools.cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 taken apart, as it is linear up to a constant.

    ``place[d, b]`` is what byte ``b`` adds when ``d`` bytes follow it, ``zeros[n]`` the checksum of ``n``
    zero bytes, and ``shift[n, k, b]`` what byte ``k`` of a checksum becomes when ``n`` bytes follow.
    """
    zeros = [zlib.crc32(bytes(n)) for n in range(_SHORT + 2)]
    place = [[zlib.crc32(bytes([b]) + bytes(d)) ^ zeros[d + 1] for b in range(256)] for d in range(_SHORT)]
    shift = [[[zlib.crc32(bytes(n), b << 8 * k) ^ zeros[n] for b in range(256)] for k in range(4)] for n in range(_SHORT + 2)]
    return np.array(place, np.uint32), np.array(zeros, np.uint32), np.array(shift, np.uint32)


def _followed(checksums: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The share of ``checksums`` in the checksum of texts that go on for ``by`` (at most 65) bytes."""
    parts, shift = checksums.astype("<u4").view(np.uint8).reshape(-1, 4), _crc_tables()[2]
    return shift[by, 0, parts[:, 0]] ^ shift[by, 1, parts[:, 1]] ^ shift[by, 2, parts[:, 2]] ^ shift[by, 3, parts[:, 3]]


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each word of ``data``."""
    place, zeros, _ = _crc_tables()
    out = np.empty(len(starts), np.uint32)
    for at in range(0, len(starts), _BLOCK_WORDS):
        block = slice(at, at + _BLOCK_WORDS)
        start, length = starts[block], np.minimum(lengths[block], _SHORT)
        ends = np.cumsum(length)
        begins = ends - length
        byte = np.arange(ends[-1])
        after = np.repeat(ends - 1, length) - byte
        out[block] = np.bitwise_xor.reduceat(place[after, data[byte + np.repeat(start - begins, length)]], begins) ^ zeros[length]
    for i in np.flatnonzero(lengths > _SHORT):
        out[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return out


def _pair_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, a space and the next word."""
    space, follow = np.uint32(zlib.crc32(b" ")), np.minimum(lengths[1:], _SHORT)
    out = _followed(words[:-1], follow + 1) ^ _followed(np.full(len(follow), space), follow) ^ words[1:]
    for i in np.flatnonzero(lengths[1:] > _SHORT):
        begin = starts[i + 1]
        out[i] = zlib.crc32(data[begin : begin + lengths[i + 1]], zlib.crc32(b" ", int(words[i])))
    return out


def _features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the buckets of each word and of the pair it begins, and each text's first word.

    A text's last word begins no pair; its bucket is ``buckets``. The second array has one more element, the
    number of words. Blocks hold about 32 MB, or one longer text.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        data = _LOWER[everything[offsets[first] : offsets[last]]]
        inside = np.concatenate([[False], _IN_WORD[data], [False]])
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cut = bounds[inside[bounds] & inside[bounds + 1]]  # two texts meet within a run of word bytes
        begins[cut] = ends[cut] = True
        starts = np.flatnonzero(begins)
        lengths = np.flatnonzero(ends) - starts
        firsts = np.searchsorted(starts, bounds)
        found = np.full((len(starts), 2), buckets, np.int64)
        if len(starts):
            words = _word_checksums(data, starts, lengths)
            found[:, 0] = words % np.uint32(buckets)
            found[:-1, 1] = _pair_checksums(data, starts, lengths, words) % np.uint32(buckets)
            found[firsts[1:][firsts[1:] > 0] - 1, 1] = buckets
        yield found, firsts
        first = last


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for found, _ in _features(batch.column(0), buckets):
                total += np.bincount(found.ravel(), minlength=buckets + 1)
        seen = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.where("text is not null").select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()  # at most one row per bucket
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target; every count gets one more."""
    size = len(corpus)
    return np.floor(1000 * np.log((target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size)))).astype(np.int64)


def _weigh(gains: np.ndarray):
    """A function for ``mapInArrow``: (id, text) batches to each text's counts and mean gain."""
    padded = np.append(gains, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, firsts in _features(batch.column(1), len(gains)):
                sums = np.concatenate([[0], np.cumsum(padded[found].sum(axis=1))])
                words = np.diff(firsts)
                features = np.maximum(2 * words - 1, 0)
                weight = (sums[firsts[1:]] - sums[firsts[:-1]]) // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(words)), pa.array(words), pa.array(features), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"])
                at += len(words)

    return run


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(even)))


def kth_key(rows: DataFrame, k: int):
    """The ``k``-th smallest value (from 1) of the struct column ``key``, or None if there is none.

    Random keys of the part that is still open split it; the exact numbers of rows below and at each of them
    tell where the search goes on. Each pass leaves about a sixteenth of the rows.
    """
    rows, passes = rows.select("key"), 0
    kind = rows.schema["key"].dataType
    if k < 1:
        return None

    def literal(key) -> Column:
        return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, kind)))

    above = below = None
    while True:
        part = rows
        if above is not None:
            part = part.where(F.col("key") > literal(above))
        if below is not None:
            part = part.where(F.col("key") < literal(below))
        picked = part.orderBy(F.xxhash64("key", F.lit(passes)), "key").limit(_PIVOTS).distinct().orderBy("key").collect()
        pivots = [tuple(r.key) for r in picked]
        if not pivots:
            return None
        counts = rows.agg(*(F.count_if(F.col("key") < literal(p)) for p in pivots), *(F.count_if(F.col("key") <= literal(p)) for p in pivots)).first()
        for pivot, before, upto in zip(pivots, counts[: len(pivots)], counts[len(pivots) :]):
            if before < k <= upto:
                return pivot
            if k <= before:
                below = pivot
                break
            above = pivot
        passes += 1


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` (1, 2, ...) by ``key``: ranges of keys are numbered apart, each from its offset."""
    ranges = stored(rows.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "drawn")
    before = ranges.groupBy("range").count().select("range", F.expr("sum(count) over (order by range) - count").alias("before"))
    return ranges.join(before, "range").withColumn(
        "rank", F.expr("before + row_number() over (partition by range order by key)")).drop("range", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every document with its ``weight``, its noisy ``score`` and, if drawn, its ``rank``.

    ``percent`` of the documents with ``least_words`` words or more are drawn (rounded down), highest scores
    first; equal scores go by the smaller ``doc_id``, null last. Words are runs of ASCII letters, digits and
    all characters beyond ASCII; only A to Z are lower-cased. A word's and a pair's bucket is the CRC-32 of
    its UTF-8 bytes.

    Null and empty texts have no features and the weight 0. Repeated rows are weighed and drawn each on its
    own; an empty corpus gives no rows, an empty target is an even one. Texts may have any length. Other
    columns are ignored. Scores are written to the checkpoint folder, as several passes read them.
    """
    gains = bucket_gains(_bucket_counts(docs, buckets), _bucket_counts(target, buckets))
    weighed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _weigh(gains), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scores").withColumn(
        "key", F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id")))
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    last = kth_key(scored.where(able), drawn)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    wins = able & (F.col("key") <= F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(last, scored.schema["key"].dataType))))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint")  # equal rows may reach beyond the last place
    return _ranked(scored.where(wins)).select(*columns, rank.alias("rank")).unionByName(
        scored.where(~wins).select(*columns, F.lit(None).cast("bigint").alias("rank")))
