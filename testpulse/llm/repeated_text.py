"""Remove text that repeats anywhere earlier in the corpus, byte by byte.

A byte goes if a string of ``width`` bytes that covers it also starts earlier. Every such string
holds at least one anchor: the short run of bytes with the smallest hash in it, which is the same in
each copy. Anchors seen once can't lie in a repeat. The surroundings of the others are sorted by
anchor and cut into runs of bounded length. In each run a suffix array is refined by doubling until
suffixes are told apart by ``width`` bytes; suffixes that still tie are repeats. An anchor may go on
in other runs, so the strings around a run's first and last anchor are compared across runs as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from testpulse.llm import bloom, workers
from testpulse.llm.hashing import byte_values, run_hashes
from testpulse.llm.tables import stored

_GRAM = 32
_LAST = (1 << 63) - 1


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size, n = 1, len(values) - width + 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:n], values[width - size : width - size + n])


def anchors(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that are smallest in some string of ``width`` bytes."""
    if len(data) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams, span = run_hashes(byte_values(data), _GRAM), width - _GRAM + 1
    low = np.pad(_sliding(grams, span, np.minimum), span - 1)
    places = np.flatnonzero(_sliding(low, span, np.maximum) == grams)
    return places, grams[places]


def _count_anchors(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text.as_py() or b"", width)[1] for text in batch.column(0)]
            grams, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return run


def _surroundings(width: int, repeated: np.ndarray):
    """Anchors that may repeat, with the bytes around them; copies within a batch are settled here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch.column(1)]
            keys = [(i, xxhash.xxh64_intdigest(t, 42) >> 1) for i, t in zip(batch.column(0).to_pylist(), texts)]
            seen: dict[bytes, tuple] = {}
            rows = []
            for row in sorted(range(len(texts)), key=keys.__getitem__):
                data, (doc, text_hash) = texts[row], keys[row]
                places, grams = anchors(data, width)
                hit = bloom.may_contain(repeated, grams)
                for place, gram in zip(places[hit].tolist(), grams[hit].view(np.int64).tolist()):
                    begin, end = max(0, place + _GRAM - width), min(place + width, len(data))
                    around = data[begin:end]
                    if seen.setdefault(around, (doc, text_hash, begin)) < (doc, text_hash, begin):
                        if rows and rows[-1][:3] == (None, doc, text_hash) and rows[-1][4] >= begin:
                            begin = rows.pop()[3]
                        rows.append((None, doc, text_hash, begin, end, None))
                    else:
                        rows.append((gram, doc, text_hash, begin, None, around))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()])],
                ["gram", "doc", "text_hash", "begin", "end", "around"])

    return run


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of every suffix by its first ``width`` bytes; equal strings have equal ranks.

    Ranks by ``k`` bytes give those by ``2 k``. Suffixes that are already alone are left as they are.
    Bytes after the end count as zero.
    """
    n = len(data)
    padded, rank = np.pad(data, (0, 8)).astype(np.uint64), np.zeros(n, np.uint64)
    for i in range(8):
        rank = (rank << np.uint64(8)) | padded[i : i + n]
    order, size = np.argsort(rank, kind="stable"), 8
    new = np.r_[True, np.diff(rank[order]) != 0]
    del padded, rank  # the ranks by eight bytes are all that the loop needs
    ranks = np.empty(n, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    while size < width:
        step = min(size, width - size)
        alone = new & np.r_[new[1:], True]
        ties = np.flatnonzero(~alone)
        suffix = order[ties]
        after = np.where(suffix + step < n, ranks[np.minimum(suffix + step, n - 1)], 0)
        again = np.lexsort((after, ranks[suffix]))
        suffix, after = suffix[again], after[again]
        order[ties] = suffix
        new[ties] |= np.r_[True, np.diff(after) != 0] if len(ties) else False
        ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
        size += step
    return ranks


def repeats(docs: np.ndarray, begins: np.ndarray, pieces: list[bytes], goes_on: np.ndarray,
            width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs whose strings also start earlier in ``pieces``, and strings to compare with other pieces.

    Runs are rows of document number, begin and end. The strings are those of the pieces that
    ``goes_on`` marks, each once, with document number and begin of its earliest start.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ranks = suffix_ranks(data, width)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(ranks)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(place + width <= sizes[piece])
    start = (docs[piece[whole]] << 32) + begins[piece[whole]] + place[whole]
    order = np.lexsort((start, ranks[whole]))
    whole, start = whole[order], start[order]
    heads = np.flatnonzero(np.r_[True, np.diff(ranks[whole]) != 0])
    later = np.unique(start[start > np.repeat(start[heads], np.diff(np.r_[heads, len(start)]))])
    cut = np.flatnonzero(np.diff(later) > width)
    first, last = later[np.r_[0, cut + 1]] if len(later) else later, later[np.r_[cut, -1]] if len(later) else later
    heads = heads[np.logical_or.reduceat(goes_on[piece[whole]], heads)]
    strings = np.lib.stride_tricks.sliding_window_view(data, width)[whole[heads]]
    return (np.stack([first >> 32, first & 0xFFFFFFFF, (last & 0xFFFFFFFF) + width], 1),
            np.stack([start[heads] >> 32, start[heads] & 0xFFFFFFFF], 1), strings)


def _compare(width: int):
    """Settle each batch, which is one run of the sorted surroundings."""

    def settle(batch: pa.RecordBatch) -> pa.RecordBatch:
        gram, doc, text_hash, begin = (batch[c].to_numpy() for c in ("gram", "doc", "text_hash", "begin"))
        around = batch["around"].to_pylist()
        keys, number = np.unique(np.stack([doc, text_hash], 1), axis=0, return_inverse=True)
        number = number.reshape(-1)
        seen: dict[bytes, tuple[int, int]] = {}
        out, left = [], []
        for row in np.lexsort((begin, number)):  # equal surroundings at another place need no suffix array
            place = int(number[row]), int(begin[row])
            if seen.setdefault(around[row], place) != place:
                out.append((*place, place[1] + len(around[row])))
            else:
                left.append(row)
        left = np.array(left)
        _, which, counts = np.unique(gram[left], return_inverse=True, return_counts=True)
        goes_on = (gram[left] == gram[0]) | (gram[left] == gram[-1])
        used = (counts[which] > 1) | goes_on  # a piece that holds its anchor twice comes once for each
        left = left[used]
        found, firsts, strings = np.empty((0, 3), np.int64), np.empty((0, 2), np.int64), np.empty((0, width), np.uint8)
        if len(left):
            found, firsts, strings = repeats(number[left], begin[left], [around[i] for i in left], goes_on[used], width)
        found = np.concatenate([np.array(out, np.int64).reshape(-1, 3), found, np.c_[firsts, firsts[:, 1] + width]])
        strings = pa.Array.from_buffers(pa.binary(width), len(strings), [None, pa.py_buffer(np.ascontiguousarray(strings))])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[found[:, 0], 0]), pa.array(keys[found[:, 0], 1]), pa.array(found[:, 1]), pa.array(found[:, 2]),
             pa.concat_arrays([pa.nulls(len(found) - len(strings), pa.binary()), strings.cast(pa.binary())])],
            ["doc", "text_hash", "begin", "end", "string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield settle(batch)

    return run


def _listed(hashes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bloom.may_contain(hashes, batch["hash"].to_numpy().view(np.uint64))))

    return run


def _later_across_runs(firsts: DataFrame) -> DataFrame:
    """Starts of each string but the earliest, from one start per string and run."""
    hashed = firsts.select(F.xxhash64("string").alias("hash"), "string", "doc", "text_hash", "begin", "end")
    # Most strings are in one run only. They go before whole strings are sent around and compared.
    shared = bloom.build(hashed.groupBy("hash").count().where("count > 1").select("hash"))
    places = hashed.mapInArrow(_listed(shared), hashed.schema).groupBy("string").agg(
        F.collect_set(F.struct("doc", "text_hash", "begin", "end")).alias("places"))
    return places.select(F.array_min("places").alias("first"), F.explode("places").alias("place")).where(
        "place > first").select("place.*")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data, kept, at, removed, runs = text.as_py() or b"", [], 0, 0, 0
            reach = -1
            for span in sorted((s["begin"], s["end"]) for s in spans.as_py() or []):
                runs += span[0] > reach
                if span[0] > at:
                    kept.append(data[at : span[0]])
                removed += max(0, span[1] - max(at, span[0]))
                at = reach = max(at, span[1])
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                         ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Every document with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text``.

    Documents come in the order of the integer ``doc_id``, null ids last. Rows with the same id and
    text count as one document, so they don't remove each other. Null text is empty. A cut inside a
    character leaves stray bytes, which ``kept_text`` drops and ``kept_sha256`` counts. Other columns
    of ``docs`` come along; those named like the results are replaced.
    """
    if width < _GRAM:
        raise ValueError(f"width must be at least {_GRAM}")
    data = F.col("text").cast("binary")
    counts = docs.select(data).mapInArrow(workers.tidy(_count_anchors(width)), "gram bigint, n bigint")
    repeated = bloom.build(counts.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    found = stored(docs.select(order.alias("doc"), data.alias("data")).mapInArrow(
        workers.tidy(_surroundings(width, repeated)),
        "gram bigint, doc bigint, text_hash bigint, begin bigint, end bigint, around binary"), "surroundings")
    order_of_runs = ["gram", "doc", "text_hash", "begin"]
    # Ranges, unlike hashes, spread the rows of a frequent anchor over many tasks.
    compared = stored(found.where("gram is not null").select(*order_of_runs, "around").repartitionByRange(
        *order_of_runs).sortWithinPartitions(*order_of_runs).mapInArrow(
        workers.tidy(_compare(width)), "doc bigint, text_hash bigint, begin bigint, end bigint, string binary"), "compared")
    span = ["doc", "text_hash", "begin", "end"]
    spans = found.where("gram is null").select(span).union(compared.where("string is null").select(span)).union(
        _later_across_runs(compared.where("string is not null"))).groupBy("doc", "text_hash").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))
    results = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    others = docs.drop(*results)
    keyed = others.select(F.struct(*[others[c] for c in others.columns]).alias("row"), order.alias("doc"),
                          F.coalesce(data, F.lit(b"")).alias("data")).withColumn(
        "text_hash", F.shiftrightunsigned(F.xxhash64("data"), 1))
    joined = keyed.join(spans, ["doc", "text_hash"], "left").select("row", "data", "spans")
    return joined.mapInArrow(workers.tidy(_cut), T.StructType([
        T.StructField("row", joined.schema["row"].dataType), *[T.StructField(c, T.LongType()) for c in results[:3]],
        *[T.StructField(c, T.StringType()) for c in results[3:]]])).select("row.*", *results)
