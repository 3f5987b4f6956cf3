"""Group documents whose sets of word n-grams have a high Jaccard similarity.

The join is a sparse product of the document by n-gram matrix with itself, cut down by bounds that
follow from set sizes. Two sets of similarity ``t`` share one of their ``n - ceil(t n) + 1`` rarest
n-grams, so only those columns are multiplied, in blocks of rows, and only for pairs whose sizes allow
``t``. N-grams lie in 256 blocks, and each set knows in which of them it has an odd number. Where two sets
that meet differ in that, they differ in an n-gram, so most pairs are dropped before they are written. For
the rest, the overlap is added up over the blocks, as the smaller of both counts in each; that sum is never
too small, so pairs below the bound are dropped. What is left is checked on full sets.

Equal sets are one row of the matrix. Groups of close copies are first linked through a leader that shares
a min-hash band with them; the product then only looks for links between such groups, so a group of
``m`` copies costs about ``m`` comparisons, not their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.llm import bloom, workers
from testpulse.llm.components import components
from testpulse.llm.hashing import mix, run_hashes, word_hashes
from testpulse.llm.tables import scratch_folder, stored

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# N-grams are counted in so many hashed cells; the counts only decide which n-grams come first.
_CELLS = 1 << 18
_BANDS, _BAND_ROWS = 4, 3
_LEADER_PASSES = 2
_BLOCK_ROWS = 2000
_PAIRS_AT_ONCE = 1 << 19
_BLOCKS = 256


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    found = (text or b"").translate(_LOWER).split()  # at ASCII white space
    return np.unique(run_hashes(word_hashes(found), min(words, len(found)))) if found else np.empty(0, np.uint64)


def _class(grams: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    return np.array([mix(grams).sum(), mix(grams ^ np.uint64(0x5BD1E995)).sum()], ">u8").tobytes()


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype(np.int64)


def _count_cells(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _cell(shingles(text.as_py(), words)), 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    return run


def _overlap_blocks(grams: np.ndarray) -> bytes:
    """How many n-grams lie in each of 256 blocks of n-grams; 255 stands for more, too."""
    return np.minimum(np.bincount((grams >> np.uint64(8)).astype(np.uint8), minlength=_BLOCKS), 255).astype(np.uint8).tobytes()


def _odd_blocks(grams: np.ndarray) -> bytes:
    """One bit for each block, set if an odd number of n-grams lie in it."""
    return np.packbits(np.bincount((grams >> np.uint64(8)).astype(np.uint8), minlength=_BLOCKS).astype(np.uint8) & 1).tobytes()


def _describe(words: int, percent: int, counts: np.ndarray) -> Callable:
    """Per document: set size, class, counts by block and which are odd, its rarest n-grams and its min-hash bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, blocks, odd, rare, bands = [], [], [], [], [], []
            for text in batch.column(2):
                grams = shingles(text.as_py(), words)
                n = len(grams)
                sizes.append(n)
                classes.append(_class(grams) if n else None)
                blocks.append(_overlap_blocks(grams) if n else None)
                odd.append(_odd_blocks(grams) if n else None)
                first = n - -(-percent * n // 100) + 1
                rare.append(grams[np.lexsort((grams, counts[_cell(grams)]))[:first]].view(np.int64) if n else [])
                lows = [mix(grams ^ np.uint64(7919 * (i + 1))).min() for i in range(_BANDS * _BAND_ROWS)] if n else []
                bands.append(run_hashes(np.array(lows, np.uint64), _BAND_ROWS)[::_BAND_ROWS].view(np.int64) if n else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(blocks, pa.binary()),
                 pa.array(odd, pa.binary()), pa.array(rare, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "text_hash", "n", "class", "blocks", "odd", "rare", "bands"])

    return run


def _may_link(rows: pa.Table, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Positions of the pairs that lie in different groups and can share enough n-grams.

    If the n-gram they meet at is the first that they share, they share at most what follows it in the
    smaller rest of both sets. Blocks that are odd in only one of two sets hold an n-gram that the other lacks.
    """
    n, left, group = (rows[c].to_numpy() for c in ("n", "left", "group"))
    fits = np.flatnonzero((group[i] != group[j]) & (np.minimum(left[i], left[j]) * (100 + percent) >= percent * (n[i] + n[j])))
    odd = np.frombuffer(b"".join(rows["blocks"].to_pylist()), np.uint64).reshape(len(rows), -1)
    differ = np.bitwise_count(odd[i[fits]] ^ odd[j[fits]]).sum(axis=1, dtype=np.int64)
    return fits[differ * (100 + percent) <= (100 - percent) * (n[i[fits]] + n[j[fits]])]


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by n-gram, those of n-grams that more than one group has.

    Of an n-gram with more than :data:`_BLOCK_ROWS` rows all may pass, so that none waits for the end.
    """
    rest, passed = None, None
    for batch in _with_end(batches):
        parts = [x for x in (rest, None if batch is None else pa.Table.from_batches([batch])) if x is not None and len(x)]
        if not parts:
            continue
        rows = pa.concat_tables(parts).combine_chunks()
        gram, group = rows["gram"].to_numpy(), rows["group"].to_numpy()
        starts = np.append(0, np.flatnonzero(gram[1:] != gram[:-1]) + 1)
        sizes = np.diff(np.append(starts, len(gram)))
        kept = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
        kept[0] |= gram[0] == passed
        rest = None
        if batch is not None:
            if sizes[-1] > _BLOCK_ROWS or gram[-1] == passed:
                kept[-1], passed = True, gram[-1]
            else:
                rest, kept[-1] = rows.slice(starts[-1]), False
        yield from rows.filter(pa.array(np.repeat(kept, sizes))).to_batches()


def _pairs_within(rows: pa.Table, ends: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of each row with the later ones of its n-gram; ``ends`` has where the n-gram's rows end."""
    partners = ends - np.arange(len(ends)) - 1
    total, at = np.concatenate([[0], np.cumsum(partners)]), 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _PAIRS_AT_ONCE, "right")) - 1)
        i = np.repeat(np.arange(at, to), partners[at:to])
        j = i + 1 + np.arange(len(i)) - np.repeat(total[at:to] - total[at], partners[at:to])
        fits = _may_link(rows, i, j, percent)
        yield _as_pairs(rows, i[fits], rows, j[fits])
        at = to


def _as_pairs(a: pa.Table, i: np.ndarray, b: pa.Table, j: np.ndarray) -> pa.RecordBatch:
    """Distinct pairs of classes, the smaller first, in the columns of :data:`_MEETINGS`."""
    x, y = a["class"].combine_chunks().take(pa.array(i)), b["class"].combine_chunks().take(pa.array(j))
    swap = pc.less(y, x)
    pairs = pa.table({"a": pc.if_else(swap, y, x), "b": pc.if_else(swap, x, y)}).group_by(["a", "b"]).aggregate([])
    nothing = [pa.nulls(len(pairs), kind) for kind in (pa.int64(), pa.int32(), pa.binary())]
    return pa.RecordBatch.from_arrays([*(pairs[c].combine_chunks() for c in ("a", "b")), *nothing], ["a", "b", "gram", "block", "rows"])


_MEETINGS = "a binary, b binary, gram bigint, block int, rows binary"


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _meet(percent: int) -> Callable:
    """From rows sorted by n-gram, pairs of one n-gram's sets that may link.

    An n-gram with more than :data:`_BLOCK_ROWS` rows is passed on in blocks, whose pairs are left to other
    tasks, so no task holds or compares more.
    """

    def block(gram: int, number: int, rows: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([gram]), pa.array([number], pa.int32()),
                                           pa.array([_packed(rows)], pa.binary())], ["a", "b", "gram", "block", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, number = None, 0  # rows of the last n-gram so far, and how many of its blocks are out
        for batch in _with_end(batches):
            parts = [x for x in (rest, None if batch is None else pa.Table.from_batches([batch])) if x is not None and len(x)]
            if not parts:
                continue
            rows = pa.concat_tables(parts).combine_chunks()
            gram = rows["gram"].to_numpy()
            starts = np.append(0, np.flatnonzero(gram[1:] != gram[:-1]) + 1)
            ends = np.append(starts[1:], len(gram))
            whole = len(starts) if batch is None else len(starts) - 1
            first = 0
            if number and whole:  # the end of an n-gram that is in blocks already
                yield block(gram[0], number, rows.slice(0, ends[0]))
                first, number = 1, 0
            large = np.flatnonzero(ends[first:whole] - starts[first:whole] > _BLOCK_ROWS) + first
            for g in large:
                for k, at in enumerate(range(starts[g], ends[g], _BLOCK_ROWS)):
                    yield block(gram[at], k, rows.slice(at, min(_BLOCK_ROWS, ends[g] - at)))
            kept = np.setdiff1d(np.arange(first, whole), large)
            kept = kept[ends[kept] - starts[kept] > 1]
            sizes = ends[kept] - starts[kept]
            if len(kept):
                after = np.cumsum(sizes)
                chosen = np.arange(after[-1]) + np.repeat(starts[kept] - (after - sizes), sizes)
                yield from _pairs_within(rows.take(pa.array(chosen)), np.repeat(after, sizes), percent)
            rest = None if batch is None else rows.slice(starts[-1])
            while rest is not None and len(rest) > _BLOCK_ROWS:
                yield block(gram[-1], number, rest.slice(0, _BLOCK_ROWS))
                rest, number = rest.slice(_BLOCK_ROWS), number + 1

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _meet_blocks(percent: int) -> Callable:
    """Pairs between two blocks of one n-gram, or within one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                a = pa.ipc.open_stream(x.as_py()).read_all()
                if y.as_py() is None:
                    yield from _pairs_within(a, np.full(len(a), len(a)), percent)
                    continue
                b = pa.ipc.open_stream(y.as_py()).read_all()
                both = pa.concat_tables([a, b]).combine_chunks()
                i, j = (k.ravel() for k in np.meshgrid(np.arange(len(a)), np.arange(len(b)) + len(a), indexing="ij"))
                fits = _may_link(both, i, j, percent)
                yield _as_pairs(both, i[fits], both, j[fits])

    return run


def _across(postings: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs ``(a, b)`` of classes of different groups that share one of their rarest n-grams."""
    meet = _meet(percent)
    met = stored(postings.repartition("gram").sortWithinPartitions("gram").mapInArrow(workers.tidy(lambda rows: meet(_shared_grams(rows))), _MEETINGS), "meetings", folder)
    blocks = met.where("gram is not null")
    other = blocks.select("gram", F.col("block").alias("other"), F.col("rows").alias("other_rows"))
    between = blocks.join(other, "gram").where("other >= block").select("rows", F.when(F.col("other") > F.col("block"), F.col("other_rows")).alias("other_rows"))
    return met.where("gram is null").union(between.repartition(F.rand(1)).mapInArrow(_meet_blocks(percent), _MEETINGS)).select("a", "b")


def _bounded(percent: int) -> Callable:
    """Pairs whose overlap, added up over the blocks of n-grams, can be large enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, _BLOCKS) for c in ("blocks_a", "blocks_b"))
            least = np.minimum(x, y)
            most = least.sum(axis=1, dtype=np.int64)
            enough = most * (100 + percent) >= percent * (batch["n_a"].to_numpy() + batch["n_b"].to_numpy())
            yield batch.select(["a", "b", "hash_a", "hash_b"]).filter(pa.array(enough | (least == 255).any(axis=1)))

    return run


def _sets(words: int, wanted: np.ndarray) -> Callable:
    """Sets of the texts whose hash may be wanted, each with its class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = bloom.may_contain(wanted, batch.column(0).to_numpy().view(np.uint64))
            sets = [shingles(text.as_py(), words) for text in batch.column(1).filter(pa.array(found))]
            yield pa.RecordBatch.from_arrays([pa.array([_class(x) for x in sets], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())],
                                             ["class", "grams"])

    return run


def _similar(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """The pairs of classes whose full sets are similar enough."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "candidates", folder)
    # Most classes are in no pair. They go before counts by block are sent around.
    paired = bloom.contains(pairs.select(F.xxhash64("a")).union(pairs.select(F.xxhash64("b"))))
    described = stored(classes.select("class", "n", "blocks", "text_hash").where(paired(F.xxhash64("class"))), "paired", folder)
    for side in ("a", "b"):
        pairs = pairs.join(described.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col("blocks").alias(f"blocks_{side}"),
                                          F.col("text_hash").alias(f"hash_{side}")), side)
    pairs = stored(pairs.mapInArrow(_bounded(percent), "a binary, b binary, hash_a bigint, hash_b bigint"), "pairs", folder)
    wanted = bloom.build(pairs.select("hash_a").union(pairs.select("hash_b")))
    sets = stored(texts.mapInArrow(workers.tidy(_sets(words, wanted)), "class binary, grams binary").dropDuplicates(["class"]), "sets", folder)
    return stored(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(
        _similar(percent), "a binary, b binary"), "similar", folder)


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per document; the component is its smallest id.

    Documents link when their sets' Jaccard similarity is at least ``percent`` / 100. Words are runs
    without ASCII white space, A-Z lower-cased. Null, empty and blank texts have no n-grams and link
    with nothing. Repeated rows are documents of their own. A null id never names a component unless
    all of its ids are null. No documents give no rows. Texts may have any length. Other columns are
    ignored. Intermediate tables are removed before the result is returned.
    """
    with scratch_folder(docs.sparkSession) as folder:
        return stored(_groups(docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")), words, percent, folder).select(
            F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")), "groups")


def _close_copies(classes: DataFrame, texts: DataFrame, words: int, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Links of classes to leaders that share a min-hash band with them, and the groups that these form.

    Copies of one text can be close to it, but too far from each other. So every band draws a leader of its own, and
    what its leaders missed meets new ones in the next pass. A pass compares a class with at most one leader a band.
    """
    banded = classes.select("class", F.posexplode("bands").alias("band", "low"))
    # Most bands are one class's own. They go first, so that the passes send only the others around.
    shared = banded.groupBy("band", "low").count().where("count > 1").select("band", "low")
    banded = stored(banded.join(shared, ["band", "low"]), "bands", folder)
    close, groups = None, None
    for turn in range(_LEADER_PASSES):
        members = banded.withColumn("group", F.col("class")) if groups is None else banded.join(
            groups.toDF("class", "group"), "class", "left").withColumn("group", F.coalesce("group", "class"))
        drawn = F.min(F.struct(F.xxhash64("class", "band", F.lit(turn)), "class", "group"))
        leaders = members.groupBy("band", "low").agg(drawn.alias("leader"))
        found = _verified(members.join(leaders, ["band", "low"]).where("group <> leader.group").select(
            F.col("class").alias("a"), F.col("leader.class").alias("b")), classes, texts, words, percent, folder)
        close = found if close is None else close.union(found)
        groups = stored(components(close, folder), "groups", folder)
    return close, groups


def _distinct_classes(rows: DataFrame) -> DataFrame:
    """One row of each class; only rows whose class may come again are sent around."""
    key = F.xxhash64("class")
    again = bloom.contains(rows.groupBy(key.alias("key")).count().where("count > 1").select("key"))(key)
    return rows.where(again).dropDuplicates(["class"]).union(rows.where(~again))


def _groups(docs: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    counted = docs.select("text").mapInArrow(workers.tidy(_count_cells(words)), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_CELLS, np.int64)
    counts[counted["cell"].to_numpy()] = counted["n"].to_numpy()

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    rows = stored(docs.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        workers.tidy(_describe(words, percent, counts)), f"id {docs.schema['id'].dataType.simpleString()}, text_hash bigint, n bigint, class binary, blocks binary, "
        "odd binary, rare array<bigint>, bands array<bigint>"), "rows", folder)
    classes = stored(_distinct_classes(rows.where("class is not null").drop("id")), "classes", folder)

    close, groups = _close_copies(classes, texts, words, percent, folder)

    # Hashes stand for groups here: two groups with one hash would not be compared, which takes 64 equal bits.
    grouped = bloom.contains(groups.select(F.xxhash64("id")))(F.xxhash64("class"))
    placed = classes.where(grouped).join(groups.withColumnRenamed("id", "class"), "class", "left").unionByName(
        classes.where(~grouped), allowMissingColumns=True)
    postings = placed.select(
        "class", F.xxhash64(F.coalesce("component_id", "class")).alias("group"), "n", "odd", F.posexplode("rare").alias("place", "gram")).select(
        "gram", "class", "group", "n", (F.col("n") - F.col("place")).alias("left"), F.col("odd").alias("blocks"))
    links = close.union(_verified(_across(postings, percent, folder), classes, texts, words, percent, folder))

    joined = rows.select("id", "n", "class").join(components(links, folder).toDF("class", "group"), "class", "left").withColumn(
        "group", F.coalesce("group", "class"))
    smallest = joined.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    return joined.join(smallest, "group", "left")
