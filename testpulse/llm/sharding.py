"""Shuffle rows uniformly into shards whose row counts differ by at most one.

Every task puts its own rows in random order. How many of them go to each shard is drawn from the
multivariate hypergeometric distribution, which is how a uniform shuffle of all rows would spread them.
The rows are dealt out by those counts, exchanged once, and put in random order again within their shard.
Only row counts reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from testpulse.llm.tables import stored

ROWS_PER_PIECE = 20_000
# Numpy draws from urns of fewer balls than this.
_LARGEST_URN = 1_000_000_000


def communication_matrix(part_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard; rows and columns have their exact totals."""
    total = sum(part_rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    draw, out = np.random.default_rng(seed), np.zeros((len(part_rows), shards), np.int64)
    for part, rows in enumerate(part_rows):
        for shard in range(shards - 1):  # one binary split after another
            rest = int(left[shard + 1 :].sum())
            out[part, shard] = _draw(draw, int(left[shard]), rest, rows)
            rows -= out[part, shard]
        out[part, -1] = rows
        left -= out[part]
    return out


def _draw(draw: np.random.Generator, good: int, bad: int, rows: int) -> int:
    """How many of ``rows`` balls drawn from an urn are good: a hypergeometric draw, exact at any size.

    From a large urn every ball is first taken or left by itself, which gives about ``rows`` balls. Random
    ones of them are put back, or random others taken, until there are as many as asked for.
    """
    taken = 0
    while good + bad >= _LARGEST_URN:
        if rows < 50:
            for _ in range(rows):
                hit = int(draw.integers(good + bad) < good)
                taken, good, bad = taken + hit, good - hit, bad - 1 + hit
            return taken
        share = rows / (good + bad)
        x, y = int(draw.binomial(good, share)), int(draw.binomial(bad, share))
        if x + y >= rows:
            return taken + x - _draw(draw, x, y, x + y - rows)
        taken, good, bad, rows = taken + x, good - x, bad - y, rows - x - y
    return taken + (int(draw.hypergeometric(good, bad, rows)) if rows and good else 0)


def shard(docs: DataFrame, shards: int, payload: dict[str, Column], seed: int = 0) -> DataFrame:
    """``payload`` columns of every row with its ``shard`` (from 0) and ``slot`` (gapless from 0).

    Equal rows are dealt out one by one. No rows give an empty table.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # After the local sort a row's number within its task is its place in the random order. Both are stored,
    # so later scans may split the files as they like.
    number = F.monotonically_increasing_id()
    rows = stored(
        docs.select(number.alias("number"), *(column.alias(name) for name, column in payload.items()))
        .sortWithinPartitions(F.xxhash64(F.lit(seed), "number")).drop("number").withColumn("number", number)
        .withColumns({"part": F.shiftright("number", 33).cast("int"), "place": F.col("number").bitwiseAND((1 << 33) - 1)}), "rows")
    counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().toLocalIterator()}
    matrix = communication_matrix(list(counts.values()), shards, seed)
    # One row per task of the job above, with a number per shard: small enough for every task.
    ends = F.broadcast(rows.sparkSession.createDataFrame(list(zip(counts, matrix.cumsum(axis=1).tolist())), "part int, ends array<bigint>"))
    pieces = max(1, sum(counts.values()) // shards // ROWS_PER_PIECE)
    dealt = rows.join(ends, "part").withColumns({
        "shard": F.size(F.filter("ends", lambda end: end <= F.col("place"))),
        "piece": F.pmod(F.xxhash64(F.lit(seed + 1), "number"), F.lit(pieces)).cast("int")})
    sizes = dealt.groupBy("shard", "piece").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "piece", (F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")).alias("before"))
    order = Window.partitionBy("shard", "piece").orderBy(F.xxhash64(F.lit(seed + 2), "number"), "number")
    return dealt.select(*payload, "shard", "piece", F.row_number().over(order).alias("at")).join(before, ["shard", "piece"]).select(
        *payload, "shard", (F.col("before") + F.col("at") - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """The documents themselves, text and all other columns, with their ``shard`` and ``slot``.

    Columns of ``docs`` named like these two are replaced. Null and empty texts are rows like any other, and
    texts may have any length.
    """
    docs = docs.drop("shard", "slot")
    return shard(docs, shards, {"row": F.struct(*[docs[c] for c in docs.columns])}, seed).select(
        "row.*", "shard", "slot")
