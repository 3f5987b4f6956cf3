"""Link embeddings whose cosine similarity reaches a threshold.

Equal vectors are one row. Distinct ones are packed into tiles, and each pair of tiles is one product
of vectors quantised to 8 bits. Every vector knows the length of its quantisation error, which bounds
how far a product can be off; only pairs that this bound leaves open are computed in full precision.
A tile pair returns link counts and one link per vector that keeps linked vectors together, so its
result never exceeds the rows of two tiles. Tiles are written once and read by every task that needs
them, so disk grows with the vectors; the work still grows with the square of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.llm.components import components
from testpulse.llm.tables import stored

TILE_ROWS = 2048
# Tasks take the tiles of two parts; there are at most the square of this many tasks.
_TILES_PER_PART, _MOST_PARTS = 4, 300
_TILE = "size int, first bigint, keys binary, copies binary, vectors binary"


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, each vector's step, and the length of its error."""
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None])
    return whole.astype(np.int8), step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with ``x . y >= threshold``."""
    (qx, sx, ex), (qy, sy, ey) = quantise(x), quantise(y)
    rounding = (x.shape[1] + 8) * 2.0**-23  # of a product in 32-bit floats
    near = (qx * sx[:, None].astype(np.float32)) @ (qy * sy[:, None].astype(np.float32)).T
    widest = ex.max() + (1 + ex.max()) * ey.max() + rounding
    i, j = np.divmod(np.flatnonzero(near >= np.float32(threshold - widest - rounding)), len(y))
    open_ = np.flatnonzero(near[i, j] - (ex[i] + (1 + ex[i]) * ey[j] + rounding) < threshold)
    keep = np.ones(len(i), bool)
    for at in range(0, len(open_), 100_000):
        part = open_[at : at + 100_000]
        keep[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= threshold
    return i[keep], j[keep]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`TILE_ROWS` vectors of one length; ``first`` is a key that no other tile has."""
    waiting: dict[int, pa.Table] = {}

    def tile(size: int, rows: pa.Table) -> pa.RecordBatch:
        keys, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy()
        short = vectors.astype(np.float32)
        vectors = short if (short == vectors).all() else vectors  # half the bytes, where none is lost
        return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array(keys[:1]), *(pa.array([x.tobytes()], pa.binary()) for x in (
            keys, copies, vectors))], ["size", "first", "keys", "copies", "vectors"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        for size in pc.unique(table["size"]).to_pylist():
            rows = table.filter(pc.equal(table["size"], size))
            rows = pa.concat_tables([waiting.pop(size), rows]) if size in waiting else rows
            while len(rows) >= TILE_ROWS:
                yield tile(size, rows.slice(0, TILE_ROWS))
                rows = rows.slice(TILE_ROWS)
            if len(rows):
                waiting[size] = rows
    for size, rows in waiting.items():
        yield tile(size, rows)


def _read_tile(batch: pa.RecordBatch, row: int, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, copies = (np.frombuffer(batch.column(f"{c}_{side}")[row].as_py(), np.int64) for c in ("keys", "copies"))
    data, size = batch.column(f"vectors_{side}")[row].as_py(), batch.column("size")[row].as_py()
    vectors = np.frombuffer(data, np.float32 if len(data) == 4 * size * len(keys) else np.float64).reshape(-1, size).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return keys, copies, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _products(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (kx, cx, x), (ky, cy, y) = _read_tile(batch, row, "x"), _read_tile(batch, row, "y")
                i, j = linked_pairs(x, y, threshold)
                if batch.column("same")[row].as_py():
                    i, j = i[i < j], j[i < j]
                keys, counts = np.concatenate([kx, ky]), np.concatenate([cx, cy])
                j = j + len(kx)
                links = np.bincount(i, counts[j], len(keys)) + np.bincount(j, counts[i], len(keys))
                label = np.arange(len(keys))
                while True:
                    low = np.minimum(label[i], label[j])
                    if (low == label[i]).all() and (low == label[j]).all():
                        break
                    np.minimum.at(label, i, low)
                    np.minimum.at(label, j, low)
                hit = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[hit]), pa.array(keys[label[hit]]), pa.array(links[hit].astype(np.int64))], ["a", "b", "links"])

    return run


def tile_pairs(tiles: DataFrame) -> DataFrame:
    """Each pair of tiles of one vector length once, also each tile with itself.

    The hint has tasks read the tiles of two parts where they lie; other joins would write every tile
    once per partner.
    """
    parts = min(_MOST_PARTS, tiles.count() // _TILES_PER_PART + 1)
    x, y = (tiles.repartition(parts).select(*(F.col(c).alias(f"{c}_{side}") for c in tiles.columns)) for side in "xy")
    return x.join(y.hint("shuffle_replicate_nl"), (F.col("size_x") == F.col("size_y")) & (F.col("first_x") <= F.col("first_y"))).select(
        F.col("size_x").alias("size"), (F.col("first_x") == F.col("first_y")).alias("same"),
        *(f"{c}_{side}" for side in "xy" for c in ("keys", "copies", "vectors")))


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Per row: id, ``n_links`` (other rows linked directly), ``component_id`` and ``kept``.

    The component is the smallest id reachable by links; that row is kept. Null and zero vectors and
    those with null or non-finite components link with nothing, nor do vectors of different lengths.
    Repeated rows are rows of their own. Other columns are ignored.
    """
    vector = F.col("vector")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        vector, lambda v: v != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).withColumn(
        "key", F.when(usable, F.xxhash64("vector")))
    distinct = stored(rows.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")).withColumn("size", F.size("vector")), "vectors")
    tiles = stored(distinct.mapInArrow(_tiles, _TILE), "tiles")
    found = stored(tile_pairs(tiles).mapInArrow(_products(threshold), "a bigint, b bigint, links bigint"), "found")

    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b")).toDF("key", "group")
    classes = distinct.select("key", "copies").join(links, "key", "left").join(groups, "key", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "key").alias("group"))
    joined = rows.select("id", "key").join(classes, "key", "left")
    smallest = joined.where("group is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    component = F.coalesce("smallest", "id")
    return joined.join(smallest, "group", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
