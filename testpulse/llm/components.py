"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.llm.tables import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each pass hangs every id's larger neighbours, then its smaller ones, under its smallest
    neighbour, so paths halve and no id's neighbours are ever gathered in one place. It ends when a
    pass changes nothing. Links with a null end and links to oneself are ignored. ``folder`` is for :func:`stored`.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links", folder)
    state = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        low = _lowest(both).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _lowest(large)
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(low.select("u", "low")).distinct(), "links", folder)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select("v", "v").distinct())
