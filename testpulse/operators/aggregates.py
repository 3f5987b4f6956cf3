"""Aggregations, ordering and top-k helpers.

Every aggregate here is decomposable, so Spark combines rows map-side before the shuffle: a
test that owns a third of the log contributes one partial row per map task, not a third of
the data to one reducer. Lists are only ever built over already-aggregated rows (cities or
actions of one test), never over raw runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from testpulse.functions.columns import BUCKETS, percent


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a ``bigint``."""
    return F.count_if(cond).cast("long")


def pick(order: list[Column | str], values: list[Column | str], last: bool = False) -> Column:
    """Aggregate that carries ``values`` from the first (or last) row by ``order``.

    The ordering columns come first in a struct, the carried values after them, so ties on
    the order are broken by the values and the pick is deterministic whatever the row order.
    """
    fields = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [(F.col(c) if isinstance(c, str) else c).alias(f"_v{i}") for i, c in enumerate(values)]
    s = F.struct(*fields)
    return F.max(s) if last else F.min(s)


def picked(name: str, i: int) -> Column:
    """The ``i``-th carried value of a :func:`pick` result column."""
    return F.col(f"{name}._v{i}")


def bucket_summary(report: DataFrame, bucket_col: str = "reliability_bucket") -> DataFrame:
    """Four rows, best bucket first: ``range, count, percent, position``.

    One global aggregate counts each bucket and the total; ``inline`` unpivots it. Empty input
    gives four zero rows.
    """
    counts = report.agg(
        *[count_where(F.col(bucket_col) == b).alias(f"c{i}") for i, b in enumerate(BUCKETS)],
        F.count(F.lit(1)).alias("n"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(b).alias("range"),
                F.col(f"c{i}").alias("count"),
                percent(F.col(f"c{i}"), F.col("n")).alias("percent"),
                F.lit(i + 1).alias("position"),
            )
            for i, b in enumerate(BUCKETS)
        ]
    )
    return counts.select(F.inline(rows))


def numbered(df: DataFrame, order: list[Column], partition: list[str] | None = None, name: str = "position") -> DataFrame:
    """Add a 1-based position by ``order`` (within ``partition`` if given).

    Used on finished reports, whose rows are tests, not runs.
    """
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the shuffle, so a
    large group sends at most ``k`` rows per map task to its reducer.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def nest_by_failures(rows: DataFrame, key: str, item_cols: list[str], failed_col: str, name: str) -> DataFrame:
    """Nest per-``key`` rows into a list, most failures first, then by the items' values.

    Only rows with at least one failure are listed; a key without any gets an empty list.
    The rows are already aggregated (one per key and item), so a list never holds raw events.
    """
    item = F.struct(F.col(failed_col).alias("_failed"), *[F.col(c) for c in item_cols])
    listed = rows.groupBy(key).agg(F.collect_list(F.when(F.col(failed_col) > 0, item)).alias("_items"))
    ordered = F.array_sort(
        "_items",
        lambda a, b: F.when(a["_failed"] > b["_failed"], -1)
        .when(a["_failed"] < b["_failed"], 1)
        .when(a[item_cols[0]] < b[item_cols[0]], -1)
        .when(a[item_cols[0]] > b[item_cols[0]], 1)
        .otherwise(0),
    )
    return listed.select(key, F.transform(ordered, lambda x: F.struct(*[x[c].alias(c) for c in item_cols])).alias(name))
